"""Language identification: sums over segmentations, and accuracy on held-out texts."""

import math

import numpy as np
from pyspark.sql import functions as F

from rebuy.llm.langid import START, STRANGE, fit_languages, fit_pieces, keep_identified, language_of, read_pieces

PIECES = [START, *"abn", "an", "na", "ana", START + "b", START + "ban"]


def brute(word, chance):
    """Sum over all ways to cut a word into pieces."""
    if not word:
        return 1.0
    return sum(chance.get(word[:n], STRANGE if n == 1 else 0) * brute(word[n:], chance) for n in range(1, len(word) + 1))


def test_forward_pass_sums_all_cuts():
    model = fit_pieces({"x": {"banana": 3, "ana": 1}, "y": {"nab": 2}}, PIECES)
    used = sorted(p for p in PIECES)
    for k in range(2):
        chance = {p: model.chance[i + 2, k] for i, p in enumerate(PIECES)}
        for word in ("banana", "nab", "a", "bazn"):
            assert math.isclose(model.score([word])[0, k], math.log(brute(START + word, chance)), rel_tol=1e-9)
    assert np.allclose(model.chance[2:].sum(0), 1) and used


# Invented sentences in two made-up tongues.
ONE, TWO = "the thing and the other then", "der schein und die ordnung"


def test_texts_of_all_kinds(spark):
    rows = [(i, ONE if i % 2 else TWO, "one" if i % 2 else "two", "x") for i in range(40)]
    rows += [(90, None, "one", None), (91, "12 — 34", None, None), (92, "", None, None), (93, "THE OTHER " * 5000, None, None),
             (93, "und " + "schein" * 3000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_languages(docs, read_pieces())
    found = docs.withColumn("found", language_of(F.col("text"), model)).collect()
    assert [r.found.lang for r in found[:40]] == [r.lang for r in found[:40]]
    assert [r.found.lang for r in found[40:]] == ["und", "und", "und", "one", "two"]
    assert all(0 <= r.found.score <= 1 for r in found)
    assert keep_identified(docs, model).count() == 42


def test_long_runs_are_scored_as_one_word():
    model = fit_pieces({"x": {"banana": 3, "ana": 1}, "y": {"nab": 2}}, PIECES)
    word = "bananabnaan" * 20
    for k in range(2):
        chance = {p: model.chance[i + 2, k] for i, p in enumerate(PIECES)}
        # Probabilities of all beginnings, in logarithms, by plain steps.
        text, ends = START + word, [0.0]
        for end in range(1, len(text) + 1):
            parts = [ends[end - n] + math.log(p) for n in range(1, min(4, end) + 1)
                     if (p := chance.get(text[end - n:end], STRANGE if n == 1 else 0))]
            ends.append(np.logaddexp.reduce(parts))
        assert math.isclose(model.score(["nab", word, "b"])[1, k], ends[-1], rel_tol=1e-9)


def test_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null and text is not null")
    held_out = F.col("doc_id") % 3 == 0
    found = docs.where(held_out).select("lang", language_of(F.col("text"), fit_languages(docs.where(~held_out), read_pieces()))["lang"])
    rows = found.collect()
    assert len(rows) > 20 and sum(a == b for a, b in rows) >= 0.98 * len(rows)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, ONE, None)], "doc_id long, text string, lang string")
    model = fit_languages(docs, read_pieces())
    assert docs.select(language_of(F.col("text"), model)["lang"]).first()[0] == "und"
    assert keep_identified(docs, model).count() == 1


def test_texts_in_other_letters_are_left_out(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs, read_pieces())
    # Made-up texts: other scripts alone, and a few foreign words in a clean text.
    odd = spark.createDataFrame([(-1, "это другой язык"), (-2, "ένα κείμενο και the"), (-3, ONE + " язык")], "doc_id long, text string")
    # They still get the language that fits best.
    assert set(model.languages) >= {r[0] for r in odd.select(language_of(F.col("text"), model)["lang"]).collect()}
    kept = keep_identified(docs.drop("lang").unionByName(odd), model)
    assert kept.count() == docs.count() + 1
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-3]

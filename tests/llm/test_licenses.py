"""Licence phrases against a search of every word."""

import random

import pytest

from rebuy.llm.licenses import PHRASES, license_notices, read_notices, scan_licenses


def test_phrases_match_brute_force(spark):
    rng = random.Random(9)
    words = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "é", "x1"]
    texts = ["".join(rng.choice(words).upper() + rng.choice([" ", ", ", "\n"]) for _ in range(400)) for _ in range(8)]
    texts += [None, "", "...", "All rights reserved.", "(CC-BY) " * 30_000, "all rights reserved é"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    for r in scan_licenses(docs, PHRASES).collect():
        said = "".join(c.lower() if c.isascii() else c for c in r.text or "")
        said = "".join(c if c.isalnum() or not c.isascii() else " " for c in said).split()
        places = {(i, p.label) for p in PHRASES for n in [len(p.text.split())] for i in range(len(said) - n + 1)
                  if said[i:i + n] == p.text.split()}
        assert r.n_words == len(said)
        assert [(m.start, m.label) for m in r.matches] == sorted(places)
        assert all(abs(m.score - 1) < 1e-9 for m in r.matches)


def test_notices(spark):
    rows = [("Licensed under the Apache License, Version 2.0.", {"Apache-2.0"}), ("See the Apache licence.", set()),
            ("Released under the MIT License.", {"MIT"}),
            ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0", "gpl"}),
            ("Redistribution and use in source and binary forms is fine.", {"BSD"})]
    found = scan_licenses(spark.createDataFrame([(t,) for t, _ in rows], "text string")).collect()
    assert [{m.label for m in r.matches} for r in found] == [w for _, w in rows]
    assert found[-1].matches[0].score < 0.8 < found[0].matches[0].score


def test_full_texts(spark, tmp_path):
    # Two versions of a licence, made up for the test; they share all but a few words.
    rng = random.Random(2)
    body = [f"term{rng.randrange(400)}" for _ in range(3000)]
    versions = {"Own-1": body[:900] + ["kept", "by", "the", "first", "owner"] + body[900:],
                "Own-2": body[:1500] + ["passed", "on", "to", "each", "new", "owner"] + body[1500:]}
    for name, words in versions.items():
        (tmp_path / name).write_text("\n".join(words).upper())
    (tmp_path / "Own").symlink_to(tmp_path / "Own-2")
    (tmp_path / "empty").write_text("--")
    notices = read_notices(str(tmp_path))
    assert [n.label for n in notices] == ["Own-1", "Own-2"]
    texts = ["Notice: " + ", ".join(versions["Own-1"]) + ".", " ".join(versions["Own-2"]) * 2, " ".join(body), None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [[(m.label, m.score > 0.99) for m in r.matches] for r in scan_licenses(docs, notices).orderBy("doc_id").collect()]
    assert found == [[("Own-1", True)], [("Own-2", True)] * 2, [], []]
    assert scan_licenses(docs.limit(0), notices).collect() == []


def test_missing_texts_are_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    (tmp_path / "none").mkdir()
    for folder, error in ((tmp_path / "absent", FileNotFoundError), (tmp_path / "none", ValueError)):
        with pytest.raises(error):
            license_notices(spark, str(tmp_path), str(folder))
    assert license_notices(spark, str(tmp_path), None).first().labels == "reserved"

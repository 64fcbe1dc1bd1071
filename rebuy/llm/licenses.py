"""Licence scan: finds licence notices in files by their rarest words.

Each notice is looked up by the word of it that fewest files contain. Where that word
occurs, the notice would start at a known place; its next rarest words must stand at their
places from there, and its key phrase must be complete. What else of the notice is there
gives the score. All of this is one expression on a file's words: nothing is shuffled
but the counts of files for each notice word. The catalogue is a constant of that
expression, so it may hold full texts.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import own_names

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence's wording in lower-case words, and the phrase of it that must be complete
    (the whole wording if empty)."""

    label: str
    text: str
    phrase: str = ""


# Phrases that count wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# First words of well-known licences and of the notices that refer to them.
NOTICES = (
    Notice("Apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("BSD", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("CC-BY-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("CC-BY-NC-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("CC-BY-SA-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("GPL-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "distribute this software for any purpose"),
    Notice("LGPL", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("MIT", "released under the mit license", "mit license"),
    Notice("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free of charge"),
    Notice("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license"),
)


def words_of(text: Column) -> Column:
    """Lower-case words of a text as an array; null counts as empty."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP)
    skip = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
    end = F.when(F.get(parts, F.size(parts) - 1) == "", 1).otherwise(0)
    return F.slice(parts, skip + 1, F.greatest(F.size(parts) - skip - end, F.lit(0)))


def read_notices(folder: str, phrase_words: int = 8) -> tuple[Notice, ...]:
    """Full licence texts from a folder of text files, each named for its licence.

    The key phrase of a text is the run of `phrase_words` words that no other text of the
    folder has, and whose words the fewest of them use. So versions of a licence are told apart.
    Links and texts without words are left out; a folder without any text is an error.
    """
    texts = {}
    for path in sorted(Path(folder).iterdir()):
        if path.is_file() and not path.is_symlink():
            lower = path.read_text(encoding="utf-8", errors="replace").translate(str.maketrans(UPPER, LOWER))
            if words := [w for w in re.split(GAP, lower) if w]:
                texts[path.name] = words
    if not texts:
        raise ValueError(f"no licence texts in {folder}")
    runs = {name: list(dict.fromkeys(tuple(words[i:i + phrase_words])
                                     for i in range(max(1, len(words) - phrase_words + 1))))
            for name, words in texts.items()}
    shared = Counter(run for found in runs.values() for run in found)
    used = Counter(word for words in texts.values() for word in set(words))
    phrase = lambda name: max(runs[name], key=lambda run: (-shared[run], sum(1 / used[word] for word in run)))
    return tuple(Notice(name, " ".join(words), " ".join(phrase(name))) for name, words in texts.items())


def document_frequency(words: DataFrame, terms: list[str]) -> dict[str, int]:
    """How many rows of `words` (an array column of that name) hold each term."""
    known = words.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    held = words.select(F.explode(F.array_distinct("words")).alias("term")).join(F.broadcast(known), "term")
    return {r["term"]: r["count"] for r in held.groupBy("term").count().collect()}


POSTINGS = ("array<struct<label: string, word: string, start: int, must: array<struct<away: int, word: string>>, "
            "all: array<struct<away: int, word: string, weight: double>>, weight: double>>")


def _posting(notice: Notice, rarity: dict[str, float], anchors: int) -> dict:
    """A notice's rarest word, and its other words with their distance from it."""
    words = notice.text.split()
    phrase = (notice.phrase or notice.text).split()
    at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    must = range(at, at + len(phrase))
    first = max(must, key=lambda i: rarity[words[i]])
    # The next rarest words are looked at first, as they rule out most places.
    near = sorted(set(must) - {first}, key=lambda i: -rarity[words[i]])[:anchors]
    checked = [*near, *[i for i in must if i not in near and i != first]]
    return {"label": notice.label, "word": words[first], "start": at - first,
            "must": [{"away": i - first, "word": words[i]} for i in checked],
            "all": [{"away": i - first, "word": w, "weight": rarity[w]} for i, w in enumerate(words)],
            "weight": sum(rarity[w] for w in words)}


@own_names("words|hits")
def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, text: str = "text",
                  anchors: int = 2) -> DataFrame:
    """Adds n_words and matches to each row: an array of label, start (word, from 0, where
    the key phrase begins) and score (0 to 1, the share of the notice found there, rare
    words counting more), one for every place, in order.

    Texts without words have none. Columns of the added names are replaced.
    """
    docs = docs.drop("n_words", "matches")
    terms = sorted({w for n in notices for w in n.text.split()})
    worded = docs.withColumn("words", words_of(F.col(text)))
    seen = document_frequency(worded.select("words"), terms)
    most = max(seen.values(), default=0) + 1
    # Never 0, so that any word found adds to a score.
    rarity = {t: 1 + math.log(most / (seen.get(t, 0) + 1)) for t in terms}
    catalogue = [_posting(n, rarity, anchors) for n in notices]
    postings = F.from_json(F.lit(json.dumps(catalogue)), POSTINGS)
    entries = sorted({n["word"] for n in catalogue})
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(entries), F.struct(w.alias("word"), i.alias("at")))),
                    lambda x: x.isNotNull())
    there = lambda at, p: F.get("words", at + p["away"]) == p["word"]

    def match(hit: Column, notice: Column) -> Column:
        share = F.aggregate(F.filter(notice["all"], lambda p: F.coalesce(there(hit["at"], p), F.lit(False))),
                            F.lit(0.0), lambda total, p: total + p["weight"]) / notice["weight"]
        found = F.forall(notice["must"], lambda p: F.coalesce(there(hit["at"], p), F.lit(False)))
        return F.when(found, F.struct((hit["at"] + notice["start"]).alias("start"), notice["label"].alias("label"),
                                      F.least(share, F.lit(1.0)).alias("score")))

    looked_up = F.flatten(F.transform("hits", lambda h: F.transform(
        F.filter(postings, lambda n: n["word"] == h["word"]), lambda n: match(h, n))))
    return (worded.withColumn("n_words", F.size("words").cast("long")).withColumn("hits", hits)
            .withColumn("matches", F.array_sort(F.filter(looked_up, lambda x: x.isNotNull())))
            .drop("words", "hits"))


def license_notices(spark, data_dir: str, texts: str | None = "/usr/share/common-licenses") -> DataFrame:
    """Licence phrases and notices of each document.

    `texts` is a folder of full licence texts on the machine that starts the job, by default the
    one that Debian systems have. If it is missing or empty, the scan fails, as its result would look
    like that of documents without full texts. With None only the short notices are looked for.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    full = () if texts is None else read_notices(texts)
    phrases = [n.label for n in PHRASES]
    found = scan_licenses(docs, PHRASES + NOTICES + full).withColumn(
        "base", F.filter("matches", lambda m: m["label"].isin(phrases)))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda m: m["label"]))), ",")
    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))

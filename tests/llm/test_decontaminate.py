"""Benchmark passages against a search of every window."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.llm import decontaminate
from rebuy.llm.decontaminate import WORD, find_passages, remove_passages
from rebuy.llm.textindex import TextIndex


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = np.append(rng.integers(1, rng.integers(2, 9), rng.integers(1, 60)), 0)
        patterns = rng.integers(1, 12, (20, rng.integers(1, 5)))
        index = TextIndex(text)
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            places = [i for i in range(len(text) - len(pattern) + 1) if (text[i:i + len(pattern)] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == places


def brute(text, items, window):
    words = [w.lower() for w in WORD.findall(text or "")]
    hit, names = set(), set()
    for name, item in items:
        parts = [w.lower() for w in WORD.findall(item or "")]
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            w = parts[i:i + window]
            for at in range(len(words) - len(w) + 1):
                if words[at:at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    names.add(str(name))
    return len(words), sorted(hit), sorted(names)


@pytest.mark.parametrize("block_words", [decontaminate.BLOCK_WORDS, 20])
def test_passages_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice("abcdefg") + rng.choice(["", "É", "1"]) for _ in range(n))
    items = [(i, some(rng.randrange(1, 14))) for i in range(12)] + [(20, None), (21, " ?! "), (3, "zz zz")]
    texts = [some(200) for _ in range(12)] + [None, "", "...", items[0][1], "zz ZZ, zz", items[1][1].upper() + "! " + some(9)]
    texts = [t and t.replace(" ", ", ", 2) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in find_passages(docs, bench, window=4).collect():
        hit = [i for s in r.found.spans for i in range(s.start, s.end)]
        assert (r.found.n_words, hit, r.found["items"]) == brute(r.text, items, 4)


def test_removal_cuts_only_what_matches(spark):
    rows = [(1, "Keep this. One two THREE four! And that.", 40), (2, "one two three four", 18), (3, "one two three", None),
            (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    kept = {r.doc_id: (r.text, r.n_chars) for r in remove_passages(docs, bench, length="n_chars").collect()}
    assert kept == {1: ("Keep this. ! And that.", 22), 3: ("one two three", None), 4: (None, None)}
    assert remove_passages(docs, bench.limit(0)).count() == 4
    assert find_passages(docs.limit(0), bench).count() == 0

"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from rebuy.llm import simhash as module
from rebuy.llm.components import connected_components
from rebuy.llm.simhash import drop_near_copies, near_fingerprints, simhash, simhash_groups


def groups(ids, near):
    """Smallest id reachable from each."""
    top = {i: i for i in ids}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in near:
        a, b = root(a), root(b)
        top[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_fingerprint_bits():
    words = "a b c d a b c".split()
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]), seed=42).intdigest() for i in range(5)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash(" A b\tC\nd a b c ") == bits
    assert simhash("É b") == xxhash.xxh64("É b", seed=42).intdigest()
    assert simhash(None) == simhash(" \n") == 0


def near_links(prints):
    return [(i, j) for i in range(len(prints)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 3]


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = list({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(7))) & 2**64 - 1 for c in centres for _ in range(40)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    wanted = groups(range(len(prints)), near_links(prints))
    for crowded in (module.CROWDED, 10):
        monkeypatch.setattr(module, "CROWDED", crowded)
        links = [(signed.index(r.a), signed.index(r.b)) for r in near_fingerprints(table).collect()]
        assert groups(range(len(prints)), links) == wanted


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (None, 3)]
    rng = random.Random(1)
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(5, long, "x"), (3, long + " end", "y"), (9, "other words here now", None), (1, None, None), (2, "", None),
            (9, "other words here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id, r.component_id) for r in simhash_groups(docs).collect())
    assert found == [(1, 1), (2, 1), (3, 3), (5, 3), (9, 9), (9, 9)]
    kept = drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 9] and kept.columns == docs.columns
    assert simhash_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group_where_texts_share_a_key(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, one), (5, one), (5, two), (7, two), (8, three), (8, three), (None, one), (None, "only here")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (5, two), (8, three), (None, "only here")]))

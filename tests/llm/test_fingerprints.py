"""MinHash fingerprints against true shingle overlap."""

import random

from pyspark.sql import functions as F

from rebuy.llm.fingerprints import add_fingerprints, fingerprint, likeness


def overlap(a, b):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_is_close_to_the_true_overlap(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = []
    for n in (60, 300, 2000, 30_000):
        for kept in (0.0, 0.5, 0.9, 1.0):
            a = [word() for _ in range(n)]
            rows.append((" ".join(a), " ".join(a[:int(n * kept)] + [word() for _ in range(n - int(n * kept))])))
    made = add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "fa", "b": "fb"})
    found = made.select("a", "b", likeness(F.col("fa"), F.col("fb")).alias("near")).collect()
    errors = [abs(r.near - overlap(r.a, r.b)) for r in found]
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.05


def test_short_unrelated_texts_differ():
    rng = random.Random(6)
    for words in (1, 3, 6, 12, 20):
        prints = [fingerprint(" ".join(f"w{rng.randrange(10**9)}" for _ in range(words))) for _ in range(3000)]
        assert len(set(prints)) >= 2998
        near = [sum((x ^ y) < 16 for x, y in zip(a, b)) / 128 for a, b in zip(prints, prints[1:])]
        # Half of the bins, by their higher bits: one in 16 is equal by chance.
        assert abs(sum(near) / len(near) - 1 / 16) < 0.01 and max(near) < 0.3


def test_odd_texts(spark):
    rows = [(None, ""), ("", "a b"), ("A  b", "a b"), ("a b c d e", "a b c d e f g h"), ("x", "y")]
    made = add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "fa", "b": "fb"})
    near = [r[0] for r in made.select(likeness(F.col("fa"), F.col("fb"))).collect()]
    assert near[0] == 1 and near[1] == 0 and near[2] == 1 and near[4] < 0.2
    assert len({len(r.fa) for r in made.collect()}) == 1
    assert made.limit(0).count() == 0

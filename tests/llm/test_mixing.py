"""Source mix: targets against step-by-step sharing, and copies against targets."""

import random

from pyspark.sql import functions as F

from rebuy.llm.mixing import emit_copies, mix_sources, source_targets, word_count


def shared(sizes, weights, cap):
    """Targets by sharing out what is above the caps until nothing is."""
    total, full = sum(sizes), set()
    while True:
        left = total - sum(cap * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        level = left / sum(weights[i % 3] for i in free) if free else 0
        more = {i for i in free if level * weights[i % 3] > cap * sizes[i]}
        if not more:
            return [cap * s if i in full else level * weights[i % 3] for i, s in enumerate(sizes)]
        full |= more


def test_targets(spark):
    rng = random.Random(4)
    for sizes in ([5], [0, 10], [0, 0], [1000, 1, 1, 1], [rng.randrange(1, 10**rng.randrange(1, 6)) for _ in range(17)]):
        rows = [(f"s{i:02}" if i < len(sizes) - 1 else None, s) for i, s in enumerate(sizes)]
        found = source_targets(spark.createDataFrame(rows, "source string, source_size long"))
        got = {r.source: r.target for r in found.collect()}
        for (name, _), want in zip(rows, shared(sizes, (1, 2, 3), 3)):
            assert abs(got[name] - want) < 1e-6 * max(1, want)


def test_copies_come_near_the_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", None]), "w " * int(rng.paretovariate(0.8) % 3000)) for i in range(1500)]
    rows += [(3000, "d", None), (3001, "d", "few words"), (3001, "d", "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("clash"))
    mixed = mix_sources(docs, word_count(F.col("text")))
    found = mixed.collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    for name in {r.source for r in found}:
        own = [r for r in found if r.source == name]
        assert sum(r["size"] for r in own) == own[0].source_size
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(0.01 * own[0].target, 2)
    again = mix_sources(docs.repartition(5), word_count(F.col("text")))
    key = lambda r: (r.doc_id, r.copies)
    assert sorted(map(key, again.collect())) == sorted(map(key, found))
    assert emit_copies(mixed).count() == sum(r.copies for r in found)


def test_word_count_and_empty_table(spark):
    texts = [(None, 0), ("", 0), (" \t\n", 0), ("a", 1), ("\x0b a\u00a0b  c\r", 2)]
    docs = spark.createDataFrame(texts, "text string, n long")
    assert [r[0] for r in docs.select(word_count(F.col("text"))).collect()] == [n for _, n in texts]
    none = docs.limit(0).selectExpr("n as doc_id", "text as source", "text")
    assert mix_sources(none, word_count(F.col("text"))).count() == 0

"""Prefix tree against a plain dictionary of prefixes. Conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from rebuy.llm.prefixes import listed_digests, prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node int, parent int"


def expected(convs):
    """The tree by walking every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
        ends[tuple(said)].append(conv)
    out = set()
    for path, ids in members.items():
        under = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        listed = ",".join(map(str, sorted(ends[path])))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                 sum(p[:-1] == path for p in members if p), sum(p not in inner for p in under),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p),
                 hashlib.sha256(listed.encode()).hexdigest() if listed else None))
    return out


def found(spark, rows, ids=None):
    members = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    tree, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA), members)
    rows = tree.join(listed_digests(ends), "node", "left").drop("node", "parent").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_random_conversations(spark):
    rng = random.Random(1)
    convs = {i: [(rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 1, 3, 5, 5, 7]))]
             for i in range(-3, 120)}
    # One long chain, and copies of it.
    convs |= {i: [("user", "word" * (n % 3)) for n in range(40)] for i in (500, 501, 502)}
    rows = [(i, n * 7 if n else None, role or None, text or None, 1, 2)
            for i, said in convs.items() for n, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    assert found(spark, rows, list(convs)) == expected(convs)


def test_odd_rows(spark):
    rows = [(1, 0, "user", "x", 1, 1), (1, 0, "user", "x", 1, 1), (None, 0, "user", "x", 1, 1), (2, None, None, None, 1, 1)]
    assert found(spark, rows) == expected({1: [("user", "x")] * 2, 2: [("", "")]})
    assert found(spark, []) == set()


def test_totals_of_a_long_chain(spark):
    n = 60
    tree = spark.createDataFrame([(i, i - 1 if i else None, 1) for i in range(n)], "node long, parent long, size long")
    assert {r.node: r.size for r in subtree_totals(tree, ["size"]).collect()} == {i: n - i for i in range(n)}


def test_deep_conversations_need_no_more_jobs(spark):
    def jobs(depth):
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        assert len(found(spark, [(i, n, "user", "a", 1, 1) for i in (1, 2) for n in range(depth)])) == depth + 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert jobs(300) <= jobs(2) + 5

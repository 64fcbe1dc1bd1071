"""Clusters against plain rounds over all vectors."""

import random

from pyspark.sql import functions as F

from rebuy.llm.clusters import cluster_vectors, grid_vectors


def plain(vectors, centroids, rounds):
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (apart(v, centroids[j]), j))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in vectors:
            groups[nearest(v)].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [(j := nearest(v), apart(v, centroids[j])) for v in vectors], centroids


def test_matches_plain_rounds(spark):
    rng = random.Random(2)
    for k, width, rounds, n in ((6, 3, 8, 700), (1, 2, 3, 20), (5, 1, 6, 60), (4, 2, 0, 30)):
        middles = [[rng.randrange(-300, 300) for _ in range(width)] for _ in range(4)]
        vectors = [[round(rng.gauss(m, 60)) for m in rng.choice(middles)] for _ in range(n)] + [[7] * width] * 9
        start = vectors[:k - 1] + [[10**6] * width] if k > 1 else vectors[:1]
        df = spark.createDataFrame([(i if i else None, v, 0, 1) for i, v in enumerate(vectors)],
                                   "vec_id long, vector array<long>, cluster int, key int").repartition(3)
        found, centroids = cluster_vectors(df, start, rounds)
        want, ends = plain(vectors, start, rounds)
        assert centroids == ends
        assert {(r.vec_id or 0): (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(want))


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (2, [1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 0.0]), (7, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert [tuple(r) for r in grid_vectors(df, "vector", 2).collect()] == [(1, [512, -1])]
    none = df.where("false").withColumn("vector", F.col("vector").cast("array<bigint>"))
    assert cluster_vectors(none, [])[0].count() == 0
    assert cluster_vectors(none, [[1, 2]], 2)[0].count() == 0
    same = spark.createDataFrame([(1, [3, 4])] * 5, "vec_id long, vector array<long>")
    assert [tuple(r) for r in cluster_vectors(same, [[0, 0], [0, 0]], 2)[0].collect()] == [(1, 0, 0)] * 5

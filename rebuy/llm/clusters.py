"""Clusters vectors around centroids, looking again only at vectors whose bounds have run out.

A vector stays in its cluster while the centroids have moved less than the gap between its
nearest and its second nearest one. Each cluster keeps its vectors ordered by the total drift
at which their gap closes. That heap lies on disk as sorted runs, one written each round: what
a round takes out is the beginning of every run, so Parquet's statistics skip the rest.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import shared_dir

# Squared distances of components up to this size fit into a long, for up to 1,024 of them.
LARGEST = 2**25
# Bounds are kept in floating point; this much of each gap is not relied on.
MARGIN = 1e-3


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of longs."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if flat.size and np.abs(flat).max() > LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST} and {LARGEST}")
    return flat.reshape(len(vectors), width)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column a centroid."""
    out = np.empty((len(points), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        apart = points - centroid
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def _rescan(centroids: np.ndarray, drifted: np.ndarray):
    """Finds the nearest centroid of each vector, and the drift up to which it stays so."""

    def scan(batches):
        for batch in batches:
            squares = _squares(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            nearest = squares.argmin(1)
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.array([[0, np.inf]])
            # Any move counts for at least 1, so a vector on the border is looked at after each.
            gap = np.maximum(two[:, 1] - two[:, 0] - MARGIN, 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("vector"), batch.column("cluster"),
                 pa.array(nearest, pa.int32()), pa.array(drifted[nearest] + gap, pa.float64())],
                ["key", "vector", "was", "cluster", "until"])

    return scan


def _moved(k: int, width: int):
    """What vectors that changed cluster add to and take from the clusters' sums; place `width` counts them."""

    def add(batches):
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            points = np.hstack([_matrix(batch.column("vector"), width), np.ones((batch.num_rows, 1), np.int64)])
            now, was = (batch.column(c).to_numpy() for c in ("cluster", "was"))
            for j in range(k):
                sums[j] += points[now == j].sum(0) - points[was == j].sum(0)
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()),
                                          pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    return add


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int = 10, key: str = "vec_id",
                    vector: str = "vector") -> tuple[DataFrame, list[list[int]]]:
    """`key`, cluster and distance (squared) of each vector, and the final centroids.

    `vectors` holds arrays of whole numbers as long as the given centroids, none null. Each
    round assigns all vectors to their nearest centroid (ties: the smaller number) and moves
    every centroid that has vectors to their mean, rounded down. At the end vectors are
    assigned once more. All sums are exact, so results do not depend on partitions. Repeated
    rows count each time, null keys are kept, and other columns are ignored. Without
    centroids there is no result. Every round's filter names all clusters: use a few hundred at most.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector"))
    kind = points.schema["key"].dataType.simpleString()
    if not centroids:
        return points.select(F.col("key").alias(key), F.lit(0).alias("cluster"),
                             F.lit(0).cast("long").alias("distance")).where("false"), []
    now = np.array(centroids, np.int64)
    k, width = now.shape
    folder = shared_dir(spark, "clusters", unique=True)
    schema = f"key {kind}, vector array<bigint>, was int, cluster int, until double"
    drifted, runs = np.zeros(k), []
    sums = [[0] * (width + 1) for _ in range(k)]
    due = points.withColumn("cluster", F.lit(-1))
    for n in range(rounds + 1):
        runs.append(f"{folder}/run={n}")
        due.mapInArrow(_rescan(now, drifted), schema).sortWithinPartitions("cluster", "until").write.parquet(runs[-1])
        if n == rounds:
            break
        changed = spark.read.schema(schema).parquet(runs[-1]).where("cluster <> was").select("vector", "was", "cluster")
        totals = (changed.mapInArrow(_moved(k, width), "cluster int, place int, total long").groupBy("cluster", "place")
                  .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        for row in totals.collect():
            sums[row["cluster"]][row["place"]] += int(row["total"])
        moved = np.array([[x // s[-1] for x in s[:-1]] if s[-1] else c.tolist() for s, c in zip(sums, now)], np.int64)
        drift = np.sqrt(((moved - now) ** 2).sum(1))
        others = [max((d for i, d in enumerate(drift) if i != j), default=0.0) for j in range(k)]
        before, drifted, now = drifted, drifted + drift + others, moved
        if not drift.any():
            break
        # What was taken out earlier lies below `before`; its newer entry is in a later run.
        opened = [(F.col("cluster") == j) & (F.col("until") > float(b)) & (F.col("until") <= float(d))
                  for j, (b, d) in enumerate(zip(before, drifted)) if d > b]
        due = spark.read.schema(schema).parquet(*runs).where(reduce(or_, opened)).select("key", "vector", "cluster")
    kept = reduce(or_, [(F.col("cluster") == j) & (F.col("until") > float(d)) for j, d in enumerate(drifted)])

    def measure(batches):
        for batch in batches:
            apart = _matrix(batch.column("vector"), width) - now[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("cluster"),
                                              pa.array(np.einsum("ij,ij->i", apart, apart))], ["key", "cluster", "distance"])

    found = spark.read.schema(schema).parquet(*runs).where(kept).select("key", "vector", "cluster").mapInArrow(
        measure, f"key {kind}, cluster int, distance long")
    return found.withColumnRenamed("key", key), now.tolist()


def grid_vectors(vectors: DataFrame, vector: str, width: int, steps: int = 1024) -> DataFrame:
    """Only the rows whose vector has `width` components, none null or non-finite, each turned
    into the whole number of `steps` per unit below it."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    return (vectors.where((F.size(vector) == width) & F.forall(vector, finite))
            .withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * steps))))


def embedding_clusters(spark, data_dir: str, k: int = 8, width: int = 64, seed: int = 3) -> DataFrame:
    """Cluster of each embedding. The first centroids are the vectors whose seeded ids hash lowest."""
    vectors = grid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"),
                           "embedding", width)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(rank.asc_nulls_last(), "embedding").limit(k).select("embedding").collect()
    found, centroids = cluster_vectors(vectors, [r.embedding for r in start], vector="embedding")
    found = found.checkpoint()
    named = spark.createDataFrame([(j, ",".join(map(str, c))) for j, c in enumerate(centroids)], "cluster int, listed string")
    # One row a cluster.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2("listed", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Running sums and positions in a global order, computed without a single-task window.

A window partitioned only by a model name or a class label puts every row of
that partition into one task. Instead, rows are range-bucketed on the order key
(bucket edges from a mergeable quantile sketch, so buckets hold similar row
counts), each bucket accumulates locally in its own window partition, and a
small per-bucket totals table provides the offsets of all earlier buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, partition_by: list[str], order_by: list[str], sums: list[str],
                   descending: bool = False, buckets: int = 1024, accuracy: int = 10000,
                   prefix: str = "cum_", peek: Sequence[str] = ()) -> DataFrame:
    """Add `<prefix><col>` running sums (inclusive of the row) for each column in
    `sums`, and `position` (0-based), within each `partition_by` group in the
    order of `order_by` (ascending unless `descending`). For each column in `peek`,
    `next_<col>` is the value of the row that follows, null for the last one.

    The first order column must be numeric; rows equal on it share a bucket, and
    the remaining order columns break ties within the bucket. A task holds about one of
    `buckets` equal parts of a group, so raise their number with the rows of the largest.
    """
    key = order_by[0]
    fractions = [i / buckets for i in range(1, buckets)]
    # A sketch depends on the order in which parts arrive. Its edges are stored, so that rows
    # and totals below use the same ones. One row per group.
    edges = df.groupBy(*partition_by).agg(
        F.percentile_approx(F.col(key).cast("double"), fractions, accuracy).alias("_edges")).checkpoint()
    # Every so many edges one is looked at first, then only those up to the next.
    stride = math.isqrt(buckets)
    edges = edges.withColumn("_coarse", F.filter("_edges", lambda e, i: (i + 1) % stride == 0))
    below = lambda array: F.size(F.filter(array, lambda e: e < F.col(key).cast("double")))
    start = below(F.col("_coarse")) * stride
    bucket = start + below(F.slice("_edges", start + 1, F.lit(stride - 1)))
    if descending:
        bucket = F.lit(buckets - 1) - bucket
    on = partition_by if partition_by else None
    tagged = (df.join(edges, on=on, how="inner") if on else df.crossJoin(F.broadcast(edges))) \
        .withColumn("_bucket", bucket.cast("int")).drop("_edges", "_coarse")

    # A bucket's first row follows the last row of the bucket before.
    first = [(F.max_by if descending else F.min_by)(F.struct(*peek), F.struct(*order_by)).alias("_first")] if peek else []
    totals = tagged.groupBy(*partition_by, "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"), *first, *[F.sum(c).alias(f"_tot_{c}") for c in sums])
    by_bucket = Window.partitionBy(*partition_by).orderBy("_bucket")
    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_by, "_bucket", *[F.lead("_first").over(by_bucket).alias("_ahead") for _ in first],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums])

    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]
    within = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_cols)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = tagged.join(offsets, on=[*partition_by, "_bucket"], how="inner")
    out = joined.withColumns({
        "position": (F.col("_off_rows") + F.row_number().over(within) - 1).cast("bigint"),
        **{f"{prefix}{c}": F.col(f"_off_{c}") + F.sum(c).over(running) for c in sums},
        **{f"next_{c}": F.coalesce(F.lead(c).over(within), F.col(f"_ahead.{c}")) for c in peek},
    })
    return out.drop("_bucket", "_ahead", "_off_rows", *[f"_off_{c}" for c in sums])


def hash_unit(seed: int, key: str) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) from a seed and a key column."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def hash_rank(df: DataFrame, partition_by: list[str], key: str, seed: int, buckets: int = 1024) -> DataFrame:
    """Add `hash_pos`: the 0-based position of each row within its partition when
    rows are shuffled by a seeded hash of `key` (ties broken by the key)."""
    ranked = running_totals(df.withColumn("_u", hash_unit(seed, key)), partition_by, ["_u", key], [],
                            buckets=buckets)
    return ranked.withColumnRenamed("position", "hash_pos").drop("_u")

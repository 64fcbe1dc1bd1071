"""Isotonic calibration: scores become probabilities that never fall as the score rises.

The best non-decreasing fit pools neighbouring scores until the mean outcome of the pools
rises. Pooling may start anywhere, so ranges of scores are pooled side by side first, and
only the pools that are left are pooled per model. Rising means of 0/1 outcomes need ever
more rows each: n customers leave at most about n^(2/3) pools.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.session import checkpoint_root


def pool_rising(customers: list[int], positives: list[int]) -> list[int]:
    """For each entry, in score order, the position of the first entry of its pool."""
    pools: list[tuple[int, int, int]] = []
    for start, (n, pos) in enumerate(zip(customers, positives)):
        while pools and pools[-1][2] * n >= pos * pools[-1][1]:
            start, more, more_pos = pools.pop()
            n, pos = n + more, pos + more_pos
        pools.append((start, n, pos))
    ends = [start for start, _, _ in pools[1:]] + [len(customers)]
    return [start for (start, _, _), end in zip(pools, ends) for _ in range(start, end)]


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds `pool`, the lowest score of each row's pool, to one model's rows."""
    rows = rows.sort_values("p", ignore_index=True)
    first = pool_rising(rows["customers"].tolist(), rows["positives"].tolist())
    return rows.assign(pool=rows["p"].to_numpy()[first])


def isotonic_calibration(scored: DataFrame, by: str = "model") -> DataFrame:
    """Per model and distinct score, its customers and the calibrated probability.

    Scores or outcomes that are null are left out."""
    spark = scored.sparkSession
    checkpoint_root(spark)
    scores = scored.where(F.col("p").isNotNull() & F.col("y").isNotNull()).groupBy(by, "p").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("y").cast("bigint")).alias("positives"))

    def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One range of scores; its size is that of a shuffle partition.
        parts = list(batches)
        if parts:
            for _, rows in pd.concat(parts).groupby(by, dropna=False):
                yield _pooled(rows)

    name = scores.schema[by].dataType.simpleString()
    schema = f"`{by}` {name}, p double, customers bigint, positives bigint, pool double"
    # Stored, because a second computation might cut the ranges elsewhere.
    ranges = scores.repartitionByRange(by, "p").mapInPandas(pool_ranges, schema).checkpoint()
    pools = ranges.groupBy(by, F.col("pool").alias("p")).agg(
        F.sum("customers").alias("customers"), F.sum("positives").alias("positives"))
    final = pools.groupBy(by).applyInPandas(_pooled, schema)
    level = final.groupBy(by, "pool").agg((F.sum("positives") / F.sum("customers")).alias("calibrated_p"))
    levels = final.join(level, on=[by, "pool"]).select(by, F.col("p").alias("pool"), "calibrated_p")
    return ranges.join(levels, on=[by, "pool"]).select(by, "p", "customers", "calibrated_p")

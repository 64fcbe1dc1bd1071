"""Profiles of a raw table: shape, types, missing values, duplicates, ranges,
summary statistics and a stable preview. Each is one aggregation pass."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators.quantiles import exact_quantiles


def _is_floating(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _missing(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    return (c.isNull() | F.isnan(c)) if _is_floating(field.dataType) else c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, simple type name, non-null count, and table rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").cast("bigint").alias("non_null"), F.col("_rows").cast("bigint").alias("rows"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: percent of rows that are null (or NaN for floating columns)."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.when(_missing(f), 1)).alias(f"_m{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.try_divide(F.lit(100.0) * F.col(f"_m{i}"), F.col("_rows")).alias("null_pct"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)))


def null_percentages(df: DataFrame) -> F.Column:
    """Aggregate expression: map of column name to percent missing."""
    fields = df.schema.fields
    return F.map_from_arrays(
        F.array(*[F.lit(f.name) for f in fields]),
        F.array(*[F.try_divide(F.lit(100.0) * F.count(F.when(_missing(f), 1)), F.count(F.lit(1))) for f in fields]))


def duplicate_count(df: DataFrame, row_hash: Column | None = None, task_rows: int = 1_000_000) -> DataFrame:
    """Rows, and rows that repeat an earlier row on every column (nulls equal).

    Rows are told apart by two hashes of 64 bits each over all columns, so 16 bytes of each are
    shuffled, however many repeat. `row_hash` may replace the first of them. A task counts about
    `task_rows` rows: in memory hashes take several times as much as shuffled, and would spill."""
    # Hashes pass over nulls, so where a row has them is hashed as well.
    parts = [*df.columns, *[F.isnull(c) for c in df.columns]]
    first, second = (F.xxhash64(F.lit(seed), *parts) for seed in (1, 2))
    hashes = df.select((first if row_hash is None else row_hash).alias("_a"), second.alias("_b"))
    # Dealt before they are counted: most are unique, so counting first would only fill memory.
    tasks = max(1, math.ceil(df.count() / task_rows))
    groups = hashes.repartition(tasks, "_b").groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    rows = F.coalesce(F.sum("_n"), F.lit(0))
    return groups.agg(rows.alias("rows"), (rows - F.count(F.lit(1))).alias("duplicates"))


def date_range(df: DataFrame, column: str = "invoice_ts") -> DataFrame:
    """Smallest and largest value of a timestamp column."""
    return df.agg(F.min(column).alias("date_min"), F.max(column).alias("date_max"))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_e")).select("_e.column_name", "_e.v")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"])
    wide = qs.groupBy("column_name").agg(*[
        F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(name)
        for i, name in enumerate(["p25", "p50", "p75"])])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (stats.join(wide, on="column_name", how="left")
            .select("column_name", F.col("count").cast("bigint"), "mean", "std", "min", "p25", "p50", "p75", "max")
            .orderBy(order))


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """First n rows in a stable order (ascending, nulls first); Spark plans this as a top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)

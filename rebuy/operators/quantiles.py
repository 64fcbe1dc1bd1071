"""Exact and approximate quantiles that scale past one aggregation buffer.

Spark's exact `percentile` keeps every distinct value of a group in one map and
merges it in a single task, which does not survive billions of distinct
values. `exact_quantiles` instead finds the values at the needed ranks by
repeated histogram narrowing: each round is one distributed aggregation that
counts rows per value bin inside the still-open ranges, which fixes how many
rows lie below each bin, so the open range shrinks to the bin that holds the
wanted rank. When a range holds few rows, a window over just those rows picks
the exact row. The Spark driver only sees per-bin counts.

The interpolation is the usual linear one: for fraction f over n sorted values,
h = f * (n - 1) and the quantile is v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GROUP = "_qgroup"
_X = "_qx"


@dataclass
class _Range:
    rid: int
    group: tuple
    lo: float
    hi: float
    count: int
    below: int  # rows of the group strictly before this range's lowest value
    ranks: set = field(default_factory=set)  # absolute 0-based ranks sought here


def _prepared(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    x = F.col(value).cast("double")
    cols = [F.col(c) for c in by] if by else [F.lit(0).alias(_GROUP)]
    return df.select(*cols, x.alias(_X)).where(x.isNotNull() & ~F.isnan(x))


def _group_cols(by: list[str]) -> list[str]:
    return list(by) if by else [_GROUP]


def _ratio(f: float) -> Fraction:
    """The simple ratio that a fraction stands for, such as 7/10 for 0.7, so that positions
    that are whole numbers come out as such; else the exact value of the float."""
    simple = Fraction(f).limit_denominator(100_000)
    return simple if float(simple) == f else Fraction(f)


def _rank_bounds(n1: F.Column, f: float) -> tuple[F.Column, F.Column]:
    """Whole positions around n1 * f."""
    ratio = _ratio(f)
    if ratio.denominator > 100_000:
        return F.floor(n1 * F.lit(float(f))), F.ceil(n1 * F.lit(float(f)))
    over = F.pmod(n1 * ratio.numerator, F.lit(ratio.denominator).cast("bigint"))
    low = ((n1 * ratio.numerator - over) / ratio.denominator).cast("bigint")
    return low, low + F.when(over > 0, 1).otherwise(0)


def _rank_targets(n: int, fractions: list[float]):
    out = []
    for f in fractions:
        ratio = _ratio(f)
        h = (n - 1) * (ratio if ratio.denominator <= 100_000 else f)
        lo = math.floor(h)
        hi = math.ceil(h)
        out.append((float(h), lo, min(hi, n - 1)))
    return out


# First-round bins: 64 per octave of |x|, mirrored for negative values, so the
# bin is a non-decreasing function of x that needs no minimum or maximum.
_LOG_BINS_PER_OCTAVE = 64
_LOG_OFFSET = 200_000
_INF_BIN = 1_000_000


def _log_bin() -> F.Column:
    x = F.col(_X)
    mag = F.floor(F.log2(F.abs(x)) * F.lit(_LOG_BINS_PER_OCTAVE)) + F.lit(_LOG_OFFSET)
    return (F.when(x == float("inf"), F.lit(_INF_BIN))
            .when(x == float("-inf"), F.lit(-_INF_BIN))
            .when(x > 0, mag)
            .when(x < 0, -mag)
            .otherwise(F.lit(0))).cast("bigint")


def exact_quantiles(df: DataFrame, value: str, fractions: list[float], by: list[str] | None = None,
                    bins: int = 2048, small_range_rows: int = 200_000, max_groups: int = 100_000,
                    max_rounds: int = 64) -> DataFrame:
    """Exact linearly interpolated quantiles of `value` per group.

    Returns one row per group and fraction: the group columns, `q_index`
    (position in `fractions`), `fraction` and `quantile` (double). Null and NaN
    values are ignored; a group without values has no rows.
    """
    spark = df.sparkSession
    by = list(by or [])
    gcols = _group_cols(by)
    # Every pass reads only the group key and the value: keep that projection
    # (a few bytes per row, spilling to disk when large) instead of re-running
    # the upstream plan for each pass.
    data = _prepared(df, value, by).persist(StorageLevel.MEMORY_AND_DISK)
    cached: list[DataFrame] = [data]
    try:
        return _exact_quantiles(spark, data, by, gcols, fractions, bins, small_range_rows, max_groups, max_rounds,
                                cached)
    finally:
        for c in cached:
            c.unpersist()


def _first_round(data: DataFrame, gcols, fractions, max_rows: int):
    """Bins of a monotone log-scale histogram that hold a wanted rank, with the
    exact number of rows before each; the running counts are windowed per group
    over the (few) occupied bins."""
    hist = data.groupBy(*gcols, _log_bin().alias("_bin")).agg(
        F.count(F.lit(1)).alias("c"), F.min(_X).alias("vmin"), F.max(_X).alias("vmax"))
    before = Window.partitionBy(*gcols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumns({
        "below": F.coalesce(F.sum("c").over(before), F.lit(0)),
        "n": F.sum("c").over(Window.partitionBy(*gcols)),
    })
    n1 = F.col("n") - 1
    ranks = F.array(*[e for f in fractions for e in _rank_bounds(n1, f)])
    hit = F.filter(ranks, lambda k: (k >= F.col("below")) & (k < F.col("below") + F.col("c")))
    picked = hist.withColumn("_ranks", F.array_distinct(hit)).where(F.size("_ranks") > 0)
    rows = picked.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError("too many groups for exact_quantiles; use approx_quantiles")
    return rows


def _exact_quantiles(spark, data, by, gcols, fractions, bins, small_range_rows, max_groups, max_rounds, cached):
    max_rows = max_groups * 2 * max(1, len(fractions))
    first = _first_round(data, gcols, fractions, max_rows)

    ranges: list[_Range] = []
    wanted: dict[tuple, list] = {}
    for rid, row in enumerate(first):
        group = tuple(row[c] for c in gcols)
        n = row["n"]
        if group not in wanted:
            wanted[group] = (n, _rank_targets(n, fractions))
        ranges.append(_Range(rid, group, row["vmin"], row["vmax"], row["c"], row["below"],
                             {int(k) for k in row["_ranks"]}))

    values: dict[tuple, float] = {}  # (group, rank) -> value
    next_id = len(ranges)
    rounds = 0
    open_ranges = ranges
    while open_ranges:
        rounds += 1
        resolved = [r for r in open_ranges if r.lo == r.hi]
        for r in resolved:
            for k in r.ranks:
                values[(r.group, k)] = r.lo
        small = [r for r in open_ranges if r.lo != r.hi and (r.count <= small_range_rows or rounds > max_rounds)]
        big = [r for r in open_ranges if r.lo != r.hi and r.count > small_range_rows and rounds <= max_rounds]
        if small:
            values.update(_select_in_ranges(spark, data, gcols, small))
        if not big:
            break
        open_ranges = []
        hist = _histogram(spark, data, gcols, big, bins)
        for r in big:
            rows = sorted(hist.get(r.rid, []))  # (bin, count, min, max)
            cum = r.below
            children: dict[int, _Range] = {}
            for b, cnt, vmin, vmax in rows:
                for k in r.ranks:
                    if cum <= k < cum + cnt:
                        child = children.get(b)
                        if child is None:
                            child = _Range(next_id, r.group, vmin, vmax, cnt, cum, set())
                            next_id += 1
                            children[b] = child
                        child.ranks.add(k)
                cum += cnt
            open_ranges.extend(children.values())

    out = []
    for group, (n, targets) in wanted.items():
        for i, (h, a, b) in enumerate(targets):
            va, vb = values[(group, a)], values[(group, b)]
            q = va if a == b or va == vb else va + (h - a) * (vb - va)
            out.append(group + (i, float(fractions[i]), float(q)))

    schema_fields = [f for f in data.schema.fields if f.name in gcols]
    schema = T.StructType(schema_fields + [
        T.StructField("q_index", T.IntegerType(), False),
        T.StructField("fraction", T.DoubleType(), False),
        T.StructField("quantile", T.DoubleType(), False),
    ])
    result = spark.createDataFrame(out, schema)
    return result if by else result.drop(_GROUP)


def _ranges_frame(spark, gcols, data_schema, ranges: list[_Range]) -> DataFrame:
    fields = [f for f in data_schema.fields if f.name in gcols]
    schema = T.StructType(fields + [
        T.StructField("_rid", T.IntegerType(), False),
        T.StructField("_lo", T.DoubleType(), False),
        T.StructField("_hi", T.DoubleType(), False),
    ])
    rows = [r.group + (r.rid, float(r.lo), float(r.hi)) for r in ranges]
    return spark.createDataFrame(rows, schema)


def _in_ranges(spark, data: DataFrame, gcols, ranges: list[_Range]) -> DataFrame:
    if gcols == [_GROUP]:
        # A single group has two ranges a fraction at most, which need no join.
        picked = F.coalesce(*[F.when(F.col(_X).between(r.lo, r.hi), F.struct(
            F.lit(r.rid).alias("_rid"), F.lit(float(r.lo)).alias("_lo"), F.lit(float(r.hi)).alias("_hi"))) for r in ranges])
        near = F.col(_X).between(min(r.lo for r in ranges), max(r.hi for r in ranges))
        return data.where(near).select(_X, picked.alias("_range")).where(F.col("_range").isNotNull()).select(_X, "_range.*")
    # The ranges table is one row per open range (bounded by groups x ranks),
    # so broadcasting it is safe; ranges of one group are disjoint, so each
    # data row joins at most one range.
    table = F.broadcast(_ranges_frame(spark, gcols, data.schema, ranges))
    cond = [data[c].eqNullSafe(table[c]) for c in gcols] + [data[_X] >= table["_lo"], data[_X] <= table["_hi"]]
    return data.join(table, on=cond, how="inner").select(data[_X], table["_rid"], table["_lo"], table["_hi"])


def _histogram(spark, data, gcols, ranges: list[_Range], bins: int) -> dict[int, list]:
    joined = _in_ranges(spark, data, gcols, ranges)
    width = F.col("_hi") - F.col("_lo")
    b = F.least(F.floor((F.col(_X) - F.col("_lo")) / width * F.lit(bins)).cast("int"), F.lit(bins - 1))
    hist = (joined.withColumn("_bin", b)
            .groupBy("_rid", "_bin")
            .agg(F.count(F.lit(1)).alias("c"), F.min(_X).alias("vmin"), F.max(_X).alias("vmax")))
    out: dict[int, list] = {}
    for row in hist.collect():
        out.setdefault(row["_rid"], []).append((row["_bin"], row["c"], row["vmin"], row["vmax"]))
    return out


def _select_in_ranges(spark, data, gcols, ranges: list[_Range]) -> dict:
    joined = _in_ranges(spark, data, gcols, ranges)
    pos = F.row_number().over(Window.partitionBy("_rid").orderBy(_X)) - 1
    by_rid = {r.rid: r for r in ranges}
    wanted = [(r.rid, k - r.below) for r in ranges for k in r.ranks]
    want_df = spark.createDataFrame(wanted, "_rid int, _pos int")
    picked = (joined.withColumn("_pos", pos)
              .join(F.broadcast(want_df), on=["_rid", "_pos"], how="inner")
              .select("_rid", "_pos", _X).collect())
    out = {}
    for row in picked:
        r = by_rid[row["_rid"]]
        out[(r.group, r.below + row["_pos"])] = row[_X]
    return out


def approx_quantiles(df: DataFrame, value: str, fractions: list[float], by: list[str] | None = None,
                     relative_error: float = 0.001) -> DataFrame:
    """Quantiles with bounded rank error from Spark's mergeable sketch
    (`percentile_approx`), in one pass with partial aggregation.

    Same output layout as `exact_quantiles`.
    """
    by = list(by or [])
    accuracy = int(math.ceil(1.0 / relative_error))
    x = F.col(value).cast("double")
    clean = df.where(x.isNotNull() & ~F.isnan(x))
    agg = clean.groupBy(*by).agg(F.percentile_approx(x, [float(f) for f in fractions], accuracy).alias("_qs"))
    idx = F.posexplode("_qs")
    out = agg.select(*by, idx.alias("q_index", "quantile"))
    frac = F.element_at(F.array(*[F.lit(float(f)) for f in fractions]), F.col("q_index") + 1)
    return out.select(*by, F.col("q_index").cast("int"), frac.alias("fraction"), F.col("quantile").cast("double"))

"""Descriptive tables behind the charts: monthly revenue, top countries, class
balance, feature histograms and yearly customer summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue / 1000 per calendar month (labelled by month end) from the first to
    the last month with lines; months without lines show 0."""
    month_end = F.last_day(F.to_date("invoice_ts"))
    sums = clean.groupBy(month_end.alias("month_end")).agg(F.sum("revenue").alias("_rev"))
    # The calendar spans the data's months: one row per month, built from a
    # one-row bounds aggregate.
    calendar = sums.agg(F.min("month_end").alias("_lo"), F.max("month_end").alias("_hi")).select(
        F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("_start")).select(F.last_day("_start").alias("month_end"))
    return calendar.join(sums, on="month_end", how="left").select(
        "month_end", (F.coalesce(F.col("_rev"), F.lit(0.0)) / F.lit(1000.0)).alias("revenue_k"))


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k countries (as written) with the most revenue, in thousands; ties by name."""
    sums = clean.groupBy("country").agg((F.sum("revenue") / F.lit(1000.0)).alias("revenue_k"))
    top = sums.orderBy(F.col("revenue_k").desc(), F.col("country").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue_k").desc(), F.col("country").asc()))
    return top.select(rank.cast("int").alias("rank"), "country", "revenue_k")


def class_balance(labels: DataFrame) -> DataFrame:
    """Customers per label value, the total, and each value's percentage."""
    counts = labels.groupBy("repurchase").agg(F.count(F.lit(1)).alias("customers"))
    total = labels.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col("repurchase").cast("int"), F.col("customers").cast("bigint"), F.col("total").cast("bigint"),
        (F.lit(100.0) * F.col("customers") / F.col("total")).alias("pct"))


def histogram_features() -> dict:
    """The histogrammed features: recency, frequency and ln(1 + monetary)."""
    return {
        "recency": F.col("recency").cast("double"),
        "frequency": F.col("frequency").cast("double"),
        "log_monetary": F.log1p("monetary"),
    }


def rfm_histograms(features: DataFrame, bins: int = 40, columns: dict | None = None) -> DataFrame:
    """Equal-width histograms per feature; bin i covers [lo + i*w, lo + (i+1)*w) with
    the last bin closed. Empty bins appear with 0. A constant feature uses
    [lo - 0.5, hi + 0.5]."""
    columns = columns or histogram_features()
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.alias("x")) for name, expr in columns.items()
    ])).alias("_e")).select("_e.feature", "_e.x").where(F.col("x").isNotNull())
    raw = long.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    bounds = raw.select(
        "feature",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # bounds has one row per feature.
    tagged = long.join(F.broadcast(bounds), on="feature", how="inner")
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int"), F.lit(0)), F.lit(bins - 1))
    tagged = tagged.withColumn("_g", guess)
    low_edge = F.col("lo") + F.col("_g") * F.col("w")
    high_edge = F.col("lo") + (F.col("_g") + 1) * F.col("w")
    fixed = (F.when((F.col("x") < low_edge) & (F.col("_g") > 0), F.col("_g") - 1)
             .when((F.col("x") >= high_edge) & (F.col("_g") < bins - 1), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = tagged.withColumn("bin", fixed).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = bounds.crossJoin(F.broadcast(features.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))))
    return grid.join(counts, on=["feature", "bin"], how="left").select(
        "feature", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))


def customer_year_summary(clean: DataFrame) -> DataFrame:
    """Spend, distinct invoices and mean ticket per customer and calendar year."""
    return clean.groupBy("customer_id", F.year("invoice_ts").alias("year")).agg(
        F.sum("revenue").alias("spend"), F.count_distinct("invoice").alias("invoices")
    ).select("customer_id", F.col("year").cast("int"), "spend", F.col("invoices").cast("bigint"),
             F.try_divide("spend", "invoices").alias("mean_ticket"))

"""Customers over time: retention of monthly cohorts and drift of their features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.expressions import ntz, whole_days
from rebuy.operators.ranking import running_totals
from rebuy.session import checkpoint_root

# Every third month over the span of the lines.
DRIFT_CUTOFFS = tuple(dt.datetime(y, m, 9) for y, m in
                      [(2010, 6), (2010, 9), (2010, 12), (2011, 3), (2011, 6), (2011, 9), (2011, 12)])
DRIFT_FEATURES = ("recency", "frequency", "monetary")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per cohort (the month of a customer's first line) and month since: customers who
    buy, their share of the cohort, and revenue. Months in which nobody buys have zeros.

    Lines shrink to one row per customer and month first, so a customer's window
    partition holds no more rows than there are months."""
    checkpoint_root(clean.sparkSession)
    month = F.trunc(F.to_date("invoice_ts"), "month")
    months = clean.groupBy("customer_id", month.alias("month")).agg(F.sum("revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    # One row per pair of months; read three times below.
    active = months.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")).checkpoint()
    last = active.agg(F.max("month").alias("last"))
    sizes = active.where(F.col("cohort") == F.col("month")).select(
        "cohort", F.col("active_customers").alias("cohort_customers"))
    calendar = sizes.crossJoin(F.broadcast(last)).select(
        "cohort", "cohort_customers",
        F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    customers = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return calendar.join(active, on=["cohort", "month"], how="left").select(
        F.last_day("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_customers", customers.alias("active_customers"),
        (customers / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def rfm_at_cutoffs(clean: DataFrame, cutoffs=DRIFT_CUTOFFS) -> DataFrame:
    """Recency, frequency and monetary (to 2 places) of each customer with history at each
    cutoff: `at` (position of the cutoff), customer_id, feature, value.

    All cutoffs share one pass over the lines, which keeps conditional sums per cutoff."""
    def before(c):
        return F.col("invoice_ts") < ntz(c)

    per_invoice = clean.where(before(max(cutoffs))).groupBy("customer_id", "invoice").agg(
        F.min("invoice_ts").alias("first_ts"),
        *[F.max(F.when(before(c), F.col("invoice_ts"))).alias(f"last_{i}") for i, c in enumerate(cutoffs)],
        *[F.sum(F.when(before(c), F.col("revenue"))).alias(f"revenue_{i}") for i, c in enumerate(cutoffs)])
    invoice = F.col("invoice").isNotNull()
    per_customer = per_invoice.groupBy("customer_id").agg(*[agg for i, c in enumerate(cutoffs) for agg in (
        F.max(f"last_{i}").alias(f"last_{i}"), F.sum(f"revenue_{i}").alias(f"revenue_{i}"),
        F.count(F.when(invoice & (F.col("first_ts") < ntz(c)), 1)).alias(f"invoices_{i}"))])
    values = F.array(*[
        F.struct(F.lit(i).alias("at"), F.lit(name).alias("feature"), value.cast("double").alias("value"))
        for i, c in enumerate(cutoffs) for name, value in (
            ("recency", whole_days(F.col(f"last_{i}"), ntz(c))),
            ("frequency", F.when(F.col(f"last_{i}").isNotNull(), F.col(f"invoices_{i}"))),
            ("monetary", F.round(f"revenue_{i}", 2)))])
    return per_customer.select("customer_id", F.explode(values).alias("v")).select(
        "customer_id", "v.*").where(F.col("value").isNotNull())


def rfm_drift(clean: DataFrame, cutoffs=DRIFT_CUTOFFS) -> DataFrame:
    """How far each feature's distribution moved since the cutoff before: means and the
    greatest distance between the two cumulative shares (Kolmogorov-Smirnov).

    Means and distance are null where a cutoff that they need has no customers."""
    counts = rfm_at_cutoffs(clean, cutoffs).groupBy("at", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    # A cutoff's values count as its own and as the next cutoff's previous ones.
    sides = F.array(F.struct(F.col("at"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("then")),
                    F.struct((F.col("at") + 1).alias("at"), F.lit(0).cast("bigint").alias("now"),
                             F.col("n").alias("then")))
    checkpoint_root(clean.sparkSession)
    values = (counts.select("feature", "value", F.explode(sides).alias("s")).select("feature", "value", "s.*")
              .where(F.col("at").between(1, len(cutoffs) - 1))
              .groupBy("at", "feature", "value").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
              .checkpoint())
    totals = values.groupBy("at", "feature").agg(
        F.sum("now").alias("customers"), F.sum("then").alias("previous_customers"),
        F.try_divide(F.sum(F.col("value") * F.col("now")), F.sum("now")).alias("mean_value"),
        F.try_divide(F.sum(F.col("value") * F.col("then")), F.sum("then")).alias("previous_mean"))
    shares = running_totals(values, ["at", "feature"], ["value"], ["now", "then"]).join(
        totals.select("at", "feature", "customers", "previous_customers"), on=["at", "feature"])
    distance = F.abs(F.try_divide("cum_now", "customers") - F.try_divide("cum_then", "previous_customers"))
    ks = shares.groupBy("at", "feature").agg(F.max(distance).alias("ks_distance"))
    grid = clean.sparkSession.createDataFrame(
        [(i, name) for i in range(1, len(cutoffs)) for name in DRIFT_FEATURES], "at int, feature string")
    cutoff = F.element_at(F.array(*[ntz(c) for c in cutoffs]), F.col("at") + 1)
    return grid.join(totals, on=["at", "feature"], how="left").join(ks, on=["at", "feature"], how="left").select(
        cutoff.alias("cutoff"), "feature",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "previous_customers")],
        "mean_value", "previous_mean", "ks_distance")

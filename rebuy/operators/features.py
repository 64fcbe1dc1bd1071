"""Per-customer features over history lines (lines before the cutoff).

Everything is a grouped aggregate or a window keyed by customer. The expensive
parts are written so that a customer holding a large share of all lines does not
end up whole in one task: plain aggregates are combined on the map side, the
gap windows are partitioned by customer and month with a small carry table
stitching consecutive months together, and lines are summed up by visit before
they meet the customer's time bounds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.expressions import micros_between, ntz, whole_days
from rebuy.operators import labels as L
from rebuy.operators.clean import DEFAULT_WINDOW, Horizon, history, in_label_window
from rebuy.session import checkpoint_root

HOME_COUNTRY = "United Kingdom"
RECENT_WINDOWS = (30, 60, 90)
NO_GAP_MEAN = 999.0

# Canonical feature order of the baseline (12) and enriched (30) sets.
FEATURES_12 = [
    "recency", "tenure", "frequency", "n_lines", "n_products", "monetary", "avg_ticket",
    "avg_line", "avg_qty", "std_revenue", "is_uk", "buys_per_month",
]
FEATURES_30 = FEATURES_12 + [
    "day_of_week_mode", "hour_mode", "weekend_ratio", "ipi_mean", "ipi_std", "ipi_cv",
    "revenue_trend", "freq_last30d", "freq_last60d", "freq_last90d", "product_diversity",
    "revenue_per_product", "recency_x_freq", "monetary_per_tenure", "n_countries",
    "log_monetary", "log_std_revenue", "log_avg_ticket",
]


@dataclass(frozen=True)
class Purchases:
    """What the features need of the lines, far fewer rows than these. `visits` has one row per customer,
    invoice, time and country; `products` has one per customer and stock code, with its first time."""

    visits: DataFrame
    products: DataFrame


def _visits(clean: DataFrame) -> DataFrame:
    revenue = F.col("revenue")
    return clean.groupBy("customer_id", "invoice", "invoice_ts", "country").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(revenue).alias("_rev"), F.sum(F.col("quantity").cast("double")).alias("_qty"),
        (F.var_pop(revenue) * F.count(revenue)).alias("_squares"), F.min(revenue).alias("_least"), F.max(revenue).alias("_most"))


def _products(clean: DataFrame) -> DataFrame:
    """Stock codes are told apart by case."""
    return (clean.where(F.col("stock_code").isNotNull()).groupBy("customer_id", "stock_code")
            .agg(F.min("invoice_ts").alias("invoice_ts")))


def purchases(clean: DataFrame) -> Purchases:
    """The stored purchases of all times, from which tables at several cutoffs can be made."""
    checkpoint_root(clean.sparkSession)
    return Purchases(_visits(clean).checkpoint(), _products(clean).checkpoint())


def _window_purchases(clean: DataFrame, window: Horizon) -> Purchases:
    """Purchases for the features at one cutoff. Only visits are read more than once, so only they are stored."""
    checkpoint_root(clean.sparkSession)
    visits = _visits(clean.where(F.col("invoice_ts") <= ntz(window.end))).checkpoint()
    return Purchases(visits, _products(history(clean, window)))


def _most_frequent(number: F.Column, n: int) -> F.Column:
    """The number from 0 to n - 1 that most lines have, the smallest of several."""
    lines = F.array(*[F.sum(F.when(number == i, F.col("_lines")).otherwise(0)) for i in range(n)])
    return (F.array_position(lines, F.array_max(lines)) - 1).cast("int")


def _line_aggregates(enrich: bool):
    """Per-customer aggregates over visits."""
    ts, lines = F.col("invoice_ts"), F.sum("_lines")
    aggs = [
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        lines.alias("n_lines"),
        F.sum("_rev").alias("monetary"),
        (F.sum("_rev") / lines).alias("avg_line"),
        (F.sum("_qty") / lines).alias("avg_qty"),
        F.sum("_squares").alias("_squares"),
        (F.min("_least") == F.max("_most")).alias("_even"),
    ]
    if enrich:
        weekday = F.weekday(ts)
        aggs += [
            _most_frequent(weekday, 7).alias("day_of_week_mode"),
            _most_frequent(F.hour(ts), 24).alias("hour_mode"),
            (F.sum(F.when(weekday >= 5, F.col("_lines")).otherwise(0)) / lines).alias("weekend_ratio"),
        ]
    return aggs


def _countries(visits: DataFrame) -> DataFrame:
    """The country of most lines (of several the first by name), and the number of countries."""
    lines = F.when(F.col("country").isNotNull(), F.col("_lines")).otherwise(0)
    return visits.groupBy("customer_id", "country").agg(F.sum(lines).alias("_n")).groupBy("customer_id").agg(
        F.min_by("country", F.struct(-F.col("_n"), "country")).alias("top_country"),
        F.count("country").alias("n_countries"))


def _halves(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue in the early and late half of each customer's time, and the squares by which the visits'
    mean revenues differ from that of the customer."""
    early = _half(F.col("invoice_ts"), F.col("_first_ts"), F.col("_last_ts")) == "early"
    revenue = F.col("_rev")
    joined = visits.join(lines.select("customer_id", "_first_ts", "_last_ts", "avg_line"), on="customer_id", how="inner")
    return joined.groupBy("customer_id").agg(
        F.sum(F.when(early, revenue).otherwise(F.lit(0.0))).alias("_e"),
        F.sum(F.when(~early, revenue).otherwise(F.lit(0.0))).alias("_l"),
        F.sum(F.col("_lines") * F.pow(revenue / F.col("_lines") - F.col("avg_line"), F.lit(2.0))).alias("_between"))


def _invoice_counts(hist: DataFrame, window: Horizon, enrich: bool, windows=RECENT_WINDOWS) -> DataFrame:
    """Distinct invoices per customer, overall and in the trailing windows, from
    one row per (customer, invoice)."""
    ts = F.col("invoice_ts")
    flags = []
    if enrich:
        flags = [F.max((ts >= ntz(window.cutoff - dt.timedelta(days=d))).cast("int")).alias(f"_in{d}")
                 for d in windows]
    per_invoice = hist.groupBy("customer_id", "invoice").agg(F.count(F.lit(1)).alias("_n"), *flags)
    # A null invoice is no invoice, but its customer still gets a row.
    named = F.col("invoice").isNotNull()
    return per_invoice.groupBy("customer_id").agg(
        F.count(F.col("invoice")).alias("frequency"),
        *([F.coalesce(F.sum(F.when(named, F.col(f"_in{d}"))), F.lit(0)).cast("bigint").alias(f"freq_last{d}d")
           for d in windows] if enrich else []))


def _rfm_columns(window: Horizon, home_country: str):
    cutoff = ntz(window.cutoff)
    recency = whole_days(F.col("_last_ts"), cutoff)
    tenure = whole_days(F.col("_first_ts"), cutoff)
    return {
        "recency": recency,
        "tenure": tenure,
        "avg_ticket": F.try_divide(F.col("monetary"), F.col("frequency")),
        "is_uk": F.coalesce((F.col("top_country") == F.lit(home_country)).cast("int"), F.lit(0)),
        "buys_per_month": F.col("frequency") / (F.greatest(tenure, F.lit(1)) / F.lit(30.0)),
    }


def customer_aggregates(clean: DataFrame, window: Horizon = DEFAULT_WINDOW, home_country: str = HOME_COUNTRY,
                        enrich: bool = False, bought: Purchases | None = None) -> DataFrame:
    """Every per-customer feature over history lines but those of the gaps between purchases.

    The lines are read twice, for visits and for products, unless `bought` has both. All else
    is made from these: invoice counts, modes, trend, and the spread of revenue, which is that
    within visits and that between them.
    """
    bought = bought or _window_purchases(clean, window)
    visits = history(bought.visits, window)
    lines = visits.groupBy("customer_id").agg(*_line_aggregates(enrich))
    products = history(bought.products, window).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_products"))
    counts = ["frequency", "n_products"] + ([f"freq_last{d}d" for d in RECENT_WINDOWS] if enrich else [])
    table = (lines.join(_countries(visits), on="customer_id", how="left")
             .join(_halves(visits, lines), on="customer_id", how="left")
             .join(_invoice_counts(visits, window, enrich), on="customer_id", how="left")
             .join(products, on="customer_id", how="left"))
    # Rounding would leave a little where all lines have the same revenue.
    spread = F.sqrt((F.col("_squares") + F.col("_between")) / F.greatest(F.col("n_lines") - 1, F.lit(1)))
    table = table.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts}).withColumn(
        "std_revenue", F.when(F.col("_even"), F.lit(0.0)).otherwise(spread))
    return table.withColumns(_rfm_columns(window, home_country))


RFM_COLUMNS = ["customer_id", "top_country"] + FEATURES_12


def rfm_features(clean: DataFrame, window: Horizon = DEFAULT_WINDOW, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Recency, frequency, monetary block and modal country per customer with history."""
    return customer_aggregates(clean, window, home_country).select(*RFM_COLUMNS)


def time_patterns(clean: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """Modal weekday (Monday 0) and hour by lines, ties to the smallest, and weekend share."""
    ts = F.col("invoice_ts")
    weekday = F.weekday(ts)
    return history(clean, window).groupBy("customer_id").agg(
        F.mode(weekday, deterministic=True).cast("int").alias("day_of_week_mode"),
        F.mode(F.hour(ts), deterministic=True).cast("int").alias("hour_mode"),
        F.avg((weekday >= 5).cast("double")).alias("weekend_ratio"))


def recent_frequency(clean: DataFrame, window: Horizon = DEFAULT_WINDOW, windows=RECENT_WINDOWS) -> DataFrame:
    """Distinct invoices in the last N days before the cutoff (start included), per customer."""
    counts = _invoice_counts(history(clean, window), window, True, windows)
    return counts.select("customer_id", *[f"freq_last{d}d" for d in windows])


def _month_key(ts):
    return F.year(ts) * 12 + F.month(ts)


def purchase_gaps(clean: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """Whole-day gaps between consecutive distinct purchase times of each customer.

    Distinct times are windowed per (customer, month); the first time of a month
    takes its predecessor from the customer's previous non-empty month through a
    small per-month carry table, so no window holds a whole customer.
    """
    times = history(clean, window).select("customer_id", "invoice_ts").distinct()
    return _gaps_from_times(times)


def purchase_intervals(clean: DataFrame, window: Horizon = DEFAULT_WINDOW, customers: DataFrame | None = None) -> DataFrame:
    """Mean, sample std and coefficient of variation of each customer's gaps
    (999, 0, 0 without a gap)."""
    stats = purchase_gaps(clean, window).groupBy("customer_id").agg(
        F.avg(F.col("gap_days").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("gap_days").cast("double")).alias("_std"))
    if customers is None:
        customers = history(clean, window).select("customer_id").distinct()
    joined = customers.join(stats, on="customer_id", how="left")
    mean = F.coalesce(F.col("_mean"), F.lit(NO_GAP_MEAN))
    std = F.coalesce(F.col("_std"), F.lit(0.0))
    cv = F.when(F.col("_mean").isNull() | (F.col("_mean") == 0), F.lit(0.0)).otherwise(std / F.col("_mean"))
    return joined.select("customer_id", mean.alias("ipi_mean"), std.alias("ipi_std"), cv.alias("ipi_cv"))


def _time_bounds(hist: DataFrame) -> DataFrame:
    return hist.groupBy("customer_id").agg(F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))


def _half(ts, first, last):
    return F.when(micros_between(first, ts) <= micros_between(ts, last), F.lit("early")).otherwise(F.lit("late"))


def line_halves(clean: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """Each history line tagged early or late against its customer's time midpoint
    (the exact midpoint is early)."""
    hist = history(clean, window)
    # Stored, so that the join can split a customer with very many lines over tasks. These hold the
    # bounds and let the lines pass; sorting lines would take memory for all lines of a task.
    bounds = _time_bounds(hist).checkpoint().hint("shuffle_hash")
    lines = hist.select("customer_id", "invoice_ts", "revenue").join(bounds, on="customer_id", how="inner")
    return lines.withColumn("half", _half(F.col("invoice_ts"), F.col("first_ts"), F.col("last_ts")))


def revenue_trend(clean: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """(late - early) / (early + late) revenue per customer; 0 for one line or a
    non-positive total, -1 when all lines share one time."""
    hist = history(clean, window)
    per_time = hist.groupBy("customer_id", "invoice_ts").agg(
        F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    bounds = _time_bounds(hist)
    tagged = per_time.join(bounds, on="customer_id", how="inner").withColumn(
        "_early", _half(F.col("invoice_ts"), F.col("first_ts"), F.col("last_ts")) == "early")
    sums = tagged.groupBy("customer_id").agg(
        F.sum(F.when(F.col("_early"), F.col("_rev")).otherwise(F.lit(0.0))).alias("_e"),
        F.sum(F.when(~F.col("_early"), F.col("_rev")).otherwise(F.lit(0.0))).alias("_l"),
        F.sum("_lines").alias("_n"))
    total = F.col("_e") + F.col("_l")
    trend = F.when((F.col("_n") <= 1) | (total <= 0), F.lit(0.0)).otherwise((F.col("_l") - F.col("_e")) / total)
    return sums.select("customer_id", trend.alias("revenue_trend"))


DERIVED_COLUMNS = ["product_diversity", "revenue_per_product", "recency_x_freq", "monetary_per_tenure",
                   "n_countries", "log_monetary", "log_std_revenue", "log_avg_ticket"]


def derived_columns() -> dict:
    return {
        "product_diversity": F.col("n_products") / F.greatest(F.col("frequency"), F.lit(1)),
        "revenue_per_product": F.col("monetary") / F.greatest(F.col("n_products"), F.lit(1)),
        "recency_x_freq": (F.col("recency") * F.col("frequency")).cast("bigint"),
        "monetary_per_tenure": F.col("monetary") / F.greatest(F.col("tenure"), F.lit(1)),
        "log_monetary": F.log1p("monetary"),
        "log_std_revenue": F.log1p("std_revenue"),
        "log_avg_ticket": F.log1p("avg_ticket"),
    }


def derived_features(clean: DataFrame, window: Horizon = DEFAULT_WINDOW, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Ratios, interaction, country count and log transforms of the RFM block."""
    agg = customer_aggregates(clean, window, home_country, enrich=True)
    return agg.withColumns(derived_columns()).select("customer_id", *DERIVED_COLUMNS)


def _gaps_from_times(times: DataFrame) -> DataFrame:
    ts = F.col("invoice_ts")
    times = times.withColumn("_month", _month_key(ts))
    inner = times.withColumn(
        "prev_ts", F.lag("invoice_ts").over(Window.partitionBy("customer_id", "_month").orderBy("invoice_ts")))
    carry = (times.groupBy("customer_id", "_month").agg(F.max("invoice_ts").alias("_month_last"))
             .withColumn("_carry", F.lag("_month_last").over(Window.partitionBy("customer_id").orderBy("_month")))
             .select("customer_id", "_month", "_carry"))
    gaps = (inner.join(carry, on=["customer_id", "_month"], how="inner")
            .withColumn("prev_ts", F.coalesce(F.col("prev_ts"), F.col("_carry")))
            .where(F.col("prev_ts").isNotNull()))
    return gaps.select("customer_id", "prev_ts", "invoice_ts", whole_days(F.col("prev_ts"), ts).alias("gap_days"))


def customer_features(clean: DataFrame, window: Horizon = DEFAULT_WINDOW, home_country: str = HOME_COUNTRY,
                      enrich: bool = True, bought: Purchases | None = None) -> DataFrame:
    """The labelled customer table: 12 (enrich=False) or 30 features plus `repurchase`,
    one row per customer with history before the cutoff.

    Tables at several cutoffs can share the `purchases` of the lines.
    """
    bought = bought or _window_purchases(clean, window)
    labels = L.repurchase_labels(bought.visits, window)
    agg = customer_aggregates(clean, window, home_country, enrich, bought)
    if not enrich:
        return agg.join(labels, on="customer_id", how="inner").select("customer_id", *FEATURES_12, "repurchase")
    agg = agg.withColumns(derived_columns())

    times = history(bought.visits, window).select("customer_id", "invoice_ts").distinct()
    gap_stats = _gaps_from_times(times).groupBy("customer_id").agg(
        F.avg(F.col("gap_days").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("gap_days").cast("double")).alias("_std"))
    mean = F.coalesce(F.col("_mean"), F.lit(NO_GAP_MEAN))
    std = F.coalesce(F.col("_std"), F.lit(0.0))
    cv = F.when(F.col("_mean").isNull() | (F.col("_mean") == 0), F.lit(0.0)).otherwise(std / F.col("_mean"))
    total = F.col("_e") + F.col("_l")
    trend = F.when((F.col("n_lines") <= 1) | (total <= 0), F.lit(0.0)).otherwise((F.col("_l") - F.col("_e")) / total)

    table = (agg.join(gap_stats, on="customer_id", how="left")
             .join(labels, on="customer_id", how="inner")
             .withColumns({"ipi_mean": mean, "ipi_std": std, "ipi_cv": cv, "revenue_trend": trend}))
    return table.select("customer_id", *FEATURES_30, "repurchase")

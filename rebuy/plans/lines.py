"""Jobs over invoice lines: cleaning steps, labels, features and descriptive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators import clean as C
from rebuy.operators import cohorts
from rebuy.operators import evaluate as E
from rebuy.operators import features as FT
from rebuy.operators import labels as L
from rebuy.operators import reports as R
from rebuy.operators import returns
from rebuy.session import checkpoint_root
from rebuy.sources.tables import read_lines


def cancellation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with `is_cancel`."""
    return C.flag_cancellations(read_lines(spark, data_dir))


def service_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with `is_service`."""
    return C.flag_service_codes(read_lines(spark, data_dir))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that are real sales to an identified customer."""
    return C.valid_lines(read_lines(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with revenue."""
    return C.revenue_lines(read_lines(spark, data_dir))


def revenue_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 0.995 revenue quantile over all valid lines."""
    cap = C.revenue_cap(C.revenue_lines(read_lines(spark, data_dir)))
    return spark.createDataFrame([(cap,)], "cap double")


def approx_revenue_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.995 revenue quantile from a sketch with 0.1 % rank error."""
    return C.approx_revenue_cap(C.revenue_lines(read_lines(spark, data_dir)))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines above the revenue cap: the rows cleaning removes."""
    revenue = C.revenue_lines(read_lines(spark, data_dir))
    return C.outlier_lines(revenue, C.revenue_cap(revenue))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with revenue at or below the global 0.995 cap."""
    return C.clean_lines(read_lines(spark, data_dir))


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines tagged history or label window around 2011-06-09."""
    return C.split_at_cutoff(C.clean_lines(read_lines(spark, data_dir)))


def repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """180-day repurchase label of every customer with history."""
    return L.repurchase_labels(C.clean_lines(read_lines(spark, data_dir)))


def history_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a clean line before the cutoff."""
    return L.history_customers(C.clean_lines(read_lines(spark, data_dir)))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency / frequency / monetary block and modal country per history customer."""
    return FT.rfm_features(C.clean_lines(read_lines(spark, data_dir)))


def time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal weekday and hour and weekend share per history customer."""
    return FT.time_patterns(C.clean_lines(read_lines(spark, data_dir)))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day gaps between consecutive distinct purchase times."""
    return FT.purchase_gaps(C.clean_lines(read_lines(spark, data_dir)))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std and coefficient of variation of purchase gaps."""
    return FT.purchase_intervals(C.clean_lines(read_lines(spark, data_dir)))


def line_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines tagged early or late within the customer's span."""
    return FT.line_halves(C.clean_lines(read_lines(spark, data_dir)))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue shift between the early and late halves of each history."""
    return FT.revenue_trend(C.clean_lines(read_lines(spark, data_dir)))


def recent_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices in the last 30, 60 and 90 days before the cutoff."""
    return FT.recent_frequency(C.clean_lines(read_lines(spark, data_dir)))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios, interaction, country count and log transforms."""
    return FT.derived_features(C.clean_lines(read_lines(spark, data_dir)))


def customer_features_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve baseline features plus the repurchase label."""
    return FT.customer_features(C.clean_lines(read_lines(spark, data_dir)), enrich=False)


def customer_features_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty enriched features plus the repurchase label."""
    return FT.customer_features(C.clean_lines(read_lines(spark, data_dir)), enrich=True)


def recency_decile_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who buy again within 180 days, by decile of the score
    1 / (1 + recency): decile 9 holds the most recent buyers."""
    features = FT.customer_features(C.clean_lines(read_lines(spark, data_dir)), enrich=False)
    checkpoint_root(spark)
    # The decile edges take several passes over the scores: cut the lineage so
    # they read one small table instead of re-running the line pipeline.
    scored = features.select(F.lit("recency").alias("model"), "customer_id",
                             (F.lit(1.0) / (F.lit(1.0) + F.col("recency"))).alias("p"),
                             F.col("repurchase").alias("y")).checkpoint()
    gains = E.decile_gains(E.score_deciles(scored))
    return gains.select("decile", "customers", "repurchase_pct")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revenue in thousands per calendar month, empty months as 0."""
    return R.monthly_revenue(C.clean_lines(read_lines(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most clean revenue."""
    return R.top_countries(C.clean_lines(read_lines(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers per class with shares."""
    return R.class_balance(L.repurchase_labels(C.clean_lines(read_lines(spark, data_dir))))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histograms of recency, frequency and log monetary over labelled customers."""
    features = FT.customer_features(C.clean_lines(read_lines(spark, data_dir)), enrich=False)
    return R.rfm_histograms(features)


def customer_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, invoices and mean ticket per customer and year."""
    return R.customer_year_summary(C.clean_lines(read_lines(spark, data_dir)))


def fixed_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, AP and Brier of two fixed-formula scores over all labelled customers."""
    features = FT.customer_features(C.clean_lines(read_lines(spark, data_dir)), enrich=False)
    return E.fixed_score_evaluation(features)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue of each month's new customers in every later month."""
    return cohorts.cohort_retention(C.clean_lines(read_lines(spark, data_dir)))


def rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly movement of the recency, frequency and monetary distributions."""
    return cohorts.rfm_drift(C.clean_lines(read_lines(spark, data_dir)))


def net_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases less the units that were returned later."""
    return returns.net_purchases(read_lines(spark, data_dir))

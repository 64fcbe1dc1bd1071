"""Jobs that profile raw invoice lines and summarise cleaning and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators import clean as C
from rebuy.operators import profile as P
from rebuy.session import checkpoint_root, shared_dir
from rebuy.sources.reports import write_report
from rebuy.sources.tables import LINE_NAMES, read_lines

PREVIEW_ORDER = ["invoice_ts", "invoice", "stock_code", "description", "quantity", "price", "customer_id", "country"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each raw column, with the row count."""
    return P.table_profile(read_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per raw column."""
    return P.null_profile(read_lines(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and exact repeats."""
    return P.duplicate_count(read_lines(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last invoice time of the raw lines."""
    return P.date_range(read_lines(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of quantity, price and customer_id."""
    return P.describe_columns(read_lines(spark, data_dir), ["quantity", "price", "customer_id"])


def line_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw lines in time order (then every column)."""
    return P.preview(read_lines(spark, data_dir), 5, PREVIEW_ORDER).select(*LINE_NAMES)


def _cleaning_numbers(spark: SparkSession, data_dir: str):
    raw = read_lines(spark, data_dir)
    revenue = C.revenue_lines(raw)
    cap = C.revenue_cap(revenue)
    clean = C.trim_outliers(revenue, cap)
    return raw, revenue, clean, cap


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and clean rows, clean customers, the cap and the largest kept revenue."""
    raw, revenue, clean, cap = _cleaning_numbers(spark, data_dir)
    raw_n = raw.agg(F.count(F.lit(1)).alias("rows_raw"))
    valid_n = revenue.agg(F.count(F.lit(1)).alias("rows_valid"))
    clean_n = clean.agg(F.count(F.lit(1)).alias("rows_clean"),
                        F.count_distinct("customer_id").alias("customers_clean"),
                        F.max("revenue").alias("max_kept_revenue"))
    return raw_n.crossJoin(valid_n).crossJoin(clean_n).select(
        "rows_raw", "rows_valid", "rows_clean", "customers_clean",
        F.lit(cap).cast("double").alias("revenue_cap"), "max_kept_revenue")


def quality_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality record of raw lines and the cleaning outcome."""
    checkpoint_root(spark)
    raw, revenue, clean, cap = _cleaning_numbers(spark, data_dir)
    raw_stats = raw.agg(F.count(F.lit(1)).alias("rows_raw"), F.min("invoice_ts").alias("date_min"),
                        F.max("invoice_ts").alias("date_max"), P.null_percentages(raw).alias("nulls_pct"))
    dups = P.duplicate_count(raw).select("duplicates")
    clean_stats = clean.agg(F.count(F.lit(1)).alias("rows_clean"),
                            F.count_distinct("customer_id").alias("customers_clean"),
                            F.max("revenue").alias("max_kept_revenue"))
    # Three one-row aggregates side by side.
    return raw_stats.crossJoin(dups).crossJoin(clean_stats).select(
        F.col("rows_raw").cast("bigint"), F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        "date_min", "date_max", "nulls_pct", F.col("duplicates").cast("bigint"),
        F.col("rows_clean").cast("bigint"), F.col("customers_clean").cast("bigint"),
        F.lit(cap).cast("double").alias("revenue_quantile"), "max_kept_revenue")


def data_quality_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The quality record, also written as a JSON report."""
    record = quality_record(spark, data_dir).cache()
    write_report(record, report_dir or shared_dir(spark, "reports/data_quality"))
    return record

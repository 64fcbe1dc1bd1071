"""Typed access to the input tables.

Every reader selects and casts to a declared schema, so that a table written by
another tool (other integer widths, zoned timestamps) still yields the types the
operators expect, and so that Catalyst prunes the scan to the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw invoice lines, in table order.
LINE_COLUMNS = [
    ("invoice", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "bigint"),
    ("invoice_ts", "timestamp_ntz"),
    ("price", "double"),
    ("customer_id", "bigint"),
    ("country", "string"),
]
LINE_NAMES = [name for name, _ in LINE_COLUMNS]

SCORE_COLUMNS = [("model", "string"), ("customer_id", "bigint"), ("p", "double"), ("y", "int")]

TRIAL_COLUMNS = [
    ("study", "string"),
    ("number", "int"),
    ("state", "string"),
    ("value", "double"),
    ("family", "string"),
    ("params", "array<struct<name:string,value:string>>"),
    ("started_at", "timestamp_ntz"),
    ("finished_at", "timestamp_ntz"),
]

BAND_COLUMNS = [("segment", "string"), ("low_decile", "int"), ("high_decile", "int"), ("action", "string")]

SHEET_COLUMNS = [("workbook", "string"), ("sheet", "string"), ("row_num", "bigint")] + [
    (f"col_{letter}", "string") for letter in "abcdefghi"
]

SCHEMAS = {
    "invoice_lines": LINE_COLUMNS,
    "model_scores": SCORE_COLUMNS,
    "search_trials": TRIAL_COLUMNS,
    "campaign_bands": BAND_COLUMNS,
    "sheet_rows": SHEET_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from `<data_dir>/<name>.parquet` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores, one row per model and customer."""
    return read_table(spark, data_dir, "model_scores")


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyper-parameter search trials."""
    return read_table(spark, data_dir, "search_trials")


def read_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign bands over score deciles."""
    return read_table(spark, data_dir, "campaign_bands")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook cells as text, one row per sheet row."""
    return read_table(spark, data_dir, "sheet_rows")

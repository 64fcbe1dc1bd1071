"""Streaming jobs run to completion over the lines present in a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rebuy.session import shared_dir
from rebuy.sources.tables import table_path
from rebuy.streaming import lines as SL

LINES = "invoice_lines"


def _lines_path(data_dir: str) -> str:
    """The lines table as a pattern, which may match one file or a folder of them; a plain
    path to a stream's input has to be a folder."""
    path = table_path(data_dir, LINES)
    return f"{path[:-1]}[{path[-1]}]"


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, f"streams/{name}/{key}")


def streaming_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the arriving lines; return every valid line with revenue (the
    quarantine is written beside it)."""
    root = _root(spark, "valid_lines", data_dir)
    stream = SL.line_stream(spark, _lines_path(data_dir))
    SL.start_validation(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return SL.valid_output(spark, f"{root}/out")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, lines and invoices of valid lines, kept up to date as lines arrive."""
    root = _root(spark, "monthly_revenue", data_dir)
    stream = SL.line_stream(spark, _lines_path(data_dir))
    SL.start_monthly_revenue(stream, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return SL.monthly_revenue_view(spark, f"{root}/state")

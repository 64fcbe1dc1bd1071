"""Jobs that turn workbook cells into the stored lines table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rebuy.session import shared_dir
from rebuy.sources import workbooks as W
from rebuy.sources.tables import read_sheet_rows


def store_root(spark: SparkSession, data_dir: str) -> str:
    """The line store that belongs to a data folder, under the shared checkpoint folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, f"line_store/{key}")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every not-yet-stored workbook and return the stored typed lines."""
    store = W.LineStore(spark, store_root(spark, data_dir))
    store.ingest(read_sheet_rows(spark, data_dir))
    return store.lines()


def sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows the ingest leaves out, with their reason."""
    return W.sheet_rejects(read_sheet_rows(spark, data_dir))


def merged_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of every workbook, without the copies that overlapping sheets hold."""
    rows = read_sheet_rows(spark, data_dir)
    return W.merge_sheets(W.typed_lines(rows), rows.count())


def line_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines from the stored table, rebuilt from the workbooks when incomplete."""
    return W.line_cache(spark, read_sheet_rows(spark, data_dir), store_root(spark, data_dir))

"""The stored lines table: reruns, refresh and interrupted writes."""

import os

import pytest
from pyspark.sql import functions as F

from rebuy.sources import workbooks as W
from rebuy.sources.tables import read_sheet_rows


@pytest.fixture(scope="module")
def sheets(spark, small_dir):
    return read_sheet_rows(spark, small_dir).cache()


def test_rerun_neither_loses_nor_repeats(spark, sheets, tmp_path):
    store = W.LineStore(spark, str(tmp_path / "store"))
    assert [r.workbook for r in store.ingest(sheets).collect()] == ["store_export_00000.xlsx"]
    first = store.lines().count()
    assert store.ingest(sheets).collect() == []
    assert store.lines().count() == first
    data_rows = sheets.where(F.col("row_num") > 1).count()
    assert first + store.rejects().count() == data_rows


def test_refresh_replaces(spark, sheets, tmp_path):
    store = W.LineStore(spark, str(tmp_path / "store"))
    store.ingest(sheets)
    n = store.lines().count()
    store.ingest(sheets, refresh=True)
    assert store.lines().count() == n


def test_a_second_workbook_is_added_alone(spark, sheets, tmp_path):
    store = W.LineStore(spark, str(tmp_path / "store"))
    store.ingest(sheets)
    n = store.lines().count()
    # The same sheets under another name, made up for the test.
    both = sheets.unionByName(sheets.withColumn("workbook", F.lit("second.xlsx")))
    assert not store.is_complete(both)
    assert [r.workbook for r in store.ingest(both).collect()] == ["second.xlsx"]
    assert store.is_complete(both)
    assert {r.workbook: r["count"] for r in store.lines().groupBy("workbook").count().collect()} == {
        "store_export_00000.xlsx": n, "second.xlsx": n}


def test_uncommitted_attempt_is_invisible(spark, sheets, tmp_path):
    root = str(tmp_path / "store")
    store = W.LineStore(spark, root)
    # A run that stopped after writing lines but before its commit record.
    W.typed_lines(sheets).withColumn("invoice_month", F.date_format("invoice_ts", "yyyy-MM")) \
        .write.partitionBy("invoice_month").parquet(os.path.join(root, "lines", "attempt=stopped"))
    assert store.lines().count() == 0
    assert not store.is_complete(sheets)
    lines = W.line_cache(spark, sheets, root)
    assert lines.count() == W.typed_lines(sheets).count()
    assert lines.columns == ["invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
                             "customer_id", "country"]


def test_header_order_does_not_matter(spark, sheets):
    by_sheet = {r["sheet"]: r["n"] for r in W.typed_lines(sheets).groupBy("sheet").agg(F.count("*").alias("n")).collect()}
    assert set(by_sheet) == {"Sales 2009-10", "Sales 2010-11"}


def test_missing_header_rejects_whole_sheet(spark):
    # A made-up sheet whose header lacks Customer ID.
    rows = [("wb", "s", 1, "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Country", None, None),
            ("wb", "s", 2, "1", "A1", "x", "2", "40000.5", "1.5", "UK", None, None)]
    df = spark.createDataFrame(rows, "workbook string, sheet string, row_num bigint, " +
                               ", ".join(f"col_{x} string" for x in "abcdefghi"))
    assert [r["reason"] for r in W.sheet_rejects(df).collect()] == ["bad_header"]


def test_cell_parsing(spark):
    # Cells made up for the test, including deliberately unparseable ones.
    header = ("wb", "s", 1, "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
              "Customer ID", "Country", None)
    rows = [header,
            ("wb", "s", 2, "123.0", "X", None, "12.0", "40151.45416666667", "-2.55", "160017.0", "UK ", None),
            ("wb", "s", 3, "C9", "X", None, "-3", "2010-02-30 10:00:00", "1", None, "UK", None),
            ("wb", "s", 4, "C9", "X", None, "1", "2010-02-03 10:00:00", "1,25", None, "UK", None),
            ("wb", "s", 5, "  ", "X", None, "1", "2010-02-03 10:00:00", "1", None, "UK", None),
            ("wb", "s", 6, "7", "X", None, "n/a", "2010-02-03 10:00:00", "1", None, "UK", None)]
    df = spark.createDataFrame(rows, "workbook string, sheet string, row_num bigint, " +
                               ", ".join(f"col_{x} string" for x in "abcdefghi"))
    good = W.typed_lines(df).collect()
    assert len(good) == 1
    g = good[0]
    assert (g["invoice"], g["quantity"], g["price"], g["customer_id"], g["country"]) == ("123", 12, -2.55, 160017, "UK ")
    assert str(g["invoice_ts"]) == "2009-12-04 10:54:00"
    reasons = {r["row_num"]: r["reason"] for r in W.sheet_rejects(df).collect()}
    assert reasons == {3: "bad_date", 4: "bad_price", 5: "missing_invoice", 6: "bad_quantity"}


def test_many_ingests_leave_few_folders(spark, sheets, tmp_path):
    store = W.LineStore(spark, str(tmp_path / "store"), merge_at=3)
    few = sheets.where(F.col("row_num") <= 40).cache()
    one = W.typed_lines(few).count()
    for i in range(10):
        # The same sheets under other names, made up for the test.
        store.ingest(few.withColumn("workbook", F.lit(f"{i}.xlsx")))
    assert store.commits().select("attempt").distinct().count() <= 4
    assert {r.workbook: r["count"] for r in store.lines().groupBy("workbook").count().collect()} == {
        f"{i}.xlsx": one for i in range(10)}
    assert store.rejects().count() == 10 * W.sheet_rejects(few).count()
    # A workbook that comes again replaces its merged rows.
    store.ingest(few.where(F.col("row_num") <= 5).withColumn("workbook", F.lit("0.xlsx")), refresh=True)
    assert store.lines().where(F.col("workbook") == "0.xlsx").count() < one


def test_sheets_merge(spark):
    # Lines made up for the test: one twice in a sheet and once in the other, one very often.
    line = ("A1", None, 1, None, 2.0, None)
    rows = [("wb", "s", "7.0", "UK ", *line), ("wb", "s", "7", "UK", *line), ("wb", "t", "7", " UK", *line),
            ("other", "s", "7", "UK", *line)] + [("wb", "t", "8", "UK", *line)] * 5000
    df = spark.createDataFrame(rows, "workbook string, sheet string, invoice string, country string, stock_code string, "
                                     "description string, quantity bigint, invoice_ts timestamp_ntz, price double, "
                                     "customer_id bigint")
    counts = W.merge_sheets(df).groupBy("workbook", "invoice", "country").count().collect()
    assert {tuple(r[:3]): r["count"] for r in counts} == {("wb", "7", "UK"): 2, ("other", "7", "UK"): 1, ("wb", "8", "UK"): 5000}

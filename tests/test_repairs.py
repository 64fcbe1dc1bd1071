"""Edges of codes, dates, deciles, arriving files and stopped searches. All rows are made up for the tests."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from rebuy.functions.expressions import is_service
from rebuy.operators import clean as C
from rebuy.operators import features as FT
from rebuy.operators.evaluate import approx_score_deciles, score_deciles
from rebuy.operators.profile import null_profile
from rebuy.plans import lines, streams
from rebuy.sources import workbooks as W
from rebuy.sources.workbooks import _serial_ts


def test_a_code_ending_in_a_newline_is_not_letters_only(spark):
    codes = spark.createDataFrame([("ABC",), ("ABC\n",)], "c string")
    assert [r[0] for r in codes.select(is_service(F.col("c"))).collect()] == [True, False]


def test_serials_beyond_the_last_date_are_null(spark):
    days = spark.createDataFrame([("40000.5",), ("2958465",), ("123456789012",)], "d string")
    assert [r[0] for r in days.select(_serial_ts(F.col("d"))).collect()] == [
        dt.datetime(2009, 7, 6, 12), dt.datetime(9999, 12, 31), None]


def test_scores_at_an_edge_fall_below_it(spark):
    scored = spark.createDataFrame([("m", i, i / 90, 0) for i in range(91)], "model string, customer_id long, p double, y int")
    want = {i: max(0, -(-i // 9) - 1) for i in range(91)}
    for deciles in (score_deciles(scored), approx_score_deciles(scored)):
        assert {r.customer_id: r.decile for r in deciles.collect()} == want


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(f"{small_dir}/invoice_lines.parquet").repartition(5).write.parquet(f"{folder}/invoice_lines.parquet")
    assert streams.streaming_valid_lines(spark, folder).count() == lines.line_revenue(spark, small_dir).count()


def test_null_profile_of_an_empty_table(spark):
    assert [r.null_pct for r in null_profile(spark.createDataFrame([], "a long")).collect()] == [None]


def test_the_sheets_of_workbooks_are_merged_by_tasks_of_bounded_size(spark):
    lines = spark.createDataFrame(
        [("a", "xy"[i // 20], i, str(i % 20), "1", "d", 1, dt.datetime(2011, 1, 1), 1.0, 7, "UK") for i in range(40)],
        "workbook string, sheet string, row_num long, invoice string, stock_code string, description string, quantity long, "
        "invoice_ts timestamp_ntz, price double, customer_id long, country string")
    merged = W.merge_sheets(lines, 40, task_rows=4)
    assert merged.rdd.getNumPartitions() == 10 and merged.count() == 20


def visits_of(spark, revenues: list[float]):
    """Lines of one customer, two on each invoice, with the given revenues."""
    return spark.createDataFrame([(1, str(i // 2), "a", 1, r, "UK") for i, r in enumerate(revenues)],
                                 "customer_id long, invoice string, stock_code string, quantity long, revenue double, country string"
                                 ).withColumn("invoice_ts", F.expr("TIMESTAMP_NTZ'2011-01-01' + make_dt_interval(int(invoice))"))


def test_the_spread_of_revenue_is_that_within_and_between_visits(spark):
    spread = lambda revenues: FT.rfm_features(visits_of(spark, revenues)).first()["std_revenue"]
    assert spread([1.0, 2.0, 4.0, 8.0, 16.0]) == pytest.approx(statistics.stdev([1.0, 2.0, 4.0, 8.0, 16.0]))
    assert spread([0.1] * 7) == 0.0 and spread([3.0]) == 0.0


def test_tables_at_several_cutoffs_share_purchases(spark):
    lines = visits_of(spark, [1.0, 2.0, 3.0, 5.0, 8.0, 13.0])
    bought = FT.purchases(lines)
    for cutoff in ("2011-01-02", "2011-01-03", "2011-06-09"):
        window = C.Horizon.of(cutoff)
        assert FT.customer_features(None, window, bought=bought).collect() == FT.customer_features(lines, window).collect()


def test_lines_are_not_sorted_to_find_their_half(spark):
    plan = FT.line_halves(visits_of(spark, [1.0, 2.0, 3.0]))._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan

"""The quality record agrees with the separate profile and cleaning jobs, and is
written as a JSON report that reads back."""

import pytest
from pyspark.sql import functions as F

from rebuy.operators.profile import duplicate_count
from rebuy.plans import profiles


def test_quality_record_agrees(spark, odd_dir, tmp_path):
    record = profiles.data_quality_report(spark, odd_dir, report_dir=str(tmp_path / "q")).collect()[0]
    nulls = {r["column_name"]: r["null_pct"] for r in profiles.null_profile(spark, odd_dir).collect()}
    dups = profiles.duplicate_count(spark, odd_dir).collect()[0]
    summary = profiles.cleaning_summary(spark, odd_dir).collect()[0]
    span = profiles.date_range(spark, odd_dir).collect()[0]
    assert record["n_columns"] == 8
    assert record["rows_raw"] == dups["rows"] == summary["rows_raw"]
    assert record["duplicates"] == dups["duplicates"]
    assert record["rows_clean"] == summary["rows_clean"]
    assert record["customers_clean"] == summary["customers_clean"]
    assert record["revenue_quantile"] == pytest.approx(summary["revenue_cap"])
    assert record["max_kept_revenue"] == pytest.approx(summary["max_kept_revenue"])
    assert record["max_kept_revenue"] <= record["revenue_quantile"]
    assert (record["date_min"], record["date_max"]) == (span["date_min"], span["date_max"])
    assert record["nulls_pct"] == pytest.approx(nulls)
    back = spark.read.json(str(tmp_path / "q")).collect()
    assert len(back) == 1 and back[0]["rows_raw"] == record["rows_raw"]


def test_duplicates_count_right_when_hashes_clash(spark):
    # Made-up rows; all of them get one of two hashes.
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", None), (1, "a", None), (1, "A", 0.0), (2, None, 1.5), (3, None, 1.5)] * 3
    df = spark.createDataFrame(rows, "n int, text string, value double")
    for row_hash in (None, F.col("n") % 2, F.lit(7)):
        assert tuple(duplicate_count(df, row_hash).first()) == (21, 16)
    assert tuple(duplicate_count(df.where("n > 9")).first()) == (0, 0)
    assert tuple(duplicate_count(df.limit(1)).first()) == (1, 0)


def test_counting_duplicates_shuffles_no_whole_row(spark):
    """Long rows (made up), most of them repeated: only hashes of each are shuffled."""
    rows = spark.range(4000).select(F.sha2((F.col("id") % 1500).cast("string"), 512).alias("a"), F.lit(None).cast("string").alias("b"))
    swapped = rows.select(F.col("b").alias("a"), F.col("a").alias("b"))
    counted = duplicate_count(rows.unionByName(swapped))
    assert tuple(counted.first()) == (8000, 5000)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Repartition" in plan


def test_duplicates_are_counted_by_tasks_of_limited_size(spark, monkeypatch):
    """However large the table, a task's hashes fit into memory."""
    rows = spark.range(1000).selectExpr("id % 900 a")
    dealt, run = [], type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda self, *to: dealt.append(to[0]) or run(self, *to))
    assert duplicate_count(rows, task_rows=100).first() == (1000, 100) and dealt == [10]

"""Streaming jobs: late files, restarts and the quarantine."""

import pytest
from pyspark.sql import functions as F

from rebuy.operators import clean as C
from rebuy.sources.tables import read_lines
from rebuy.streaming import lines as SL


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The small lines table split into files that arrive newest month first."""
    root = tmp_path_factory.mktemp("landing")
    raw = read_lines(spark, small_dir).withColumn("_y", F.year("invoice_ts"))
    years = sorted({r["_y"] for r in raw.select("_y").distinct().collect()}, reverse=True)
    for i, y in enumerate(years):
        raw.where(F.col("_y") == y).drop("_y").coalesce(1).write.parquet(str(root / f"part{i}"))
    # Gather the part files into one landing folder.
    import glob
    import shutil
    flat = root / "flat"
    flat.mkdir()
    for i, f in enumerate(sorted(glob.glob(str(root / "part*" / "*.parquet")))):
        shutil.copy(f, flat / f"lines_{i:03d}.parquet")
    return str(flat), read_lines(spark, small_dir)


def test_validation_keeps_every_row_once(spark, landing, tmp_path):
    folder, raw = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    SL.start_validation(SL.line_stream(spark, folder, files_per_batch=1), out, ck).awaitTermination()
    # a restart finds nothing new and repeats nothing
    SL.start_validation(SL.line_stream(spark, folder, files_per_batch=1), out, ck).awaitTermination()
    valid = SL.valid_output(spark, out)
    quarantine = SL.quarantine_output(spark, out)
    assert valid.count() + quarantine.count() == raw.count()
    expected = C.revenue_lines(raw)
    assert valid.exceptAll(expected).count() == 0 and expected.exceptAll(valid).count() == 0
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"cancelled", "service_code", "quantity", "price", "no_customer"}


def test_monthly_revenue_counts_late_lines(spark, landing, tmp_path):
    folder, raw = landing
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    SL.start_monthly_revenue(SL.line_stream(spark, folder, files_per_batch=1), state, ck).awaitTermination()
    SL.start_monthly_revenue(SL.line_stream(spark, folder, files_per_batch=1), state, ck).awaitTermination()
    got = {r["month_end"]: (r["revenue_k"], r["lines"], r["invoices"]) for r in SL.monthly_revenue_view(spark, state).collect()}
    valid = C.revenue_lines(raw)
    want = {r["month_end"]: r for r in valid.groupBy(F.last_day(F.to_date("invoice_ts")).alias("month_end")).agg(
        (F.sum("revenue") / 1000).alias("k"), F.count("*").alias("n"), F.count_distinct("invoice").alias("i")).collect()}
    assert set(got) == set(want)
    for m, (k, n, i) in got.items():
        assert k == pytest.approx(want[m]["k"]) and n == want[m]["n"] and i == want[m]["i"]

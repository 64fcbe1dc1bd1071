"""Calibration over several ranges, offers on a hand-made basket table, and validation over time."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest

from compare import assert_same_rows, duck_rows
from rebuy.operators.offers import cross_sell_offers, invoices_of_pairs
from rebuy.plans import campaigns, lines, modeling, scores
from rebuy.plans.oracles import reference_sql
from rebuy.sources.tables import TRIAL_COLUMNS


def test_calibration_does_not_depend_on_ranges(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert_same_rows(scores.isotonic_calibration(spark, data_dir),
                         duck_rows(data_dir, reference_sql("isotonic_calibration")))
    finally:
        spark.conf.set(setting, "true")


def test_offers_count_shared_invoices(spark):
    # Baskets made up for the test: customer 1 bought A and B.
    baskets = {"i1": (1, "AB"), "i2": (2, "ACb"), "i3": (2, "BC"), "i4": (3, "CD"), None: (3, "AD")}
    rows = [(customer, invoice, code) for invoice, (customer, codes) in baskets.items() for code in codes]
    history = spark.createDataFrame(rows + rows, "customer_id bigint, invoice string, stock_code string")
    offers = cross_sell_offers(history, spark.createDataFrame([(1,), (9,)], "customer_id bigint"))
    # C shares i2 with A, and i2 and i3 with B; it is in three invoices. D shares none.
    assert [tuple(r) for r in offers.collect()] == [(1, 1, "C", 3, 3.0)]


def test_pairs_are_counted_without_a_row_for_each_in_the_shuffle(spark):
    # Baskets made up for the test.
    rng = random.Random(3)
    baskets = {f"i{n}": {rng.randrange(40) for _ in range(rng.choice([1, 3, 30]))} for n in range(60)}
    rows = [(invoice, item) for invoice, items in baskets.items() for item in items]
    counted = invoices_of_pairs(spark.createDataFrame(rows + rows[:50], "invoice string, item bigint"))
    assert {(r.bought, r.item): r.invoices for r in counted.collect()} == Counter(
        (a, b) for items in baskets.values() for a in items for b in items)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert not any("bought" in line for line in plan.splitlines() if "Exchange" in line)


def test_validation_trains_one_window_earlier(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result = modeling.rolling_cutoff_validation(spark, data_dir, settings={"n_estimators": "10", "max_depth": "3"})
    rows = sorted(result.collect(), key=lambda r: r["cutoff"])
    assert [(r["cutoff"] - r["train_cutoff"]).days for r in rows] == [180] * 3
    assert all(0 < r["train_customers"] < r["customers"] for r in rows)
    assert rows[-1]["customers"] == lines.repurchase_labels(spark, data_dir).count()
    assert all(r["auc"] > 0.6 and 0 < r["repurchase_rate"] < 1 for r in rows)
    assert rows[-1]["brier"] == pytest.approx(0.2, abs=0.1)


def test_campaign_list_covers_every_customer(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for table in ("invoice_lines", "campaign_bands"):
        os.symlink(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    # A search made up for the test; one of its settings has no counterpart in the learner.
    params = [("model", "xgb"), ("xgb_n_est", "10"), ("xgb_depth", "3"), ("xgb_bins", "99")]
    start = dt.datetime(2011, 1, 1)
    spark.createDataFrame([("made_up", 0, "COMPLETE", 0.8, "xgb", params, start, start)],
                          ", ".join(f"{n} {t}" for n, t in TRIAL_COLUMNS)).write.parquet(
        str(tmp_path / "search_trials.parquet"))
    rows = campaigns.next_campaign_list(spark, str(tmp_path), report_dir=str(tmp_path / "report")).collect()
    customers = {r["customer_id"] for r in lines.clean_lines(spark, source).select("customer_id").distinct().collect()}
    assert len(rows) == len(customers) and {r["customer_id"] for r in rows} == customers
    assert all(0 <= r["p"] <= 1 and (r["segment"] is None) == (r["action"] is None) for r in rows)

    def mean_p(chosen):
        scores = [r["p"] for r in rows if chosen(r["recency"])]
        return sum(scores) / len(scores)
    assert mean_p(lambda days: days <= 30) > mean_p(lambda days: days > 180)
    report = [json.loads(line) for f in (tmp_path / "report").glob("run=*/part-*") for line in f.open()]
    assert report[0]["not_applied"] == ["xgb_bins"]

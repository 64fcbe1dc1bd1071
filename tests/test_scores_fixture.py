"""Evaluation operators on a small hand-checked score table."""

import pytest

from rebuy.operators import evaluate as E

# Scores and outcomes made up for the test.
SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.3, 1), (0.1, 0), (0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", i, p, y) for i, (p, y) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "model string, customer_id bigint, p double, y int")


def test_metrics(scored):
    row = E.compare_models(scored).collect()[0]
    assert row["auc"] == pytest.approx(0.78125)
    assert row["ap"] == pytest.approx(0.770833, abs=1e-6)
    assert row["brier"] == pytest.approx(0.19)
    assert row["customers"] == 8 and row["positives"] == 4


def test_quantile_bins(scored):
    out = {r["customer_id"]: r["decile"] for r in E.score_deciles(scored, q=4).collect()}
    assert [out[i] for i in range(8)] == [3, 2, 2, 2, 1, 1, 0, 0]


def test_constant_scores_have_no_decile_and_half_auc(spark):
    df = spark.createDataFrame([("c", i, 0.5, i % 2) for i in range(6)], "model string, customer_id bigint, p double, y int")
    assert all(r["decile"] is None for r in E.score_deciles(df).collect())
    assert E.roc_auc(df).collect()[0]["auc"] == pytest.approx(0.5)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([("c", i, i / 10, 1) for i in range(5)], "model string, customer_id bigint, p double, y int")
    assert E.roc_auc(df).collect()[0]["auc"] is None
    assert E.roc_curve(df).count() == 0


def test_auc_does_not_depend_on_partitioning(spark, scored):
    a = E.roc_auc(scored).collect()[0]["auc"]
    b = E.roc_auc(scored.repartition(5)).collect()[0]["auc"]
    assert a == b


def test_running_totals_match_brute_force(spark):
    import random

    from rebuy.operators.ranking import running_totals

    rnd = random.Random(7)
    rows = [(g, rnd.random(), rnd.randint(0, 3)) for g in "ab" for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x double, v int")
    got = {(r["g"], r["x"]): (r["position"], r["cum_v"])
           for r in running_totals(df, ["g"], ["x"], ["v"], descending=True, buckets=16).collect()}
    for g in "ab":
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: -r[1])
        total = 0
        for pos, (_, x, v) in enumerate(ordered):
            total += v
            assert got[(g, x)] == (pos, total)

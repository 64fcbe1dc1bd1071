"""Sketch-based queries stay within their promised rank error."""

from rebuy.operators import clean as C
from rebuy.operators import evaluate as E
from rebuy.sources.tables import read_lines, read_scores


def test_approx_cap_rank(spark, small_dir):
    revenue = C.revenue_lines(read_lines(spark, small_dir))
    cap = C.approx_revenue_cap(revenue).collect()[0]["cap"]
    values = sorted(r["revenue"] for r in revenue.select("revenue").collect())
    n = len(values)
    lo = values.index(cap) + 1
    hi = n - values[::-1].index(cap)
    target = 0.995 * n
    assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.001 * n + 1


def test_approx_deciles_close_to_exact(spark, small_dir):
    scores = read_scores(spark, small_dir)
    exact = {(r["model"], r["customer_id"]): r["decile"] for r in E.score_deciles(scores).collect()}
    approx = {(r["model"], r["customer_id"]): r["decile"] for r in E.approx_score_deciles(scores).collect()}
    assert exact.keys() == approx.keys()
    for key, d in exact.items():
        if d is None:
            assert approx[key] is None
        else:
            assert abs(approx[key] - d) <= 1


def test_approx_deciles_of_many_models(spark):
    # Scores made up for the test, with long runs of ties.
    scores = spark.range(30_000).selectExpr("concat('m', id % 1500) AS model", "id AS customer_id",
                                            "floor(pmod(hash(id), 100) / 7) / 20 AS p", "1 AS y")
    exact = E.score_deciles(scores.where("model < 'm2'")).select("model", "customer_id", "decile")
    approx = E.approx_score_deciles(scores)
    assert approx.count() == 30_000
    assert approx.where("model < 'm2'").exceptAll(exact).isEmpty()

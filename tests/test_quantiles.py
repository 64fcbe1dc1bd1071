"""Exact quantiles against a brute-force computation, including heavy ties and
values spread over many orders of magnitude."""

import math
import random

import pytest

from rebuy.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, f):
    v = sorted(values)
    h = (len(v) - 1) * f
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("small_rows", [5, 100_000])
def test_exact_quantiles_match_brute_force(spark, small_rows):
    rnd = random.Random(3)
    groups = {
        "ties": [float(rnd.randint(0, 5)) for _ in range(3000)],
        "skewed": [rnd.paretovariate(0.7) for _ in range(3000)],
        "one": [4.2],
        "signed": [rnd.uniform(-50, 50) for _ in range(500)] + [0.0] * 40 + [-0.0, float("inf"), float("-inf")],
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs] + [("ties", None), ("skewed", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    fractions = [0.0, 0.1, 0.25, 0.5, 0.9, 0.995, 1.0]
    got = exact_quantiles(df, "x", fractions, by=["g"], bins=16, small_range_rows=small_rows).collect()
    assert len(got) == len(groups) * len(fractions)
    for r in got:
        want = brute(groups[r["g"]], r["fraction"]) if r["fraction"] not in (0.0, 1.0) else (
            min(groups[r["g"]]) if r["fraction"] == 0.0 else max(groups[r["g"]]))
        assert r["quantile"] == pytest.approx(want, rel=1e-12)


def test_approx_quantiles_rank_error(spark):
    values = [float(i) for i in range(10_000)]
    df = spark.createDataFrame([(x,) for x in values], "x double")
    got = approx_quantiles(df, "x", [0.5, 0.995], relative_error=0.001).collect()
    for r in got:
        rank = values.index(r["quantile"]) + 1
        assert abs(rank - r["fraction"] * len(values)) <= 0.001 * len(values) + 1

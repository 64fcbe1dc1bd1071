"""Hand-computed features on a small set of edge-case lines (cutoff 2011-06-09,
180 days, home country United Kingdom, no outlier trim)."""

import datetime as dt

import pytest

from rebuy.operators import clean as C
from rebuy.operators import features as FT
from rebuy.operators.labels import repurchase_labels
from rebuy.sources.tables import LINE_COLUMNS

# Invoice lines made up for the test; each row pins one cleaning or feature rule.
ROWS = """100,10001,2,2011-03-11 00:00:00,5.0,1,United Kingdom
101,10002A,1,2011-05-14 10:00:00,20.0,1,France
101,10002a,1,2011-05-14 10:00:00,10.0,1,France
102,10001,4,2011-06-08 15:00:00,5.0,1,United Kingdom
103,10001,1,2011-12-06 00:00:00,5.0,1,United Kingdom
200,10001,1,2011-01-10 09:00:00,8.0,2,United Kingdom
201,10001,1,2011-12-06 00:01:00,8.0,2,United Kingdom
300,10003,3,2011-04-01 12:00:00,2.0,3,Spain
300,10003,3,2011-04-01 12:00:00,2.0,3,Spain
301,10003,1,2011-06-09 00:00:00,2.0,3,Spain
400,10001,1,2011-05-10 09:00:00,4.0,4,United Kingdom
401,10001,1,2011-05-10 17:00:00,4.0,4,United Kingdom
500,10001,1,2011-07-01 10:00:00,5.0,5,United Kingdom
C600,10001,1,2011-07-01 10:00:00,5.0,2,United Kingdom
601,post,1,2011-07-01 10:00:00,5.0,2,United Kingdom
602,C2,1,2011-07-01 10:00:00,5.0,2,United Kingdom
603,10001,0,2011-07-01 10:00:00,5.0,2,United Kingdom
604,10001,1,2011-07-01 10:00:00,0.0,2,United Kingdom
605,10001,1,2011-07-01 10:00:00,5.0,,United Kingdom"""

EXPECTED = {
    "recency": (0, 149, 68, 29),
    "tenure": (90, 149, 68, 29),
    "frequency": (3, 1, 1, 2),
    "n_lines": (4, 1, 2, 2),
    "n_products": (3, 1, 1, 1),
    "monetary": (60, 8, 12, 8),
    "std_revenue": (5.7735, 0, 0, 0),
    "is_uk": (0, 1, 0, 1),
    "buys_per_month": (1, 0.2013, 0.4412, 2.069),
    "day_of_week_mode": (5, 0, 4, 1),
    "hour_mode": (10, 9, 12, 9),
    "weekend_ratio": (0.5, 0, 0, 0),
    "ipi_mean": (44.5, 999, 999, 0),
    "ipi_std": (27.5772, 0, 0, 0),
    "ipi_cv": (0.6197, 0, 0, 0),
    "revenue_trend": (0.6667, 0, -1, 0),
    "freq_last30d": (2, 0, 0, 2),
    "freq_last60d": (2, 0, 0, 2),
    "freq_last90d": (3, 0, 1, 2),
    "n_countries": (2, 1, 1, 1),
    "repurchase": (1, 0, 1, 0),
}


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = []
    for line in ROWS.splitlines():
        inv, code, qty, ts, price, cust, country = line.split(",")
        rows.append((inv, code, None, int(qty), dt.datetime.fromisoformat(ts), float(price),
                     int(cust) if cust else None, country))
    schema = ", ".join(f"{n} {t}" for n, t in LINE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_counts(edge_lines):
    assert edge_lines.count() == 19
    clean = C.clean_lines(edge_lines, q=1.0)
    assert clean.count() == 13
    assert edge_lines.distinct().count() == 18


def test_thirty_features(edge_lines):
    clean = C.clean_lines(edge_lines, q=1.0)
    table = {r["customer_id"]: r for r in FT.customer_features(clean, enrich=True).collect()}
    assert sorted(table) == [1, 2, 3, 4]
    for feature, values in EXPECTED.items():
        for cust, want in zip([1, 2, 3, 4], values):
            assert table[cust][feature] == pytest.approx(want, abs=1e-3), (feature, cust)


def test_twelve_features_agree(edge_lines):
    clean = C.clean_lines(edge_lines, q=1.0)
    t12 = {r["customer_id"]: r.asDict() for r in FT.customer_features(clean, enrich=False).collect()}
    t30 = {r["customer_id"]: r.asDict() for r in FT.customer_features(clean, enrich=True).collect()}
    for cust, row in t12.items():
        for k, v in row.items():
            assert t30[cust][k] == pytest.approx(v)


def test_labels_skip_customers_without_history(edge_lines):
    clean = C.clean_lines(edge_lines, q=1.0)
    labels = {r["customer_id"]: r["repurchase"] for r in repurchase_labels(clean).collect()}
    assert labels == {1: 1, 2: 0, 3: 1, 4: 0}


def test_trim_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,)], "revenue double")
    cap = C.revenue_cap(df, 0.995)
    assert cap == pytest.approx(98.545)
    assert [r[0] for r in C.trim_outliers(df, cap).collect()] == [1.0, 2.0, 3.0]


def test_post_cutoff_lines_change_no_feature(edge_lines):
    clean = C.clean_lines(edge_lines, q=1.0)
    before = C.history(clean)
    a = {r["customer_id"]: r.asDict() for r in FT.rfm_features(clean).collect()}
    b = {r["customer_id"]: r.asDict() for r in FT.rfm_features(before).collect()}
    assert a == b

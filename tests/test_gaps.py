"""Gaps computed by month-partitioned windows equal a brute-force sort per customer,
including gaps across empty months and a customer holding most of the lines."""

import datetime as dt
import math
import random

from rebuy.operators import features as FT
from rebuy.sources.tables import LINE_COLUMNS


def test_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for cust, n in [(1, 400), (2, 5), (3, 1)]:
        for _ in range(n):
            ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 500))
            if cust == 2:
                ts = base + dt.timedelta(days=rnd.choice([0, 95, 96, 300]), hours=rnd.randrange(0, 3))
            rows.append(("1", "100001", None, 1, ts, 1.0, cust, "X", 1.0))
    rows += rows[:50]  # repeated lines
    schema = ", ".join(f"{n} {t}" for n, t in LINE_COLUMNS) + ", revenue double"
    clean = spark.createDataFrame(rows, schema)
    got = sorted((r["customer_id"], r["prev_ts"], r["invoice_ts"], r["gap_days"])
                 for r in FT.purchase_gaps(clean).collect())
    want = []
    for cust in (1, 2, 3):
        times = sorted({r[4] for r in rows if r[6] == cust and r[4] < dt.datetime(2011, 6, 9)})
        for a, b in zip(times, times[1:]):
            want.append((cust, a, b, math.floor((b - a).total_seconds() / 86400)))
    assert got == sorted(want)

"""How often customers will buy, from one model of purchases and of dropping out (BG/NBD).

While active, a customer buys at a constant rate; rates are gamma-distributed over customers.
After each repeat purchase they turn inactive for good with a constant probability, which is
beta-distributed over customers. What the model needs of a customer is the number of repeat
purchases, the days from the first purchase to the last, and the days observed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = ["repeat_purchases", "last_day", "days"]


@dataclass(frozen=True)
class PurchaseModel:
    """Shape and rate of the gamma distribution, and the two parameters of the beta distribution."""

    r: float
    alpha: float
    a: float
    b: float


def purchase_histories(lines: DataFrame, as_of) -> DataFrame:
    """Each customer's purchase days up to `as_of`, as the model needs them, and their revenue."""
    days = lines.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.sum("revenue").alias("revenue"))
    return days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_purchases"),
        F.date_diff(F.max("day"), F.min("day")).cast("double").alias("last_day"),
        F.date_diff(F.lit(as_of.date()), F.min("day")).cast("double").alias("days"),
        F.sum("revenue").alias("revenue"))


def _log_odds_inactive(m: PurchaseModel, x, last, days):
    """Log odds of having turned inactive after the last purchase; minus infinity without repeats."""
    odds = np.log(m.a / np.where(x > 0, m.b + x - 1, 1)) + (m.r + x) * np.log((m.alpha + days) / (m.alpha + last))
    return np.where(x > 0, odds, -np.inf)


def _log_likelihood(m: PurchaseModel, x, last, days):
    # Ratios of gamma functions are products over the purchases, here summed up once for all customers.
    i = np.arange(x.max(initial=0))
    rising = np.concatenate([[0.0], np.cumsum(np.log(m.r + i) + np.log(m.b + i) - np.log(m.a + m.b + i))])
    return (rising[x] + m.r * np.log(m.alpha) - (m.r + x) * np.log(m.alpha + days)
            + np.logaddexp(0, _log_odds_inactive(m, x, last, days)))


def _log_likelihoods(counts: DataFrame, points: np.ndarray) -> np.ndarray:
    """The joint log likelihood at each point (logarithms of the parameters), in one pass."""

    def sums(batches):
        for batch in batches:
            x, last, days = (batch[c].to_numpy() for c in HISTORY)
            totals = [float(batch["count"] @ _log_likelihood(PurchaseModel(*np.exp(p)), x, last, days)) for p in points]
            yield pd.DataFrame({"point": range(len(points)), "total": totals})

    found = counts.mapInPandas(sums, "point int, total double").groupBy("point").agg(F.sum("total").alias("total"))
    by_point = {r["point"]: r["total"] for r in found.collect()}
    return np.array([by_point[i] for i in range(len(points))])


def fit_purchases(histories: DataFrame, max_steps: int = 60, tolerance: float = 1e-10) -> PurchaseModel | None:
    """The model under which the purchase histories are most likely; None without customers.

    Newton steps on the logarithms of the parameters. Equal histories are counted first, and every
    step reads the counts twice: once around the current point, once at several step lengths.
    """
    counts = histories.groupBy(*HISTORY).count().checkpoint()
    if counts.isEmpty():
        return None
    at, h = np.log([1.0, 50.0, 1.0, 2.0]), 1e-3
    unit = np.eye(len(at)) * h
    pairs = list(combinations(range(len(at)), 2))
    around = np.array([np.zeros(len(at)), *unit, *-unit, *[s * unit[i] + t * unit[j] for i, j in pairs
                                                           for s, t in ((1, 1), (1, -1), (-1, 1), (-1, -1))]])
    for _ in range(max_steps):
        f = _log_likelihoods(counts, at + around)
        up, down, mixed = f[1:5], f[5:9], f[9:].reshape(-1, 4)
        slope, bend = (up - down) / (2 * h), np.diag((up - 2 * f[0] + down) / h**2)
        for (i, j), (pp, pm, mp, mm) in zip(pairs, mixed):
            bend[i, j] = bend[j, i] = (pp - pm - mp + mm) / (4 * h**2)
        size, axes = np.linalg.eigh(bend)
        damping = np.abs(size).max() * np.array([0, *10.0 ** np.arange(-8, 3)]) + 1e-12
        steps = [axes @ ((axes.T @ slope) / (np.abs(size) + d)) for d in damping]
        tried = np.array([at + s * min(1, 2 / max(np.linalg.norm(s), 1e-300)) for s in steps])
        reached = _log_likelihoods(counts, tried)
        best = int(np.nanargmax(reached))
        if not reached[best] > f[0] + tolerance * abs(f[0]):
            break
        at = tried[best]
    return PurchaseModel(*map(float, np.exp(at)))


def _expected(m: PurchaseModel, x, last, days, ahead: float):
    """Probability of being active, and purchases expected in the days ahead."""
    active = 1 / (1 + np.exp(np.minimum(_log_odds_inactive(m, x, last, days), 700)))
    z = ahead / (m.alpha + days + ahead)
    # A hypergeometric series, in the form whose terms stay small for frequent buyers.
    p, q, c = m.a + m.b - 1 - m.r, m.a - 1, m.a + m.b + x - 1
    term, total, j = np.ones(len(x)), np.ones(len(x)), 0
    while np.abs(term).max(initial=0) > 1e-15 and j < 100_000:
        term = term * (p + j) * (q + j) / ((c + j) * (j + 1)) * z
        total, j = total + term, j + 1
    return active, active * c / q * (1 - (1 - z) ** q * total)


def forecast_purchases(histories: DataFrame, model: PurchaseModel, ahead: int = 180) -> DataFrame:
    """Adds `p_active` and `expected_purchases` in the days ahead to each purchase history."""

    @F.pandas_udf("p_active double, expected_purchases double")
    def expected(x: pd.Series, last: pd.Series, days: pd.Series) -> pd.DataFrame:
        active, purchases = _expected(model, x.to_numpy(), last.to_numpy(), days.to_numpy(), ahead)
        return pd.DataFrame({"p_active": active, "expected_purchases": purchases})

    return histories.withColumn("_next", expected(*HISTORY)).select(*histories.columns, "_next.*")

"""The purchase model against customers simulated by its own rules."""

import datetime as dt
import os

import numpy as np

from rebuy.operators import forecast
from rebuy.plans import campaigns


def test_forecast_of_simulated_customers(spark):
    # Customers made up for the test: each buys and drops out as the model assumes.
    rng = np.random.default_rng(5)
    true = forecast.PurchaseModel(0.8, 40.0, 0.9, 2.5)
    rows = []
    for i in range(12_000):
        rate, leave, days = rng.gamma(true.r) / true.alpha, rng.beta(true.a, true.b), float(rng.integers(100, 700))
        now, times = 0.0, []
        while (now := now + rng.exponential(1 / rate)) < days + 180:
            times.append(now)
            if rng.random() < leave:
                break
        seen = [t for t in times if t < days]
        rows.append((i, len(seen), float(seen[-1]) if seen else 0.0, days, len(times) - len(seen)))
    histories = spark.createDataFrame(rows, "customer_id long, repeat_purchases long, last_day double, days double, later long")
    model = forecast.fit_purchases(histories)
    assert abs(np.log(model.r / true.r)) < 0.15 and abs(np.log(model.alpha / true.alpha)) < 0.2
    assert abs(model.a / (model.a + model.b) - true.a / (true.a + true.b)) < 0.05
    found = forecast.forecast_purchases(histories, model).toPandas()
    assert ((found.p_active == 1) == (found.repeat_purchases == 0)).all()
    for group in (found, found[found.repeat_purchases == 0], found[found.repeat_purchases > 5]):
        assert abs(group.expected_purchases.sum() / group.later.sum() - 1) < 0.1


def test_customer_value_forecast(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir, os.path.join(os.path.dirname(small_dir), "sf0.01")):
        rows = campaigns.customer_value_forecast(spark, data_dir).collect()
        assert rows and len({r.customer_id for r in rows}) == len(rows)
        for r in rows:
            assert 0 <= r.p_active <= 1 and r.expected_purchases >= 0 and (r.repeat_purchases or r.p_active == 1)
            assert abs(r.expected_revenue - r.expected_purchases * r.mean_value) < 1e-6
    none = campaigns.customer_value_forecast(spark, small_dir, as_of=dt.datetime(2000, 1, 1))
    assert none.columns == ["customer_id", "repeat_purchases", "p_active", "expected_purchases", "mean_value", "expected_revenue"]
    assert none.collect() == []

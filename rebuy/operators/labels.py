"""Repurchase labels and the customers they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.expressions import ntz
from rebuy.operators.clean import DEFAULT_WINDOW, Horizon, in_label_window


def repurchase_labels(clean: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """One row per customer with a line before the cutoff: repurchase = 1 when the
    customer also has a line inside the label window, else 0.

    The membership test is fused into one aggregate per customer (a mark join),
    which Spark pre-aggregates on the map side, so a customer with a huge
    share of the lines does not land whole on one task.
    """
    ts = F.col("invoice_ts")
    return (clean.where(ts <= ntz(window.end))
            .groupBy("customer_id")
            .agg(F.min(ts).alias("_first"),
                 F.max(in_label_window(window).cast("int")).alias("repurchase"))
            .where(F.col("_first") < ntz(window.cutoff))
            .select("customer_id", F.col("repurchase").cast("int")))


def history_customers(clean: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """Distinct customers with at least one line before the cutoff."""
    return clean.where(F.col("invoice_ts") < ntz(window.cutoff)).select("customer_id").distinct()

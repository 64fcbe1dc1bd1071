"""Returned units, taken off the purchases they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.expressions import is_cancel
from rebuy.operators.clean import valid_condition


def net_purchases(lines: DataFrame) -> DataFrame:
    """Units bought and returned, and the revenue kept, per customer, product, price and time.

    A returned unit undoes the customer's latest unit of that product and price that was bought
    by then and not yet returned. Returned units without such a purchase change nothing.

    Units pile up as they are bought, and returns take them off the top. A purchase keeps what
    lies above the pile before it once the pile has been at its lowest since.
    """
    same = ["customer_id", "product", "price"]
    returned = is_cancel(F.col("invoice"), "C") & (F.col("quantity") < 0) & F.col("customer_id").isNotNull()
    # One row per time first: what a window then holds of one customer and product is small.
    moves = (lines.where(valid_condition() | returned)
             .groupBy("customer_id", F.upper("stock_code").alias("product"), "price", "invoice_ts")
             .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("units"), F.sum("quantity").alias("change")))
    by_time = Window.partitionBy(*same).orderBy("invoice_ts")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    # From the last row back, as a frame that reaches to the end is computed anew for every row.
    from_now = Window.partitionBy(*same).orderBy(F.desc("invoice_ts")).rowsBetween(Window.unboundedPreceding, 0)
    pile = (moves.withColumn("sum", F.sum("change").over(so_far))
            .withColumn("pile", F.col("sum") - F.least(F.min("sum").over(so_far), F.lit(0)))
            .withColumn("before", F.lag("pile", 1, 0).over(by_time))
            .withColumn("lowest", F.min("pile").over(from_now)))
    kept = F.greatest(F.col("lowest") - F.col("before"), F.lit(0))
    return (pile.where(F.col("units") > 0)
            .select(*same, "invoice_ts", "units", (F.col("units") - kept).alias("returned_units"),
                    (kept * F.col("price")).alias("net_revenue")))

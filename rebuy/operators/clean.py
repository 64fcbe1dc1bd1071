"""Line cleaning: cancellation and service flags, validity, revenue, the global
revenue cap and the history / label-window split around a cutoff."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.expressions import SERVICE_CODES, LETTERS_ONLY, as_datetime, is_cancel, is_service, ntz
from rebuy.operators.quantiles import approx_quantiles, exact_quantiles

DEFAULT_QUANTILE = 0.995


@dataclass(frozen=True)
class Horizon:
    """History is `ts < cutoff`; the label window is `cutoff <= ts <= cutoff + horizon`."""

    cutoff: dt.datetime = dt.datetime(2011, 6, 9)
    horizon_days: int = 180

    @property
    def end(self) -> dt.datetime:
        return self.cutoff + dt.timedelta(days=self.horizon_days)

    @staticmethod
    def of(cutoff="2011-06-09", horizon_days: int = 180) -> "Horizon":
        return Horizon(as_datetime(cutoff), horizon_days)


DEFAULT_WINDOW = Horizon()


def flag_cancellations(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Add `is_cancel`: the invoice number starts with the (case-sensitive) prefix."""
    return lines.withColumn("is_cancel", is_cancel(F.col("invoice"), prefix))


def flag_service_codes(lines: DataFrame, codes=SERVICE_CODES, pattern: str = LETTERS_ONLY) -> DataFrame:
    """Add `is_service`: the upper-cased stock code is a listed or letters-only code."""
    return lines.withColumn("is_service", is_service(F.col("stock_code"), codes, pattern))


def valid_condition() -> F.Column:
    """Real sale to an identified customer: not cancelled, not a service code,
    positive quantity and price, customer present. NaN prices fail."""
    # What takes least time comes first. No service code starts with a digit, as most products do.
    product = F.col("stock_code").substr(1, 1).between("0", "9") | ~is_service(F.col("stock_code"))
    return ((F.col("quantity") > 0) & (F.col("price") > 0) & ~F.isnan("price") & F.col("customer_id").isNotNull()
            & ~is_cancel(F.col("invoice")) & product)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the real sales lines, repeats included, columns unchanged."""
    return lines.where(F.coalesce(valid_condition(), F.lit(False)))


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add `revenue = quantity * price` as a double."""
    return lines.withColumn("revenue", F.col("quantity").cast("double") * F.col("price"))


def revenue_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with revenue."""
    return line_revenue(valid_lines(lines))


def revenue_cap(revenue: DataFrame, q: float = DEFAULT_QUANTILE) -> float | None:
    """Exact, linearly interpolated q-quantile of `revenue` over all given lines (every date)."""
    rows = exact_quantiles(revenue, "revenue", [q]).collect()
    return rows[0]["quantile"] if rows else None


def approx_revenue_cap(revenue: DataFrame, q: float = DEFAULT_QUANTILE, relative_error: float = 0.001) -> DataFrame:
    """Revenue cap from a mergeable quantile sketch, with rank error bounded by `relative_error`."""
    return approx_quantiles(revenue, "revenue", [q], relative_error=relative_error).select(
        F.col("quantile").alias("cap"))


def trim_outliers(revenue: DataFrame, cap: float | None) -> DataFrame:
    """Drop lines whose revenue exceeds the cap (kept: revenue <= cap)."""
    if cap is None:
        return revenue.limit(0)
    return revenue.where(F.col("revenue") <= F.lit(cap))


def outlier_lines(revenue: DataFrame, cap: float | None) -> DataFrame:
    """The lines that `trim_outliers` removes."""
    if cap is None:
        return revenue.limit(0)
    return revenue.where(F.col("revenue") > F.lit(cap))


def clean_lines(lines: DataFrame, q: float = DEFAULT_QUANTILE, cap: float | None = None) -> DataFrame:
    """Valid lines with revenue at or below the global q revenue quantile.

    The cap is computed over every valid line, whatever its date, unless a
    precomputed `cap` is passed. Repeated rows stay.
    """
    revenue = revenue_lines(lines)
    if cap is None:
        cap = revenue_cap(revenue, q)
    return trim_outliers(revenue, cap)


def history(lines: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """Lines strictly before the cutoff."""
    return lines.where(F.col("invoice_ts") < ntz(window.cutoff))


def in_label_window(window: Horizon = DEFAULT_WINDOW) -> F.Column:
    ts = F.col("invoice_ts")
    return (ts >= ntz(window.cutoff)) & (ts <= ntz(window.end))


def split_at_cutoff(lines: DataFrame, window: Horizon = DEFAULT_WINDOW) -> DataFrame:
    """Tag lines 'history' (before the cutoff) or 'label' (inside the label window);
    later lines are dropped."""
    ts = F.col("invoice_ts")
    tagged = lines.where(ts <= ntz(window.end)).withColumn(
        "window", F.when(ts < ntz(window.cutoff), F.lit("history"))
        .when(ts >= ntz(window.cutoff), F.lit("label")))
    return tagged.where(F.col("window").isNotNull())

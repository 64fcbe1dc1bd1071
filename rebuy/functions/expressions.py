"""Scalar column expressions: line flags, time arithmetic, guarded ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock codes that are postage, fees, manual adjustments, samples or tests rather
# than products. Compared after upper-casing, without trimming.
SERVICE_CODES = (
    "POST", "DOT", "M", "BANK CHARGES", "AMAZONFEE", "ADJUST", "D", "CRUK",
    "PADS", "C2", "B", "S", "TEST001", "TEST002", "GIFT", "SAMPLES",
)
# A code made only of letters is also a service code.
LETTERS_ONLY = r"^[A-Z]+\z"
CANCEL_PREFIX = "C"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def is_cancel(invoice: Column, prefix: str = CANCEL_PREFIX) -> Column:
    """True when the invoice number starts with the cancellation prefix (case-sensitive);
    a null invoice is not a cancellation."""
    return F.coalesce(invoice.startswith(prefix), F.lit(False))


def is_service(stock_code: Column, codes=SERVICE_CODES, pattern: str = LETTERS_ONLY) -> Column:
    """True for service and fee codes: the upper-cased code is listed or letters only.
    A null code counts as a service code."""
    upper = F.upper(stock_code)
    return F.coalesce(upper.isin(list(codes)) | upper.rlike(pattern), F.lit(True))


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from start to end, floored toward minus infinity."""
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Exact elapsed microseconds between two timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)

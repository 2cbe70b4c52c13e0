"""Calendar expressions used by the instalment schedule and the till-day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the spreadsheet day serials carried by the till feed.
SERIAL_ORIGIN = dt.date(1899, 12, 30)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return F.year(d) * 12 + F.month(d) - 1


def month_diff(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (31 March to 1 April is 1)."""
    return month_index(end) - month_index(start)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def serial_to_date(serial: Column) -> Column:
    """Spreadsheet day serial (days since 1899-12-30) to DATE; NULL stays NULL."""
    return F.date_add(F.lit(SERIAL_ORIGIN), serial.cast("int"))

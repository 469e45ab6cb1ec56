"""Calendar periods; a period is represented by its first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp (no time-zone shift)."""
    return F.trunc(ts.cast("date"), "month")


def quarter_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "quarter")


def year_of(ts: Column) -> Column:
    return F.year(ts.cast("date")).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between two first-of-month dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")

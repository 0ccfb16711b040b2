"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(later, earlier)


def month_start(d: Column) -> Column:
    """First day of the calendar month, as a date (independent of time zone)."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Exact seconds (microsecond precision) between two timestamps without time zone.

    Works on the interval type, so no session time zone or daylight-saving
    shift can enter the result.
    """
    return (later - earlier).cast("interval second").cast("decimal(20,6)")

"""Calendar month helpers. Jobs group on dates, which are cheap keys, and format them last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

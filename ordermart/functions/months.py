"""Calendar-month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date; it sorts in calendar order."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(month_col: Column) -> Column:
    """First day of a ``yyyy-MM`` month as a date."""
    return F.to_date(F.concat(month_col, F.lit("-01")), "yyyy-MM-dd")


def future_month(month_col: Column, steps: Column) -> Column:
    """The month ``steps`` calendar months after a ``yyyy-MM`` month, as ``yyyy-MM``."""
    return month_key(F.add_months(month_start(month_col), steps))


def months_between_keys(start_col: Column, end_col: Column) -> Column:
    """Whole calendar months from one ``yyyy-MM`` key to another (negative if earlier)."""
    return F.months_between(month_start(end_col), month_start(start_col)).cast("long")

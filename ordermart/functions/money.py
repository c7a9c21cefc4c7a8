"""Money arithmetic that is exact and independent of partitioning.

Cleaned prices and revenue are whole cents, so sums are taken over integer
cents: a long sum is exact, cheap inside whole-stage codegen, and gives the
same answer however Spark splits the rows. A double sum would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even on the binary value, and scale back.

    This is how NumPy rounds; Spark's ``round`` (half up on the decimal
    expansion) and ``bround`` both differ from it on common half-cent medians.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def cents(col: Column) -> Column:
    """A money column as a long count of cents (null stays null).

    A value that isn't a number or is out of range fails the job rather than
    silently dropping out of the totals.
    """
    whole = F.rint(col * F.lit(100.0))
    # NaN compares as larger than any number.
    return F.when(F.abs(whole) < F.lit(2.0**63), whole.cast("long")).when(
        whole.isNotNull(), F.raise_error(F.concat(F.lit("not an amount of money: "), col)))


def money_sum(col: Column) -> Column:
    """Sum of a money column; nulls count as 0 and an all-null group gives 0."""
    return F.coalesce(F.sum(cents(col)), F.lit(0)) / F.lit(100.0)


def units_sum(col: Column) -> Column:
    """Sum of a count column such as quantity; nulls count as 0."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def mean_money(col: Column) -> Column:
    """Mean of the non-null values of a money column, null when there are none."""
    return F.try_divide(F.sum(cents(col)), F.count(col) * F.lit(100.0))

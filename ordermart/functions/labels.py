"""Dashboard text for money, counts and growth.

``format_number`` rounds half to even on the exact binary value, which is
how the figures are shown: 2.5 dollars reads ``$2`` and 2.675 reads ``$2.67``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars_label(col: Column) -> Column:
    """``$`` and whole dollars with thousands separators; negatives read ``$-1,234``."""
    return F.concat(F.lit("$"), F.format_number(col, 0))


def cents_label(col: Column) -> Column:
    """``$`` and exactly two decimals, no separators."""
    return F.concat(F.lit("$"), F.call_function("format_number", col, F.lit("0.00")))


def count_label(col: Column) -> Column:
    """A count with thousands separators."""
    return F.format_number(col, 0)


def growth_label(col: Column) -> Column:
    """Signed percent with one decimal, e.g. ``+0.2%`` or ``-12.3%``; ``N/A`` for null."""
    signed = F.call_function("format_number", col, F.lit("+0.0;-0.0"))
    return F.coalesce(F.concat(signed, F.lit("%")), F.lit("N/A"))

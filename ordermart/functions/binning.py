"""Equal-width histogram bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(col: Column, lo: Column, hi: Column, nbins: int) -> Column:
    """0-based bin of ``col`` among ``nbins`` equal bins over [lo, hi].

    The maximum falls in the last bin, and everything is bin 0 when hi equals
    lo. Null values give a null bin (``least`` alone would put them last).
    """
    raw = F.floor((col - lo) / (hi - lo) * F.lit(float(nbins)))
    binned = F.least(raw, F.lit(nbins - 1)).cast("long")
    return (
        F.when(col.isNull(), F.lit(None).cast("long"))
        .when(hi == lo, F.lit(0).cast("long"))
        .otherwise(binned)
    )

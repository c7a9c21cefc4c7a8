"""Customer distributions behind the cohort page charts.

Bin edges come from one global min/max aggregate (a single row), and the
counts from a grouped aggregate, so no task ever holds the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.binning import equal_width_bin


def _range(df: DataFrame, col: str):
    row = df.agg(F.min(col), F.max(col)).first()
    return row[0], row[1]


def clv_histogram(clv_table: DataFrame, nbins: int = 40) -> DataFrame:
    """Customers per equal-width bin of lifetime value; empty bins are absent."""
    if nbins < 1:
        raise ValueError("nbins must be at least 1")
    lo, hi = _range(clv_table, "customer_lifetime_value")
    value = F.col("customer_lifetime_value")
    lo_c = F.lit(lo).cast("double")
    hi_c = F.lit(hi).cast("double")
    width = (hi_c - lo_c) / F.lit(float(nbins))
    return (
        clv_table.where(value.isNotNull())
        .groupBy(equal_width_bin(value, lo_c, hi_c, nbins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("bin", (lo_c + F.col("bin") * width).alias("bin_lo"),
                (lo_c + (F.col("bin") + 1) * width).alias("bin_hi"), "customers")
        .orderBy("bin")
    )


def clv_tenure_grid(clv_table: DataFrame, nbins: int = 20) -> DataFrame:
    """Customers per (tenure bin, value bin), per bin of each axis, and in total."""
    if nbins < 1:
        raise ValueError("nbins must be at least 1")
    row = clv_table.agg(
        F.min("customer_tenure_days"), F.max("customer_tenure_days"),
        F.min("customer_lifetime_value"), F.max("customer_lifetime_value")).first()
    t_lo, t_hi, v_lo, v_hi = (F.lit(x).cast("double") for x in row)
    binned = clv_table.select(
        equal_width_bin(F.col("customer_tenure_days").cast("double"), t_lo, t_hi, nbins)
        .alias("tenure_bin"),
        equal_width_bin(F.col("customer_lifetime_value"), v_lo, v_hi, nbins).alias("clv_bin"),
    )
    return binned.cube("tenure_bin", "clv_bin").agg(F.count(F.lit(1)).alias("customers"))


def order_value_distribution(orders: DataFrame, nbins: int = 40) -> DataFrame:
    """Orders per equal-width bin of order value (revenue summed over an order's lines).

    Line means and order means differ on multi-line orders; this shows the
    order-level distribution, with the lines per order alongside.
    """
    if nbins < 1:
        raise ValueError("nbins must be at least 1")
    lo, hi = _range(orders, "order_value")
    value = F.col("order_value")
    lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    width = (hi_c - lo_c) / F.lit(float(nbins))
    return (
        orders.where(value.isNotNull())
        .groupBy(equal_width_bin(value, lo_c, hi_c, nbins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("lines").alias("avg_lines"))
        .select("bin", (lo_c + F.col("bin") * width).alias("bin_lo"),
                (lo_c + (F.col("bin") + 1) * width).alias("bin_hi"), "orders", "avg_lines")
        .orderBy("bin")
    )

"""Approximate aggregates for full-history scans at any scale.

``percentile_approx`` keeps a bounded quantile sketch per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both merge map-side, so
memory per group stays fixed however many rows a key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error 1/10,000 of n for medians, 1% relative error for counts.
MEDIAN_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_median_price_by_category(lines: DataFrame) -> DataFrame:
    """An approximate median unit price per category, always one of its prices."""
    return (
        lines.where(F.col("product_category").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_category")
        .agg(
            F.count("unit_price").alias("n"),
            F.percentile_approx("unit_price", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
        )
    )


def approx_monthly_customers(clean: DataFrame) -> DataFrame:
    """Approximate distinct customers per month."""
    return clean.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))


def approx_product_customers(clean: DataFrame) -> DataFrame:
    """Approximate distinct customers and orders per (product, category)."""
    return (
        clean.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_name", "product_category")
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"),
            F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"),
        )
    )

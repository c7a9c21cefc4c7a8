"""Top-N lists.

A global top-N is ``orderBy(...).limit(n)``, which Spark runs as a per-task
top-N followed by one small merge (``TakeOrderedAndProject``); positions are
numbered only on the n survivors, so no task ever sees a whole table. Per
group top-N ranks inside each group of an already aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import money_sum, units_sum
from ordermart.operators.cleaning import with_orders_clean


def top_n(df: DataFrame, n: int, order: list, columns: list[str]) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based ``position`` column in front."""
    top = df.orderBy(*order).limit(max(int(n), 0))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *columns
    ).orderBy("position")


def top_categories(categories: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` categories with the most revenue (ties by name)."""
    return top_n(categories, n, [F.desc("total_revenue"), F.asc("product_category")],
                 ["product_category", "total_quantity", "total_revenue", "order_count",
                  "unique_products"])


def top_products(products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the most revenue (ties by name, then category)."""
    if not 5 <= n <= 30:
        raise ValueError("top_n must be between 5 and 30")
    return top_n(products, n,
                 [F.desc("total_revenue"), F.asc("product_name"), F.asc("product_category")],
                 ["product_name", "product_category", "total_quantity", "total_revenue",
                  "order_count", "avg_unit_price"])


def top_customers(clv_table: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest lifetime value (ties by id)."""
    return top_n(clv_table, n, [F.desc("customer_lifetime_value"), F.asc("customer_id")],
                 ["customer_id", "customer_lifetime_value", "order_count", "first_purchase",
                  "last_purchase", "avg_order_value", "customer_tenure_days"])


def top_products_by_region(clean: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` best-selling products within each region."""
    groups = (
        clean.where(F.col("region").isNotNull() & F.col("product_name").isNotNull()
                    & F.col("product_category").isNotNull())
        .groupBy("region", "product_name", "product_category")
        .agg(
            units_sum(F.col("quantity")).alias("total_quantity"),
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
        )
    )
    order = Window.partitionBy("region").orderBy(
        F.desc("total_revenue"), F.asc("product_name"), F.asc("product_category"))
    return (
        groups.withColumn("position", F.row_number().over(order).cast("long"))
        .where(F.col("position") <= n)
        .select("region", "position", "product_name", "product_category", "total_quantity",
                "total_revenue", "order_count")
    )


TOP_PRODUCTS_BY_REGION_SQL = with_orders_clean("""
SELECT region, position, product_name, product_category, total_quantity, total_revenue, order_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY region
           ORDER BY total_revenue DESC, product_name, product_category)::BIGINT AS position
  FROM (
    SELECT region, product_name, product_category,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(round_even(revenue * 100, 0)::BIGINT), 0) / 100.0 AS total_revenue,
           count(DISTINCT order_id) AS order_count
    FROM orders_clean
    WHERE region IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL
    GROUP BY region, product_name, product_category
  ) g
) r
WHERE position <= 15
""")

"""Keyed reports over cleaned order lines.

Every report drops rows whose key is null, counts repeated rows each time,
sums money exactly in cents (nulls as 0) and counts distinct non-null ids.
Aggregations are partial on the map side, so a hot key such as one reseller
account costs one row per task before the shuffle. Windows (growth, ranks)
run only after aggregation, on tables with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import cents, mean_money, money_sum, units_sum
from ordermart.operators.cleaning import with_orders_clean
from ordermart.operators.positions import numbered


def _non_null(df: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _growth(revenue: str, previous) -> F.Column:
    """Percent change from the previous value; null for no previous value or a zero one."""
    return (F.try_divide(F.col(revenue), previous) - F.lit(1.0)) * F.lit(100.0)


def clv(clean: DataFrame) -> DataFrame:
    """Historical lifetime value per customer."""
    return (
        _non_null(clean, "customer_id")
        .groupBy("customer_id")
        .agg(
            money_sum(F.col("revenue")).alias("customer_lifetime_value"),
            F.countDistinct("order_id").alias("order_count"),
            F.min("date").alias("first_purchase"),
            F.max("date").alias("last_purchase"),
            mean_money(F.col("revenue")).alias("avg_order_value"),
        )
        .withColumn(
            "customer_tenure_days",
            F.datediff("last_purchase", "first_purchase").cast("long"),
        )
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Units, revenue, distinct orders and mean unit price per (product, category)."""
    return (
        _non_null(clean, "product_name", "product_category")
        .groupBy("product_name", "product_category")
        .agg(
            units_sum(F.col("quantity")).alias("total_quantity"),
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            mean_money(F.col("unit_price")).alias("avg_unit_price"),
        )
        .orderBy(F.desc("total_revenue"), "product_name", "product_category")
    )


def category_performance(clean: DataFrame) -> DataFrame:
    """Units, revenue, distinct orders and distinct product names per category."""
    return (
        _non_null(clean, "product_category")
        .groupBy("product_category")
        .agg(
            units_sum(F.col("quantity")).alias("total_quantity"),
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("product_name").alias("unique_products"),
        )
        .orderBy(F.desc("total_revenue"), "product_category")
    )


def regional_breakdown(clean: DataFrame) -> DataFrame:
    """Revenue, orders, mean line revenue, customers and units per region."""
    return (
        _non_null(clean, "region")
        .groupBy("region")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            mean_money(F.col("revenue")).alias("avg_order_value"),
            F.countDistinct("customer_id").alias("unique_customers"),
            units_sum(F.col("quantity")).alias("total_units"),
        )
        .orderBy(F.desc("total_revenue"), "region")
    )


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per month."""
    return (
        _non_null(clean, "year_month")
        .groupBy("year_month")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
    )


def with_monthly_growth(monthly: DataFrame, *by: str) -> DataFrame:
    """Add ``mom_growth_pct`` over the previous month that had sales, per ``by`` group."""
    order = Window.partitionBy(*by).orderBy("year_month")
    return monthly.withColumn(
        "mom_growth_pct", _growth("total_revenue", F.lag("total_revenue").over(order))
    )


def finish_monthly(totals: DataFrame) -> DataFrame:
    """Monthly totals with growth, in month order."""
    return with_monthly_growth(totals).select(
        "year_month", "total_revenue", "order_count", "unique_customers", "mom_growth_pct"
    ).orderBy("year_month")


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers with month-over-month growth, in month order."""
    return finish_monthly(monthly_totals(clean))


def salesperson_totals(clean: DataFrame) -> DataFrame:
    """Revenue, orders, mean line revenue and customers per salesperson name."""
    return (
        _non_null(clean, "salesperson")
        .groupBy("salesperson")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            mean_money(F.col("revenue")).alias("avg_order_value"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
    )


def with_rank(totals: DataFrame) -> DataFrame:
    """Positions 1..n by revenue, ties by name, so ranks never repeat."""
    return numbered(totals, [F.desc("total_revenue"), F.asc("salesperson")],
                    position="rank").orderBy("rank")


def salesperson_perf(clean: DataFrame) -> DataFrame:
    """Leaderboard by display name, ranked 1..n by revenue (ties by name)."""
    return with_rank(salesperson_totals(clean))


def customer_concentration(values: DataFrame) -> DataFrame:
    """Each customer's place by lifetime value (``clv``) and the revenue share reached there."""
    placed = numbered(values, [F.desc("customer_lifetime_value"), F.asc("customer_id")], {
        "cents": cents(F.col("customer_lifetime_value")), "customers": F.lit(1)})
    return placed.select(
        "customer_id", "customer_lifetime_value", "position",
        (F.col("position") / F.col("customers_total")).alias("customer_share"),
        (F.col("cents") / F.lit(100.0)).alias("cumulative_revenue"),
        F.try_divide(F.col("cents").cast("double"), F.col("cents_total").cast("double"))
        .alias("revenue_share"))


def kpi_summary(stored_clean: DataFrame) -> DataFrame:
    """Headline totals over cleaned rows as stored (numeric nulls already 0)."""
    return stored_clean.agg(
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.try_divide(F.sum(cents(F.col("revenue"))), F.count(F.lit(1)) * F.lit(100.0)).alias(
            "avg_order_value"
        ),
    )


def regional_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (region, month); absent pairs are not filled."""
    return (
        _non_null(clean, "region", "year_month")
        .groupBy("region", "year_month")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"))
    )


def regional_monthly_growth(clean: DataFrame) -> DataFrame:
    """Month-over-month growth within each region."""
    return with_monthly_growth(regional_monthly_revenue(clean), "region")


def region_revenue_share(regional: DataFrame) -> DataFrame:
    """Each region's share of the total revenue of all regions."""
    everything = Window.partitionBy()
    total = F.sum(cents(F.col("total_revenue"))).over(everything)
    return regional.select(
        "region",
        "total_revenue",
        F.try_divide(cents(F.col("total_revenue")).cast("double"), total.cast("double")).alias(
            "revenue_share"
        ),
    )


def product_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per (product, category, month)."""
    return (
        _non_null(clean, "product_name", "product_category", "year_month")
        .groupBy("product_name", "product_category", "year_month")
        .agg(
            units_sum(F.col("quantity")).alias("total_quantity"),
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
        )
    )


def category_monthly_share(clean: DataFrame) -> DataFrame:
    """Each category's share of its month's revenue (over non-null categories)."""
    per = (
        _non_null(clean, "product_category", "year_month")
        .groupBy("product_category", "year_month")
        .agg(F.coalesce(F.sum(cents(F.col("revenue"))), F.lit(0)).alias("cents"))
    )
    month_total = F.sum("cents").over(Window.partitionBy("year_month"))
    return per.select(
        "product_category",
        "year_month",
        (F.col("cents") / F.lit(100.0)).alias("total_revenue"),
        F.try_divide(F.col("cents").cast("double"), month_total.cast("double")).alias(
            "revenue_share"
        ),
    )


def salesperson_rank_by_region(clean: DataFrame) -> DataFrame:
    """Leaderboard within each region; a seller in two regions appears in both."""
    totals = (
        _non_null(clean, "region", "salesperson")
        .groupBy("region", "salesperson")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
    )
    order = Window.partitionBy("region").orderBy(F.desc("total_revenue"), F.asc("salesperson"))
    return totals.withColumn("region_rank", F.row_number().over(order).cast("long"))


# --- Reference SQL (DuckDB dialect) over a view ``order_lines``. ---

_CENTS = "round_even({c} * 100, 0)::BIGINT"


def _money(c: str) -> str:
    return f"coalesce(sum({_CENTS.format(c=c)}), 0) / 100.0"


def _mean(c: str) -> str:
    return f"sum({_CENTS.format(c=c)}) / (count({c}) * 100.0)"


CLV_SQL = with_orders_clean(f"""
SELECT customer_id, {_money('revenue')} AS customer_lifetime_value,
       count(DISTINCT order_id) AS order_count, min(date) AS first_purchase,
       max(date) AS last_purchase, {_mean('revenue')} AS avg_order_value,
       date_diff('day', min(date), max(date))::BIGINT AS customer_tenure_days
FROM orders_clean WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

PRODUCT_PERFORMANCE_SQL = with_orders_clean(f"""
SELECT product_name, product_category, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       {_money('revenue')} AS total_revenue, count(DISTINCT order_id) AS order_count,
       {_mean('unit_price')} AS avg_unit_price
FROM orders_clean WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_name, product_category
""")

CATEGORY_PERFORMANCE_SQL = with_orders_clean(f"""
SELECT product_category, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       {_money('revenue')} AS total_revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_name) AS unique_products
FROM orders_clean WHERE product_category IS NOT NULL GROUP BY product_category
""")

REGIONAL_BREAKDOWN_SQL = with_orders_clean(f"""
SELECT region, {_money('revenue')} AS total_revenue, count(DISTINCT order_id) AS order_count,
       {_mean('revenue')} AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
       coalesce(sum(quantity), 0)::BIGINT AS total_units
FROM orders_clean WHERE region IS NOT NULL GROUP BY region
""")

MONTHLY_REVENUE_SQL = with_orders_clean(f"""
SELECT year_month, total_revenue, order_count, unique_customers,
       (total_revenue / nullif(lag(total_revenue) OVER (ORDER BY year_month), 0) - 1) * 100
         AS mom_growth_pct
FROM (
  SELECT year_month, {_money('revenue')} AS total_revenue,
         count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
  FROM orders_clean GROUP BY year_month
) m
""")

SALESPERSON_PERF_SQL = with_orders_clean(f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, salesperson)::BIGINT AS rank
FROM (
  SELECT salesperson, {_money('revenue')} AS total_revenue,
         count(DISTINCT order_id) AS order_count, {_mean('revenue')} AS avg_order_value,
         count(DISTINCT customer_id) AS unique_customers
  FROM orders_clean WHERE salesperson IS NOT NULL GROUP BY salesperson
) s
""")

CUSTOMER_CONCENTRATION_SQL = f"""
SELECT customer_id, customer_lifetime_value, row_number() OVER placed AS position,
       row_number() OVER placed / count(*) OVER () AS customer_share,
       sum(cents) OVER placed / 100.0 AS cumulative_revenue,
       sum(cents) OVER placed / nullif(sum(cents) OVER (), 0) AS revenue_share
FROM (SELECT customer_id, customer_lifetime_value,
             {_CENTS.format(c='customer_lifetime_value')} AS cents FROM ({CLV_SQL}) v) c
WINDOW placed AS (ORDER BY customer_lifetime_value DESC, customer_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

KPI_SUMMARY_SQL = with_orders_clean(f"""
SELECT {_money('coalesce(revenue, 0)')} AS total_revenue,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       sum({_CENTS.format(c='coalesce(revenue, 0)')}) / (count(*) * 100.0) AS avg_order_value
FROM orders_clean
""")

REGIONAL_MONTHLY_REVENUE_SQL = with_orders_clean(f"""
SELECT region, year_month, {_money('revenue')} AS total_revenue
FROM orders_clean WHERE region IS NOT NULL GROUP BY region, year_month
""")

REGIONAL_MONTHLY_GROWTH_SQL = with_orders_clean(f"""
SELECT region, year_month, total_revenue,
       (total_revenue / nullif(lag(total_revenue) OVER (PARTITION BY region ORDER BY year_month), 0)
        - 1) * 100 AS mom_growth_pct
FROM (SELECT region, year_month, {_money('revenue')} AS total_revenue
      FROM orders_clean WHERE region IS NOT NULL GROUP BY region, year_month) r
""")

REGION_REVENUE_SHARE_SQL = with_orders_clean(f"""
SELECT region, total_revenue, total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM (SELECT region, {_money('revenue')} AS total_revenue
      FROM orders_clean WHERE region IS NOT NULL GROUP BY region) r
""")

PRODUCT_MONTHLY_REVENUE_SQL = with_orders_clean(f"""
SELECT product_name, product_category, year_month,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, {_money('revenue')} AS total_revenue,
       count(DISTINCT order_id) AS order_count
FROM orders_clean WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_name, product_category, year_month
""")

CATEGORY_MONTHLY_SHARE_SQL = with_orders_clean(f"""
SELECT product_category, year_month, total_revenue,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY year_month), 0) AS revenue_share
FROM (SELECT product_category, year_month, {_money('revenue')} AS total_revenue
      FROM orders_clean WHERE product_category IS NOT NULL
      GROUP BY product_category, year_month) c
""")

SALESPERSON_RANK_BY_REGION_SQL = with_orders_clean(f"""
SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, salesperson)::BIGINT
         AS region_rank
FROM (
  SELECT region, salesperson, {_money('revenue')} AS total_revenue,
         count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
  FROM orders_clean WHERE region IS NOT NULL AND salesperson IS NOT NULL
  GROUP BY region, salesperson
) s
""")


def region_category_mix(clean: DataFrame) -> DataFrame:
    """Revenue per (region, category) and its share of the region's revenue."""
    per = (
        _non_null(clean, "region", "product_category")
        .groupBy("region", "product_category")
        .agg(F.coalesce(F.sum(cents(F.col("revenue"))), F.lit(0)).alias("cents"),
             units_sum(F.col("quantity")).alias("total_quantity"))
    )
    region_total = F.sum("cents").over(Window.partitionBy("region"))
    return per.select(
        "region", "product_category", (F.col("cents") / F.lit(100.0)).alias("total_revenue"),
        "total_quantity",
        F.try_divide(F.col("cents").cast("double"), region_total.cast("double")).alias(
            "region_share"),
    )


def order_values(clean: DataFrame) -> DataFrame:
    """Revenue per distinct order id (all its lines, nulls as 0)."""
    return (
        _non_null(clean, "order_id")
        .groupBy("order_id")
        .agg(money_sum(F.col("revenue")).alias("order_value"),
             F.count(F.lit(1)).alias("lines"))
    )


REGION_CATEGORY_MIX_SQL = with_orders_clean(f"""
SELECT region, product_category, total_revenue, total_quantity,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY region), 0) AS region_share
FROM (SELECT region, product_category, {_money('revenue')} AS total_revenue,
             coalesce(sum(quantity), 0)::BIGINT AS total_quantity
      FROM orders_clean WHERE region IS NOT NULL AND product_category IS NOT NULL
      GROUP BY region, product_category) r
""")


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """The ``year_month, total_revenue`` series of a monthly table, in month order."""
    return monthly.select("year_month", "total_revenue").orderBy("year_month")


def category_weight_drift(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per quarter and catalogue category: actual revenue share against the planned weight.

    Sales rows are matched to catalogue categories after trimming and
    ignoring case; rows naming no catalogue category are left out of both
    the revenue and the shares. Planned weights are normalised to sum to 1.
    The catalogue side has one row per category and is joined after its size
    is checked.
    """
    weights = catalog.select(F.lower(F.trim("product_category")).alias("c"),
                             F.col("product_category").alias("category"),
                             "category_weight").dropDuplicates(["c"])
    planned = weights.select(
        "c", "category",
        (F.col("category_weight") / F.sum("category_weight").over(Window.partitionBy()))
        .alias("planned_share"))
    quarter = F.concat(F.year("date").cast("string"), F.lit("-Q"),
                       F.quarter("date").cast("string"))
    per = _non_null(clean, "product_category", "date").select(
        F.lower(F.trim("product_category")).alias("c"), quarter.alias("quarter"),
        cents(F.col("revenue")).alias("cents"))
    grouped = per.join(planned, "c", "inner").groupBy(
        "quarter", "category", "planned_share").agg(
        F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    total = F.sum("cents").over(Window.partitionBy("quarter"))
    share = F.try_divide(F.col("cents").cast("double"), total.cast("double"))
    return grouped.select(
        "quarter", F.col("category").alias("product_category"),
        (F.col("cents") / F.lit(100.0)).alias("total_revenue"),
        share.alias("revenue_share"), "planned_share",
        (share - F.col("planned_share")).alias("drift"))


CATEGORY_WEIGHT_DRIFT_SQL = with_orders_clean("""
SELECT quarter, category AS product_category, cents / 100.0 AS total_revenue,
       cents / nullif(sum(cents) OVER (PARTITION BY quarter), 0) AS revenue_share,
       planned_share,
       cents / nullif(sum(cents) OVER (PARTITION BY quarter), 0) - planned_share AS drift
FROM (
  SELECT year(o.date) || '-Q' || quarter(o.date) AS quarter, p.category, p.planned_share,
         coalesce(sum(round_even(o.revenue * 100, 0)::BIGINT), 0) AS cents
  FROM orders_clean o
  JOIN (SELECT c, category, category_weight / sum(category_weight) OVER () AS planned_share
        FROM (SELECT lower(trim(product_category)) AS c, min(product_category) AS category,
                     min(category_weight) AS category_weight
              FROM product_catalog GROUP BY 1) w) p
    ON lower(trim(o.product_category)) = p.c
  WHERE o.product_category IS NOT NULL AND o.date IS NOT NULL
  GROUP BY 1, 2, 3
) q
""")

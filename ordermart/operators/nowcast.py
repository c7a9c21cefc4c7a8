"""What recent months' revenue will be once their late lines have loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import cents
from ordermart.operators.cleaning import with_orders_clean
from ordermart.operators.quality import utc_date
from ordermart.session import staged


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def revenue_nowcast(clean: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each month's revenue as loaded by the end of ``as_of``, as expected, and as it came to be.

    ``as_of`` is a ``yyyy-MM`` month, by default the latest one with lines. A month's revenue is
    expected to grow with each month of waiting as that of all earlier months did, as far as
    that could be seen in ``as_of``. Lines without a load time count in ``final_revenue`` alone.

    Lines are summed per month and months of delay at once; all later steps work on these sums,
    whose number depends on the calendar only.
    """
    month = _month_number(F.col("date"))
    delay = _month_number(utc_date(F.col("ingested_at"))) - month
    loads = staged(
        clean.groupBy("year_month", month.alias("month"),
                      F.when(delay < 0, 0).otherwise(delay).alias("age"))
        .agg(F.coalesce(F.sum(cents(F.col("revenue"))), F.lit(0)).alias("revenue")),
        "revenue-by-delay")
    if as_of is None:
        now = loads.agg(F.max("month")).first()[0] or 0
    else:
        year, number = as_of.split("-")
        now = int(year) * 12 + int(number)
    waited = F.lit(now) - F.col("month")

    # A month shows its growth from age a to a + 1 if it is at least a + 1 months old.
    first = F.greatest(F.col("age") - 1, F.lit(0))
    growth = (
        loads.where(F.col("age").isNotNull() & (first < waited))
        .select("age", "revenue", F.explode(F.sequence(first, waited - 1)).alias("step"))
        .groupBy("step").agg(
            F.sum("revenue").alias("later"),
            F.sum(F.when(F.col("age") <= F.col("step"), F.col("revenue"))).alias("earlier"))
        .select("step", F.when(F.col("earlier") != 0, F.col("later") / F.col("earlier"))
                .otherwise(1.0).alias("growth")))
    ahead = (growth.select(F.explode(F.sequence(F.lit(0), "step")).alias("waited"), "growth")
             .groupBy("waited").agg(F.product("growth").alias("ahead")))

    months = (
        loads.where(waited >= 0).groupBy("year_month", waited.alias("waited")).agg(
            F.sum(F.when(F.col("age") <= waited, F.col("revenue"))).alias("loaded"),
            F.sum("revenue").alias("final"))
        .where(F.col("loaded").isNotNull()))
    return months.join(ahead, "waited", "left").select(
        "year_month", (F.col("loaded") / 100.0).alias("loaded_revenue"),
        (F.col("loaded") / 100.0 * F.coalesce("ahead", F.lit(1.0))).alias("expected_revenue"),
        (F.col("final") / 100.0).alias("final_revenue"))


# --- Reference SQL (DuckDB dialect) over views named after the source tables. ---

REVENUE_NOWCAST_SQL = with_orders_clean("").rstrip() + """,
lines AS (
  SELECT year_month, year(date) * 12 + month(date) AS m, year(day) * 12 + month(day) AS loaded,
         coalesce(round_even(revenue * 100, 0)::BIGINT, 0) AS revenue
  FROM (SELECT *, DATE '1970-01-01' + (epoch_us(ingested_at) // 86400000000)::INTEGER AS day
        FROM orders_clean) d
),
aged AS (SELECT year_month, m, greatest(loaded - m, 0) AS age, revenue,
                (SELECT max(m) FROM lines) AS as_of FROM lines),
growth AS (
  SELECT a, coalesce(sum(revenue) FILTER (WHERE age <= a + 1)
                     / nullif(sum(revenue) FILTER (WHERE age <= a), 0), 1) AS growth
  FROM aged JOIN range(0, 1200) steps(a) ON m <= as_of - a - 1 GROUP BY a
),
months AS (
  SELECT year_month, as_of - m AS waited,
         sum(revenue) FILTER (WHERE age <= as_of - m) / 100.0 AS loaded_revenue,
         sum(revenue) / 100.0 AS final_revenue
  FROM aged GROUP BY year_month, m, as_of
)
SELECT year_month, loaded_revenue,
       loaded_revenue * coalesce((SELECT product(growth) FROM growth WHERE a >= waited), 1)
         AS expected_revenue, final_revenue
FROM months WHERE loaded_revenue IS NOT NULL
"""

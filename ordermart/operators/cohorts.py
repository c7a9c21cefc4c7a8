"""Monthly acquisition cohorts and retention.

A customer's cohort is the month of their first purchase. Everything except
``df_cohort`` (which tags each line) works on *customer-month pairs*: the
lines are first reduced, map-side, to one row per (customer, month), so a
reseller account with millions of lines contributes a few dozen rows, and
the cohort is the first month of each customer's pairs. Where whole lines are
tagged, they are joined to a stored table of first purchases, a plain join in
which adaptive execution can split such an account over several tasks.

The wide matrices have one column per observed month; the month list is
read from the data (it is bounded by the calendar, not by the row count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import cents, money_sum, round_half_even
from ordermart.functions.months import month_key, months_between_keys
from ordermart.operators.cleaning import with_orders_clean
from ordermart.session import staged


def first_purchase_month(clean: DataFrame) -> DataFrame:
    """One row per customer: the smallest ``year_month`` of their rows."""
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("year_month").alias("cohort_month"))
    )


def df_cohort(clean: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Every cleaned line with its customer's cohort month and its own activity month.

    ``first`` is a stored table of first purchases; by default it is made here.
    """
    first = first if first is not None else staged(first_purchase_month(clean), "first-purchases")
    tagged = clean.join(first, "customer_id", "left")
    cols = [c for c in clean.columns if c != "month"]
    return tagged.select(*cols, "cohort_month", F.col("year_month").alias("activity_month"))


def customer_months(clean: DataFrame) -> DataFrame:
    """Distinct (customer, activity month) pairs with revenue, tagged with the cohort."""
    pairs = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("year_month").alias("activity_month"))
        .agg(F.coalesce(F.sum(cents(F.col("revenue"))), F.lit(0)).alias("revenue_cents"))
    )
    return with_cohort_month(pairs)


def with_cohort_month(pairs: DataFrame) -> DataFrame:
    """(customer, activity month) pairs tagged with each customer's first month."""
    own = Window.partitionBy("customer_id")
    return pairs.withColumn("cohort_month", F.min("activity_month").over(own))


def first_months(months: DataFrame) -> DataFrame:
    """One row per customer with its cohort month, from ``customer_months``."""
    return months.where(F.col("activity_month") == F.col("cohort_month")).select(
        "customer_id", "cohort_month")


def cohort_sizes(first: DataFrame) -> DataFrame:
    """Distinct customers per cohort month."""
    return first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_activity(months: DataFrame) -> DataFrame:
    """Active customers per (cohort, activity month), from ``customer_months``."""
    return months.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )


def retention_rates_long(activity: DataFrame, sizes: DataFrame) -> DataFrame:
    """Active customers over cohort size, to four places, per (cohort, month)."""
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "activity_month",
        "active_customers",
        "cohort_size",
        round_half_even(F.col("active_customers") / F.col("cohort_size"), 4).alias(
            "retention_rate"
        ),
    )


def observed_months(months: DataFrame) -> list[str]:
    """Sorted distinct activity months (bounded by the calendar span)."""
    return [r[0] for r in months.select("activity_month").distinct().orderBy("activity_month")
            .collect()]


def _pivot(long: DataFrame, value: str, month_list: list[str], zero) -> DataFrame:
    wide = long.groupBy("cohort_month").pivot("activity_month", month_list).agg(F.first(value))
    return wide.fillna(zero, subset=month_list) if month_list else wide


def retention(activity: DataFrame, sizes: DataFrame, month_list: list[str]) -> DataFrame:
    """Wide matrix: per cohort, active customers in each observed month, then the size."""
    wide = _pivot(activity, "active_customers", month_list, 0)
    return wide.join(sizes, "cohort_month", "left").orderBy("cohort_month")


def retention_rate(rates: DataFrame, month_list: list[str]) -> DataFrame:
    """Wide matrix of retention rates, zero where a cohort had no activity."""
    return _pivot(rates, "retention_rate", month_list, 0.0).orderBy("cohort_month")


def retention_unpivot(rates_wide: DataFrame, sizes: DataFrame, month_list: list[str]) -> DataFrame:
    """Every cohort against every observed month, long form, zero cells included."""
    with_size = rates_wide.join(sizes, "cohort_month", "left")
    if not month_list:
        return with_size.select(
            "cohort_month", "cohort_size", F.lit(None).cast("string").alias("activity_month"),
            F.lit(None).cast("double").alias("retention_rate")).where(F.lit(False))
    return with_size.unpivot(
        ["cohort_month", "cohort_size"], month_list, "activity_month", "retention_rate"
    ).select("cohort_month", "cohort_size", "activity_month",
             F.col("retention_rate").cast("double").alias("retention_rate"))


def cohort_age(unpivoted: DataFrame) -> DataFrame:
    """Calendar months since the cohort began, and the position-count variant."""
    activity_pos = F.dense_rank().over(Window.orderBy("activity_month")) - 1
    cohort_pos = F.dense_rank().over(Window.orderBy("cohort_month")) - 1
    return unpivoted.select(
        "*",
        months_between_keys(F.col("cohort_month"), F.col("activity_month")).alias("cohort_age"),
        (activity_pos - cohort_pos).cast("long").alias("cohort_age_ordinal"),
    )


def retention_heatmap(aged: DataFrame) -> DataFrame:
    """One rate per cohort and calendar age of 0 or more."""
    return aged.where(F.col("cohort_age") >= 0).select("cohort_month", "cohort_age",
                                                       "retention_rate")


def month_index(clean: DataFrame) -> DataFrame:
    """0-based position of each month that has rows, in calendar order."""
    months = clean.select("year_month").where(F.col("year_month").isNotNull()).distinct()
    return months.select(
        "year_month", (F.row_number().over(Window.orderBy("year_month")) - 1).cast("long")
        .alias("month_index"))


def cohort_revenue(months: DataFrame, sizes: DataFrame) -> DataFrame:
    """Revenue and active customers per (cohort, month), and revenue per cohort member."""
    per = months.groupBy("cohort_month", "activity_month").agg(
        F.sum("revenue_cents").alias("cents"), F.count(F.lit(1)).alias("active_customers"))
    return per.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "activity_month",
        (F.col("cents") / F.lit(100.0)).alias("total_revenue"),
        "active_customers",
        F.try_divide(F.col("cents").cast("double"), F.col("cohort_size") * F.lit(100.0)).alias(
            "revenue_per_customer"),
    )


def clv_by_cohort(clv_table: DataFrame) -> DataFrame:
    """Lifetime value summarised per acquisition cohort, the month of the first purchase."""
    joined = clv_table.withColumn("cohort_month", month_key(F.col("first_purchase")))
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col("customer_lifetime_value")).alias("total_value"),
        F.try_divide(F.sum(cents(F.col("customer_lifetime_value"))),
                     F.count(F.lit(1)) * F.lit(100.0)).alias("avg_value"),
        F.avg("customer_tenure_days").cast("double").alias("avg_tenure_days"),
    )


def new_vs_returning_revenue(clean: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Each month's revenue, customers and orders split into new and returning customers.

    ``first`` is a stored table of first purchases; by default it is made here.
    """
    tagged = df_cohort(clean.where(F.col("customer_id").isNotNull()), first)
    segment = F.when(F.col("activity_month") == F.col("cohort_month"), "new").otherwise("returning")
    return tagged.groupBy("activity_month", segment.alias("segment")).agg(
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("order_count"),
    )


# --- Reference SQL (DuckDB dialect) over a view ``order_lines``. ---

_COHORT_CTE = """
first AS (SELECT customer_id, min(year_month) AS cohort_month FROM orders_clean
          WHERE customer_id IS NOT NULL GROUP BY customer_id),
cohort AS (SELECT o.*, f.cohort_month, o.year_month AS activity_month
           FROM orders_clean o JOIN first f ON o.customer_id = f.customer_id),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM first GROUP BY cohort_month),
activity AS (SELECT cohort_month, activity_month, count(DISTINCT customer_id)::BIGINT
               AS active_customers FROM cohort GROUP BY cohort_month, activity_month)
"""


def _with_cohorts(sql: str) -> str:
    return with_orders_clean("").rstrip() + "," + _COHORT_CTE + sql


FIRST_PURCHASE_MONTH_SQL = with_orders_clean("""
SELECT customer_id, min(year_month) AS cohort_month FROM orders_clean
WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

COHORT_SIZES_SQL = _with_cohorts("SELECT * FROM sizes")

COHORT_ACTIVITY_SQL = _with_cohorts("SELECT * FROM activity")

RETENTION_RATES_LONG_SQL = _with_cohorts("""
SELECT a.cohort_month, a.activity_month, a.active_customers, s.cohort_size,
       round_even(a.active_customers / s.cohort_size * 10000, 0) / 10000 AS retention_rate
FROM activity a JOIN sizes s ON a.cohort_month = s.cohort_month
""")

RETENTION_UNPIVOT_SQL = _with_cohorts("""
SELECT m.cohort_month, m.cohort_size, m.activity_month,
       coalesce(round_even(a.active_customers / m.cohort_size * 10000, 0) / 10000, 0.0)
         AS retention_rate
FROM (SELECT cohort_month, cohort_size,
             unnest((SELECT list(DISTINCT activity_month) FROM cohort)) AS activity_month
      FROM sizes) m
LEFT JOIN activity a ON a.cohort_month = m.cohort_month AND a.activity_month = m.activity_month
""")

COHORT_AGE_SQL = f"""
WITH u AS ({RETENTION_UNPIVOT_SQL})
SELECT *,
  ((CAST(substr(activity_month, 1, 4) AS BIGINT) * 12
    + CAST(substr(activity_month, 6, 2) AS BIGINT))
   - (CAST(substr(cohort_month, 1, 4) AS BIGINT) * 12 + CAST(substr(cohort_month, 6, 2) AS BIGINT)))
   AS cohort_age,
  (dense_rank() OVER (ORDER BY activity_month) - dense_rank() OVER (ORDER BY cohort_month))::BIGINT
   AS cohort_age_ordinal
FROM u
"""

RETENTION_HEATMAP_SQL = f"""
SELECT cohort_month, cohort_age, retention_rate FROM ({COHORT_AGE_SQL}) a WHERE cohort_age >= 0
"""

MONTH_INDEX_SQL = with_orders_clean("""
SELECT year_month, (row_number() OVER (ORDER BY year_month) - 1)::BIGINT AS month_index
FROM (SELECT DISTINCT year_month FROM orders_clean) m
""")

COHORT_REVENUE_SQL = _with_cohorts("""
SELECT c.cohort_month, c.activity_month,
       coalesce(sum(round_even(c.revenue * 100, 0)::BIGINT), 0) / 100.0 AS total_revenue,
       count(DISTINCT c.customer_id)::BIGINT AS active_customers,
       coalesce(sum(round_even(c.revenue * 100, 0)::BIGINT), 0) / (max(s.cohort_size) * 100.0)
         AS revenue_per_customer
FROM cohort c JOIN sizes s ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, c.activity_month
""")

NEW_VS_RETURNING_REVENUE_SQL = _with_cohorts("""
SELECT activity_month,
       CASE WHEN activity_month = cohort_month THEN 'new' ELSE 'returning' END AS segment,
       coalesce(sum(round_even(revenue * 100, 0)::BIGINT), 0) / 100.0 AS total_revenue,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT order_id)::BIGINT AS order_count
FROM cohort GROUP BY 1, 2
""")


def customer_repeat_rate(clean: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per cohort: customers, and the share who bought again within each window of days.

    "Again" means on a later day than the first purchase. A customer's
    distinct purchase days are bounded by the calendar, so even the busiest
    account yields a short array after the map-side merge.
    """
    days = (
        clean.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("date")).alias("days"))
        .select(
            "customer_id",
            F.date_format(F.element_at("days", 1), "yyyy-MM").alias("cohort_month"),
            F.datediff(F.try_element_at("days", F.lit(2)), F.element_at("days", 1))
            .alias("gap"),
        )
    )
    aggs = [F.count(F.lit(1)).alias("customers")]
    for w in windows:
        aggs.append(F.count_if(F.col("gap") <= w).alias(f"repeat_{w}d"))
    per = days.groupBy("cohort_month").agg(*aggs)
    return per.select(
        "cohort_month", "customers",
        *[x for w in windows for x in (
            F.col(f"repeat_{w}d"),
            (F.col(f"repeat_{w}d") / F.col("customers")).alias(f"repeat_rate_{w}d"))])


CUSTOMER_REPEAT_RATE_SQL = with_orders_clean("""
SELECT cohort_month, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE gap <= 30)::BIGINT AS repeat_30d,
       count(*) FILTER (WHERE gap <= 30) / count(*) AS repeat_rate_30d,
       count(*) FILTER (WHERE gap <= 60)::BIGINT AS repeat_60d,
       count(*) FILTER (WHERE gap <= 60) / count(*) AS repeat_rate_60d,
       count(*) FILTER (WHERE gap <= 90)::BIGINT AS repeat_90d,
       count(*) FILTER (WHERE gap <= 90) / count(*) AS repeat_rate_90d
FROM (
  SELECT c.customer_id, strftime(f.first_day, '%Y-%m') AS cohort_month,
         date_diff('day', f.first_day, min(c.date) FILTER (WHERE c.date > f.first_day)) AS gap
  FROM orders_clean c
  JOIN (SELECT customer_id, min(date) AS first_day FROM orders_clean
        WHERE customer_id IS NOT NULL GROUP BY customer_id) f ON c.customer_id = f.customer_id
  GROUP BY c.customer_id, f.first_day
) g
GROUP BY cohort_month
""")

"""Load checks: null profile, row counts and late arrivals."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import cents

from ordermart.functions.months import month_key

_MICROS_PER_DAY = 86_400_000_000


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its name and how many rows hold null there."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("long"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (each count is its own aggregate)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def late_arrivals_by_month(lines: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per order month: lines, lines loaded after the month closed, and the longest delay.

    A month closes at the start of the next month plus ``grace_days``, in UTC.
    """
    dated = lines.where(F.col("date").isNotNull())
    close_day = F.date_add(F.add_months(F.trunc("date", "month"), 1), grace_days)
    close_micros = F.unix_date(close_day).cast("long") * F.lit(_MICROS_PER_DAY)
    late = F.unix_micros("ingested_at") >= close_micros
    return dated.groupBy(month_key(F.col("date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.datediff(utc_date(F.col("ingested_at")), F.col("date"))).cast("long")
        .alias("max_delay_days"),
    )


NULL_PROFILE_SQL = """
UNPIVOT (
  SELECT count(*) - count(line_id) AS line_id, count(*) - count(order_id) AS order_id,
         count(*) - count(date) AS date, count(*) - count(customer_id) AS customer_id,
         count(*) - count(product_category) AS product_category,
         count(*) - count(product_name) AS product_name, count(*) - count(quantity) AS quantity,
         count(*) - count(unit_price) AS unit_price, count(*) - count(revenue) AS revenue,
         count(*) - count(region) AS region, count(*) - count(salesperson) AS salesperson,
         count(*) - count(ingested_at) AS ingested_at
  FROM order_lines
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'sales_staff', count(*) FROM sales_staff
UNION ALL SELECT 'sales_regions', count(*) FROM sales_regions
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS total_lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) >=
         epoch_us((date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 2 DAY)::TIMESTAMP))
         AS late_lines,
       max(date_diff('day', date, (epoch_us(ingested_at) // 86400000000)::INTEGER
           + DATE '1970-01-01'))::BIGINT AS max_delay_days
FROM order_lines WHERE date IS NOT NULL GROUP BY 1
"""


def _norm(col: F.Column) -> F.Column:
    """Text as matched against the lookups: trimmed and case-folded."""
    return F.lower(F.trim(col))


def seller_region_mismatch(lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Per region and order month: lines, and lines whose seller is not staff of that region.

    Names are matched after trimming and ignoring case, since loaded text is
    not normalised; the region reported is the trimmed one. The staff lookup
    is joined after its size is checked.
    """
    pairs = staff.select(_norm(F.col("region")).alias("r"), _norm(F.col("salesperson")).alias("s"),
                         F.lit(True).alias("listed")).distinct()
    keyed = lines.where(F.col("region").isNotNull() & F.col("salesperson").isNotNull()
                        & F.col("date").isNotNull()).select(
        F.trim("region").alias("region"), month_key(F.col("date")).alias("year_month"),
        _norm(F.col("region")).alias("r"), _norm(F.col("salesperson")).alias("s"))
    tagged = keyed.join(pairs, ["r", "s"], "left")
    return tagged.groupBy("region", "year_month").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("listed").isNull()).alias("mismatched_lines"))


def catalog_price_outliers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue product and order month: priced lines, and those below or above its range.

    Lines are matched to the catalogue by category and name after trimming
    and ignoring case; lines naming no catalogue product are counted under a
    null product key.
    """
    cat = catalog.select("product_key", _norm(F.col("product_category")).alias("c"),
                         _norm(F.col("product_name")).alias("p"), "price_low", "price_high")
    priced = lines.where(F.col("unit_price").isNotNull() & F.col("date").isNotNull()).select(
        _norm(F.col("product_category")).alias("c"), _norm(F.col("product_name")).alias("p"),
        month_key(F.col("date")).alias("year_month"), "unit_price")
    tagged = priced.join(cat, ["c", "p"], "left")
    return tagged.groupBy("product_key", "year_month").agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.count_if(F.col("unit_price") < F.col("price_low")).alias("below_range"),
        F.count_if(F.col("unit_price") > F.col("price_high")).alias("above_range"))


SELLER_REGION_MISMATCH_SQL = """
SELECT trim(o.region) AS region, strftime(o.date, '%Y-%m') AS year_month,
       count(*) AS total_lines, count(*) FILTER (WHERE s.r IS NULL) AS mismatched_lines
FROM order_lines o
LEFT JOIN (SELECT DISTINCT lower(trim(region)) AS r, lower(trim(salesperson)) AS s
           FROM sales_staff) s
  ON lower(trim(o.region)) = s.r AND lower(trim(o.salesperson)) = s.s
WHERE o.region IS NOT NULL AND o.salesperson IS NOT NULL AND o.date IS NOT NULL
GROUP BY 1, 2
"""

CATALOG_PRICE_OUTLIERS_SQL = """
SELECT c.product_key, strftime(o.date, '%Y-%m') AS year_month, count(*) AS priced_lines,
       count(*) FILTER (WHERE o.unit_price < c.price_low) AS below_range,
       count(*) FILTER (WHERE o.unit_price > c.price_high) AS above_range
FROM order_lines o
LEFT JOIN product_catalog c
  ON lower(trim(o.product_category)) = lower(trim(c.product_category))
 AND lower(trim(o.product_name)) = lower(trim(c.product_name))
WHERE o.unit_price IS NOT NULL AND o.date IS NOT NULL
GROUP BY 1, 2
"""


def duplicate_lines_by_month(lines: DataFrame) -> DataFrame:
    """Per order month: lines, exact copies beyond the first, and line ids loaded more than once.

    Exact copies are rows identical in every column; a reloaded line id is
    one that arrived with more than one load time. Both counts come from
    map-side-combined aggregations, so a row copied across a third of the
    table costs one row per task.
    """
    dated = lines.where(F.col("date").isNotNull()).withColumn(
        "year_month", month_key(F.col("date")))
    copies = dated.groupBy(*lines.columns, "year_month").agg(F.count(F.lit(1)).alias("n"))
    exact = copies.groupBy("year_month").agg(
        F.sum("n").alias("total_lines"), F.sum(F.col("n") - 1).alias("exact_copies"))
    loads = (dated.groupBy("year_month", "line_id")
             .agg(F.countDistinct("ingested_at").alias("loads"))
             .groupBy("year_month").agg(F.count_if(F.col("loads") > 1).alias("reloaded_line_ids")))
    return exact.join(loads, "year_month").select(
        "year_month", F.col("total_lines").cast("long"), F.col("exact_copies").cast("long"),
        F.col("reloaded_line_ids").cast("long"))


DUPLICATE_LINES_BY_MONTH_SQL = """
WITH d AS (SELECT *, strftime(date, '%Y-%m') AS year_month FROM order_lines
           WHERE date IS NOT NULL),
copies AS (
  SELECT year_month, count(*) AS n FROM d
  GROUP BY line_id, order_id, date, customer_id, product_category, product_name, quantity,
           unit_price, revenue, region, salesperson, ingested_at, year_month
),
loads AS (
  SELECT year_month, count(*) FILTER (WHERE loads > 1) AS reloaded_line_ids
  FROM (SELECT year_month, line_id, count(DISTINCT ingested_at) AS loads FROM d
        GROUP BY year_month, line_id) l
  GROUP BY year_month
)
SELECT c.year_month, sum(n)::BIGINT AS total_lines, sum(n - 1)::BIGINT AS exact_copies,
       max(l.reloaded_line_ids)::BIGINT AS reloaded_line_ids
FROM copies c JOIN loads l ON c.year_month = l.year_month
GROUP BY c.year_month
"""


# What each stored report is grouped by, and the column that holds its revenue.
RECONCILED = {
    "df_cohort": ([], "revenue"),
    "clv": (["customer_id"], "customer_lifetime_value"),
    "product_performance": (["product_name", "product_category"], "total_revenue"),
    "category_performance": (["product_category"], "total_revenue"),
    "regional_breakdown": (["region"], "total_revenue"),
    "monthly_revenue": ([], "total_revenue"),
    "salesperson_perf": (["salesperson"], "total_revenue"),
}


def report_reconciliation(read: Callable[[str], DataFrame]) -> DataFrame:
    """Whether each stored report accounts for all cleaned revenue, to the cent.

    ``read`` returns a stored table by name. A report leaves out the lines that
    have no value for a column it groups by; their revenue is shown apart.
    """
    clean, checks = read("orders_clean"), []
    amount = cents(F.col("revenue"))
    missing = {name: reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.lit(False))
               for name, (keys, _) in RECONCILED.items()}
    totals = clean.agg(F.coalesce(F.sum(amount), F.lit(0)).alias("clean"), *[
        F.coalesce(F.sum(F.when(gone, amount)), F.lit(0)).alias(name)
        for name, gone in missing.items()]).select("clean", F.explode(F.create_map(*[
            x for name in missing for x in (F.lit(name), F.col(name))])).alias("table_name", "keyless"))
    for name, (_, column) in RECONCILED.items():
        checks.append(read(name).agg(F.coalesce(F.sum(cents(F.col(column))), F.lit(0)).alias("stored"))
                      .select(F.lit(name).alias("table_name"), "stored"))
    return reduce(DataFrame.unionByName, checks).join(totals, "table_name").select(
        "table_name", (F.col("stored") / 100.0).alias("stored_revenue"),
        (F.col("keyless") / 100.0).alias("keyless_revenue"),
        (F.col("clean") / 100.0).alias("clean_revenue"),
        (F.col("stored") + F.col("keyless") == F.col("clean")).alias("balanced"))

"""Cleaning loaded order lines.

The steps run in a fixed order, because each statistic sees the values the
previous step filled in:

1. a missing ``unit_price`` takes the exact median price of its category;
2. prices still missing take the exact median of the whole column after step 1;
3. a missing ``product_name`` takes its category's most frequent name
   (ties to the smallest name);
4. a missing ``revenue`` becomes quantity times the unrounded price;
5. price and revenue are rounded to cents, half to even on the binary value;
6. ``month`` and ``year_month`` are added as ``yyyy-MM``;
7. rows without ``order_id`` or ``date`` are dropped - after they fed 1 to 3.

Exact medians and modes are computed from a histogram: one aggregation pass
groups the lines by (category, price) and by (category, name) - map-side
combined, so even a category holding most of the rows costs one small row
per distinct value and task. Medians come from ``percentile`` weighted by
those counts. The histogram and the per-category result are stored before
they are joined, so Spark knows their real size and broadcasts them while
they are small; the order lines are then never shuffled for cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordermart.functions.money import round_half_even
from ordermart.functions.months import month_key
from ordermart.operators.medians import narrowed
from ordermart.schema import CLEAN_COLUMNS, ORDER_LINE_COLUMNS
from ordermart.session import staged

CATEGORY = "product_category"


@dataclass
class CleaningStats:
    """Per-category fill values and the global price fallback."""

    by_category: DataFrame  # product_category, category_median, category_mode
    price_fallback: float | None  # median price after the category fill


def value_histograms(lines: DataFrame) -> DataFrame:
    """Row counts per (category, price) and per (category, name), in one pass.

    Columns ``product_category, unit_price, product_name, n, gid``: ``gid`` 1
    rows count prices, ``gid`` 2 rows count names. Histograms of disjoint row
    sets merge by summing ``n`` per key, which is how incremental runs keep
    exact medians and modes without rescanning old rows.
    """
    return lines.groupingSets(
        [[CATEGORY, "unit_price"], [CATEGORY, "product_name"]],
        CATEGORY,
        "unit_price",
        "product_name",
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().cast("int").alias("gid"))


def merge_histograms(*hists: DataFrame) -> DataFrame:
    """One histogram for the union of the row sets the inputs describe."""
    out = hists[0]
    for h in hists[1:]:
        out = out.unionByName(h)
    return out.groupBy(CATEGORY, "unit_price", "product_name", "gid").agg(
        F.sum("n").alias("n")).select(CATEGORY, "unit_price", "product_name", "n", "gid")


def statistics_from_histograms(hist: DataFrame) -> CleaningStats:
    """Exact category medians, category modes and the global price fallback.

    ``hist`` is read more than once, so pass a stored one. Of each category's prices
    only a range around the median is left for ``percentile``, so no task ever holds all
    different prices. One aggregation per category then yields its median (weighted by
    the counts), its mode (the name with the highest count, ties to the smallest)
    and how many of its rows lack a price. The fallback is the weighted median of every
    known price plus, per category, its median counted once for each row it fills.
    """
    is_price = (F.col("gid") == 1) & F.col("unit_price").isNotNull()
    is_name = (F.col("gid") == 2) & F.col("product_name").isNotNull()
    known = hist.where(is_price)
    prices = narrowed(known.select(CATEGORY, F.col("unit_price").alias("value"), "n"), CATEGORY)
    middle = prices.groupBy(CATEGORY).agg(
        F.percentile("value", 0.5, F.col("n")).alias("category_median"))
    by_category = staged(
        hist.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.min_by(F.when(is_name, F.col("product_name")),
                     F.when(is_name, F.struct(-F.col("n"), F.col("product_name"))))
            .alias("category_mode"),
            F.coalesce(F.sum(F.when((F.col("gid") == 1) & F.col("unit_price").isNull(),
                                    F.col("n"))), F.lit(0)).alias("missing_prices"),
        ).join(middle, CATEGORY, "left"), "category-fills")
    filled = by_category.where(F.col("category_median").isNotNull()
                               & (F.col("missing_prices") > 0)).select(
        F.col("category_median").alias("value"), F.col("missing_prices").alias("n"))
    column = (known.select(F.col("unit_price").alias("value"), "n").unionByName(filled)
              .groupBy("value").agg(F.sum("n").alias("n")).select(F.lit(1).alias("column"), "value", "n"))
    fallback = narrowed(column, "column").agg(F.percentile("value", 0.5, F.col("n"))).first()[0]
    return CleaningStats(by_category.select(CATEGORY, "category_median", "category_mode"), fallback)


def cleaning_statistics(lines: DataFrame) -> CleaningStats:
    """Exact category medians, category modes and the global price fallback of ``lines``."""
    return statistics_from_histograms(staged(value_histograms(lines), "value-histograms"))


def _with_stats(lines: DataFrame, stats: CleaningStats) -> DataFrame:
    # An equi-join never matches a null category, so such rows get no group value.
    return lines.join(stats.by_category, CATEGORY, "left")


def _fallback(stats: CleaningStats) -> Column:
    return F.lit(stats.price_fallback).cast("double")


def impute_category_median_price(lines: DataFrame,
                                 stats: CleaningStats | None = None) -> DataFrame:
    """Fill a missing unit price with the exact median price of its category (unrounded)."""
    stats = stats or cleaning_statistics(lines)
    price = F.coalesce("unit_price", "category_median")
    return _with_stats(lines, stats).select(
        *[price.alias(c) if c == "unit_price" else F.col(c) for c in lines.columns]
    )


def impute_global_median_price(lines: DataFrame, stats: CleaningStats | None = None) -> DataFrame:
    """Category fill, then the whole column's median (after that fill) for prices still missing."""
    stats = stats or cleaning_statistics(lines)
    price = F.coalesce("unit_price", "category_median", _fallback(stats))
    return _with_stats(lines, stats).select(
        *[price.alias(c) if c == "unit_price" else F.col(c) for c in lines.columns]
    )


def impute_category_mode_name(lines: DataFrame, stats: CleaningStats | None = None) -> DataFrame:
    """Fill a missing product name with its category's most frequent name."""
    stats = stats or cleaning_statistics(lines)
    name = F.coalesce("product_name", "category_mode")
    return _with_stats(lines, stats).select(
        *[name.alias(c) if c == "product_name" else F.col(c) for c in lines.columns]
    )


def derive_missing_revenue(lines: DataFrame) -> DataFrame:
    """Fill missing revenue with quantity times unit price; stored revenue is never changed."""
    revenue = F.coalesce(F.col("revenue"), F.col("quantity") * F.col("unit_price"))
    return lines.select(*[revenue.alias(c) if c == "revenue" else F.col(c) for c in lines.columns])


def drop_missing_keys(lines: DataFrame) -> DataFrame:
    """Keep the rows that have both an order id and an order date."""
    return lines.where(F.col("order_id").isNotNull() & F.col("date").isNotNull())


def current_order_lines(lines: DataFrame) -> DataFrame:
    """One row per source line: the version loaded last.

    Versions loaded at the same time are compared column by column, and the
    greater one stays (null is least), so the result never depends on row order.
    """
    order = ["ingested_at", *(c for c in ORDER_LINE_COLUMNS if c not in ("line_id", "ingested_at"))]
    latest = lines.groupBy("line_id").agg(F.max(F.struct(*order)).alias("row"))
    return latest.select("line_id", "row.*").select(*ORDER_LINE_COLUMNS)


def dated_lines(lines: DataFrame) -> DataFrame:
    """The lines that cleaning keeps, with ``month`` and ``year_month`` but nothing filled.

    For reports that use no price, revenue or product name: they need no fill
    values, and so no pass over the lines to find them.
    """
    month = month_key(F.col("date"))
    return drop_missing_keys(lines).withColumns({"month": month, "year_month": month})


def apply_cleaning(lines: DataFrame, stats: CleaningStats) -> DataFrame:
    """Apply precomputed fill values to order lines (steps 1-7 of the module doc).

    Streaming and incremental jobs use this with statistics computed over a
    wider set of rows than the ones being cleaned.
    """
    price = F.coalesce("unit_price", "category_median", _fallback(stats))
    name = F.coalesce("product_name", "category_mode")
    revenue = F.coalesce(F.col("revenue"), F.col("quantity") * price)
    extra = [c for c in lines.columns if c not in ORDER_LINE_COLUMNS]
    cleaned = _with_stats(lines, stats).select(
        "line_id",
        "order_id",
        "date",
        "customer_id",
        CATEGORY,
        name.alias("product_name"),
        "quantity",
        round_half_even(price, 2).alias("unit_price"),
        round_half_even(revenue, 2).alias("revenue"),
        "region",
        "salesperson",
        "ingested_at",
        month_key(F.col("date")).alias("month"),
        month_key(F.col("date")).alias("year_month"),
        *extra,
    )
    return drop_missing_keys(cleaned)


def orders_clean(lines: DataFrame) -> DataFrame:
    """Cleaned order lines: every input column plus ``month`` and ``year_month``.

    Repeated rows stay and count in every statistic; nothing is de-duplicated.
    """
    return apply_cleaning(lines, cleaning_statistics(lines)).select(*CLEAN_COLUMNS)


def zero_fill_numeric(df: DataFrame) -> DataFrame:
    """Null becomes 0 in every numeric column; text, dates and timestamps keep nulls."""
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, NumericType) else F.col(f.name) for f in df.schema.fields])


# --- Reference SQL (DuckDB dialect) for the cleaning steps, over a view ``order_lines``. ---

# Exact median per category as the mean of the middle one or two values.
CATEGORY_MEDIAN_SQL = """
SELECT product_category, avg(unit_price) AS category_median
FROM (
  SELECT product_category, unit_price,
         row_number() OVER (PARTITION BY product_category ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY product_category) AS cnt
  FROM order_lines
  WHERE product_category IS NOT NULL AND unit_price IS NOT NULL
) t
WHERE rn IN ((cnt + 1) // 2, (cnt + 2) // 2)
GROUP BY product_category
"""

CATEGORY_MODE_SQL = """
SELECT product_category, product_name AS category_mode
FROM (
  SELECT product_category, product_name,
         row_number() OVER (PARTITION BY product_category
                            ORDER BY count(*) DESC, product_name) AS pos
  FROM order_lines
  WHERE product_category IS NOT NULL AND product_name IS NOT NULL
  GROUP BY product_category, product_name
) t
WHERE pos = 1
"""

IMPUTE_CATEGORY_MEDIAN_PRICE_SQL = f"""
WITH med AS ({CATEGORY_MEDIAN_SQL})
SELECT o.line_id, o.order_id, o.date, o.customer_id, o.product_category, o.product_name,
       o.quantity, coalesce(o.unit_price, med.category_median) AS unit_price, o.revenue,
       o.region, o.salesperson, o.ingested_at
FROM order_lines o LEFT JOIN med ON o.product_category = med.product_category
"""

IMPUTE_GLOBAL_MEDIAN_PRICE_SQL = f"""
WITH step1 AS ({IMPUTE_CATEGORY_MEDIAN_PRICE_SQL}),
ranked AS (
  SELECT unit_price, row_number() OVER (ORDER BY unit_price) AS rn, count(*) OVER () AS cnt
  FROM step1 WHERE unit_price IS NOT NULL
),
fallback AS (SELECT avg(unit_price) AS v FROM ranked WHERE rn IN ((cnt + 1) // 2, (cnt + 2) // 2))
SELECT line_id, order_id, date, customer_id, product_category, product_name, quantity,
       coalesce(unit_price, (SELECT v FROM fallback)) AS unit_price, revenue,
       region, salesperson, ingested_at
FROM step1
"""

IMPUTE_CATEGORY_MODE_NAME_SQL = f"""
WITH mode AS ({CATEGORY_MODE_SQL})
SELECT o.line_id, o.order_id, o.date, o.customer_id, o.product_category,
       coalesce(o.product_name, mode.category_mode) AS product_name,
       o.quantity, o.unit_price, o.revenue, o.region, o.salesperson, o.ingested_at
FROM order_lines o LEFT JOIN mode ON o.product_category = mode.product_category
"""

DERIVE_MISSING_REVENUE_SQL = """
SELECT line_id, order_id, date, customer_id, product_category, product_name, quantity,
       unit_price, coalesce(revenue, quantity * unit_price) AS revenue,
       region, salesperson, ingested_at
FROM order_lines
"""

CURRENT_ORDER_LINES_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (
  PARTITION BY line_id
  ORDER BY ingested_at DESC NULLS LAST, order_id DESC NULLS LAST, date DESC NULLS LAST,
           customer_id DESC NULLS LAST, product_category DESC NULLS LAST,
           product_name DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
           revenue DESC NULLS LAST, region DESC NULLS LAST, salesperson DESC NULLS LAST) = 1
"""

DROP_MISSING_KEYS_SQL = """
SELECT * FROM order_lines WHERE order_id IS NOT NULL AND date IS NOT NULL
"""

ORDERS_CLEAN_SQL = f"""
WITH step2 AS ({IMPUTE_GLOBAL_MEDIAN_PRICE_SQL}),
mode AS ({CATEGORY_MODE_SQL})
SELECT s.line_id, s.order_id, s.date, s.customer_id, s.product_category,
       coalesce(s.product_name, mode.category_mode) AS product_name,
       s.quantity,
       round_even(s.unit_price * 100, 0) / 100 AS unit_price,
       round_even(coalesce(s.revenue, s.quantity * s.unit_price) * 100, 0) / 100 AS revenue,
       s.region, s.salesperson, s.ingested_at,
       strftime(s.date, '%Y-%m') AS month,
       strftime(s.date, '%Y-%m') AS year_month
FROM step2 s LEFT JOIN mode ON s.product_category = mode.product_category
WHERE s.order_id IS NOT NULL AND s.date IS NOT NULL
"""

ZERO_FILL_NUMERIC_SQL = f"""
SELECT coalesce(line_id, 0) AS line_id, order_id, date, customer_id, product_category,
       product_name, coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0) AS unit_price,
       coalesce(revenue, 0) AS revenue, region, salesperson, ingested_at, month, year_month
FROM ({ORDERS_CLEAN_SQL}) c
"""


def with_orders_clean(sql: str) -> str:
    """Prefix a query over ``orders_clean`` with the cleaning SQL as a CTE."""
    return f"WITH orders_clean AS ({ORDERS_CLEAN_SQL})\n{sql}"

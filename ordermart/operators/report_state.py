"""Keyed reports as sums that merge.

A row of a keyed report follows from a few sums over the lines of its key and from
how many different orders, customers and products these lines name. Sums of two sets of
lines add up, and a line can be taken back with a negative sign. Different ids don't
add up, so the lines of each id are counted with their keys as well: an id is new to a key
when it had no lines there before. Together these let a report follow new lines without
reading earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import cents
from ordermart.session import staged

#: Keys of each report, and the ids that it counts.
REPORTS = {
    "clv": (["customer_id"], ["order_id"]),
    "product_performance": (["product_name", "product_category"], ["order_id"]),
    "category_performance": (["product_category"], ["order_id", "product_name"]),
    "regional_breakdown": (["region"], ["order_id", "customer_id"]),
    "monthly_revenue": (["year_month"], ["order_id", "customer_id"]),
    "salesperson_perf": (["salesperson"], ["order_id", "customer_id"]),
}
KEY = ["report", "key", "second_key"]
IDS = ["order_id", "customer_id", "product_name"]
SUMS = ["lines", "quantity", "revenue_cents", "revenue_lines", "price_cents", "price_lines"]
#: What a signed line adds to.
LINE_COLUMNS = ["order_id", "date", "customer_id", "product_category", "product_name", "quantity",
                "unit_price", "revenue", "region", "salesperson", "year_month"]


def _known(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _key_columns(report: str) -> list[Column]:
    keys, _ = REPORTS[report]
    return [F.lit(report).alias("report"), F.col(keys[0]).alias("key"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit("")).alias("second_key")]


def line_sums(changes: DataFrame, reports: list[str]) -> DataFrame:
    """Sums per report and key over lines with a ``sign``: 1 for added, -1 for removed ones.

    ``changes`` are read once for each report, so pass stored ones.
    """

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value * F.col("sign")), F.lit(0)).cast("long")

    def lines_with(column: str) -> Column:
        return total(F.when(F.col(column).isNotNull(), 1))

    sums = [total(F.lit(1)).alias("lines"), total(F.col("quantity")).alias("quantity"),
            total(cents(F.col("revenue"))).alias("revenue_cents"),
            lines_with("revenue").alias("revenue_lines"),
            total(cents(F.col("unit_price"))).alias("price_cents"),
            lines_with("unit_price").alias("price_lines"),
            F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    return reduce(DataFrame.unionByName, [
        changes.where(_known(REPORTS[name][0])).groupBy(*REPORTS[name][0]).agg(*sums)
        .select(*_key_columns(name), *SUMS, "first_date", "last_date") for name in reports])


def id_lines(changes: DataFrame, reports: list[str], kinds: list[str] = IDS) -> DataFrame:
    """How many lines each id gained or lost, by all keys of the reports that count it.

    A row serves every report, so a line adds one row for its order, however many reports
    count orders.
    """
    parts = []
    for kind in kinds:
        keys = sorted({k for name in reports if kind in REPORTS[name][1] for k in REPORTS[name][0]})
        if keys:
            parts.append(changes.where(F.col(kind).isNotNull())
                         .groupBy(F.col(kind).alias("id"), *keys)
                         .agg(F.sum("sign").cast("long").alias("lines")).where("lines != 0")
                         .withColumn("kind", F.lit(kind)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def new_ids(change: DataFrame, earlier: DataFrame | None,
            reports: list[str] = tuple(REPORTS), tasks: int | None = None) -> DataFrame:
    """By how much the number of different ids of each key changes.

    ``change`` and ``earlier`` come from ``id_lines``; of the earlier ones only the ids that
    ``change`` names are added up. The ids are dealt to ``tasks`` tasks, by default as many as
    Spark gives a shuffle.
    """
    rows = change.withColumn("had", F.lit(0).cast("long"))
    if earlier is not None:
        # Joined by a number, which is quick to sort. Another id with the same one has no new lines.
        number = F.xxhash64("kind", "id").alias("number")
        had = (earlier.select("*", number).join(change.select(number), "number", "left_semi")
               .drop("number").withColumnsRenamed({"lines": "had"})
               .withColumn("lines", F.lit(0).cast("long")))
        rows = rows.unionByName(had)
    # Each report and kind of id it counts has a number, which is shorter to group by than names.
    counted = [(name, kind) for name in reports for kind in REPORTS[name][1]]
    places = {kind: F.array(*(
        F.when(_known(REPORTS[name][0]), F.struct(F.lit(number).alias("number"), *_key_columns(name)[1:]))
        for number, (name, of) in enumerate(counted) if of == kind)) for _, kind in counted}
    place = F.coalesce(*(F.when(F.col("kind") == kind, found) for kind, found in places.items()))
    # All rows of an id meet in one task, which counts them for every report.
    dealt = rows.repartition(tasks, "kind", "id") if tasks else rows.repartition("kind", "id")
    per_id = (dealt
              .select("kind", "id", "had", "lines", F.explode(place).alias("place"))
              .where(F.col("place").isNotNull())
              .select("place.*", "kind", "id", "had", "lines")
              .groupBy("number", *KEY[1:], "kind", "id")
              .agg(F.sum("had").alias("had"), F.sum("lines").alias("lines")))
    gain = (F.col("had") + F.col("lines") > 0).cast("long") - (F.col("had") > 0).cast("long")
    gains = per_id.groupBy("number", *KEY[1:]).agg(F.sum(gain).alias("gain"))
    report, kind = (F.get(F.array(*(F.lit(pair[i]) for pair in counted)), F.col("number")) for i in (0, 1))
    return gains.groupBy(report.alias("report"), *KEY[1:]).agg(*(
        F.coalesce(F.sum(F.when(kind == k, F.col("gain"))), F.lit(0)).alias(f"{k}s") for k in IDS))


#: Lines whose orders one task tells apart; each line gives a row per report.
LINES_PER_TASK = 200_000


def full_state(lines: DataFrame) -> DataFrame:
    """The state of all reports over cleaned lines that are complete, so none is added later.

    An order's lines are brought together once, for all reports that count orders. ``lines``
    are read more than once, so pass stored ones.
    """
    changes, names = lines.withColumn("sign", F.lit(1)), list(REPORTS)
    keys = sorted({k for name in names for k in REPORTS[name][0]})
    orders = lines.where(F.col("order_id").isNotNull()).select(
        F.lit("order_id").alias("kind"), F.col("order_id").alias("id"), *keys,
        F.lit(1).cast("long").alias("lines"))
    # An account or a product can have very many lines, so these are counted before they meet.
    others = id_lines(changes, names, ["customer_id", "product_name"])
    ids = orders.unionByName(others, allowMissingColumns=True)
    gains = new_ids(ids, None, names, lines.count() // LINES_PER_TASK + 1)
    return merged_state(line_sums(changes, names), gains, None)


def merged_state(sums: DataFrame, gains: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The state after a change: one row per report and key that still has lines."""
    counts = [f"{kind}s" for kind in IDS]
    state = sums.join(gains, KEY, "left").fillna(0, counts)
    if earlier is not None:
        state = state.unionByName(earlier)
    return state.groupBy(*KEY).agg(
        *(F.sum(c).alias(c) for c in [*SUMS, *counts]),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    ).where("lines > 0")


def stored_state(root: str, reports: list[str], changes: DataFrame, run: int) -> DataFrame:
    """Add run number ``run`` (from 1) to the sums kept under ``root``; return the new ones.

    ``ids/run=N`` has the lines that run N added or took back by id, ``sums/run=N`` the state after
    it. A run replaces only its own folders and reads only those of earlier runs, so
    one that stopped is simply repeated.

    One report reads ``changes`` a few times, which costs less than storing them; for several
    reports they are stored first.
    """
    spark = changes.sparkSession
    changes = changes.select(*LINE_COLUMNS, "sign")
    if len(reports) > 1:
        changes = staged(changes, "report-changes")
    ids, sums = f"{root}/ids/run=", f"{root}/sums/run="
    id_lines(changes, reports).write.mode("overwrite").parquet(f"{ids}{run}")
    earlier_ids = earlier = None
    if run > 1:
        earlier_ids = spark.read.parquet(*[f"{ids}{r}" for r in range(1, run)])
        earlier = spark.read.parquet(f"{sums}{run - 1}")
    gains = new_ids(spark.read.parquet(f"{ids}{run}"), earlier_ids, reports)
    merged_state(line_sums(changes, reports), gains, earlier).write.mode("overwrite").parquet(
        f"{sums}{run}")
    return spark.read.parquet(f"{sums}{run}")


def report_rows(state: DataFrame, report: str) -> DataFrame:
    """One report's rows, with the columns that the full build gives them before ranks and growth."""
    keys, _ = REPORTS[report]
    revenue = F.col("revenue_cents") / F.lit(100.0)
    mean = F.try_divide(F.col("revenue_cents"), F.col("revenue_lines") * F.lit(100.0))
    total = revenue.alias("total_revenue")
    orders, customers = F.col("order_ids").alias("order_count"), F.col("customer_ids").alias("unique_customers")
    columns = {
        "clv": [revenue.alias("customer_lifetime_value"), orders,
                F.col("first_date").alias("first_purchase"), F.col("last_date").alias("last_purchase"),
                mean.alias("avg_order_value"),
                F.datediff("last_date", "first_date").cast("long").alias("customer_tenure_days")],
        "product_performance": [
            F.col("quantity").alias("total_quantity"), total, orders,
            F.try_divide(F.col("price_cents"), F.col("price_lines") * F.lit(100.0)).alias("avg_unit_price")],
        "category_performance": [F.col("quantity").alias("total_quantity"), total, orders,
                                 F.col("product_names").alias("unique_products")],
        "regional_breakdown": [total, orders, mean.alias("avg_order_value"), customers,
                               F.col("quantity").alias("total_units")],
        "monthly_revenue": [total, orders, customers],
        "salesperson_perf": [total, orders, mean.alias("avg_order_value"), customers],
    }[report]
    names = [F.col(place).alias(key) for place, key in zip(KEY[1:], keys)]
    return state.where(F.col("report") == report).select(*names, *columns)

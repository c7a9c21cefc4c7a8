"""Seeded synthetic sales rows, and damaged copies of real ones for cleaning tests.

Every random draw is a uniform in [0, 1) derived from a 64-bit hash of the
seed, a per-column tag and a row identity, so the same seed yields the same
rows however Spark partitions the work: there is no shared random stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.money import round_half_even

# Units per line, 1 to 15, with these relative weights (normalised before use).
QUANTITY_WEIGHTS = [0.35, 0.25, 0.15, 0.10, 0.05, 0.03, 0.02, 0.015, 0.01, 0.008, 0.005, 0.004,
                    0.002, 0.0005, 0.0005]

# Chances of blanking a value when damaging rows for cleaning tests.
NULL_RATES = {"revenue": 0.008, "unit_price": 0.006, "product_name": 0.004}

START_DATE = "2023-01-01"
SPAN_DAYS = 1095

_TWO_POW_53 = float(2**53)


def uniform(seed: int, tag: str, *identity: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed, the tag and the row identity."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *identity)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def _pick_weighted(u: Column, values: list, weights: list[float]) -> Column:
    """The value whose cumulative-weight interval holds ``u`` (weights normalised)."""
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    idx = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= u)) if edges \
        else F.lit(0)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def generate_sales(spark: SparkSession, n: int, seed: int, catalog: DataFrame,
                   staff: DataFrame, regions: DataFrame, customers: int = 800,
                   partitions: int | None = None) -> DataFrame:
    """``n`` seeded sales rows drawn from the catalogue, staff and region lookups.

    Region and category are drawn by weight from one plan literal per region
    and category. Product and seller are then drawn by their number within
    them and joined from the lookups, which may have any size.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if customers < 1:
        raise ValueError("customers must be at least 1")
    weighted = {
        key: table.groupBy(key).agg(F.min(weight)).orderBy(key).collect()
        for table, key, weight in ((catalog, "product_category", "category_weight"),
                                   (regions, "region", "sales_weight"))}

    def numbered(table: DataFrame, key: str, order: str) -> DataFrame:
        """The table's rows numbered from 0 within ``key``, with their count there."""
        own = Window.partitionBy(key)
        return table.withColumns({"place": F.row_number().over(own.orderBy(order)) - 1,
                                  "places": F.count("*").over(own)})

    products = numbered(catalog, "product_category", "product_key")
    sellers = numbered(staff, "region", "staff_key")

    rid = F.col("id")
    u = {tag: uniform(seed, tag, rid) for tag in
         ["date", "customer", "region", "category", "product", "price", "quantity", "seller",
          "null_revenue", "null_price", "null_name"]}

    region, category = (
        _pick_weighted(u[tag], [r[0] for r in weighted[key]], [r[1] for r in weighted[key]])
        for tag, key in (("region", "region"), ("category", "product_category")))

    def drawn_from(rows: DataFrame, table: DataFrame, key: str, draw: Column,
                   columns: list[str]) -> DataFrame:
        """``rows`` with ``columns`` of the row drawn among the table's rows of the same ``key``."""
        sizes = table.select(key, "places").distinct()
        return (rows.join(sizes, key, "left")
                .withColumn("place", F.floor(draw * F.col("places")).cast("int")).drop("places")
                .join(table.select(key, "place", *columns), [key, "place"], "left").drop("place"))

    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    drawn = base.select(
        rid,
        F.date_add(F.lit(START_DATE).cast("date"),
                   F.floor(u["date"] * SPAN_DAYS).cast("int")).alias("date"),
        F.format_string("C-%05d", (F.floor(u["customer"] * customers) + 1).cast("long"))
        .alias("customer_id"),
        region.alias("region"),
        category.alias("product_category"),
    )
    drawn = drawn_from(drawn, products, "product_category", u["product"],
                       ["product_name", "price_low", "price_high"])
    drawn = drawn_from(drawn, sellers, "region", u["seller"], ["salesperson"])
    quantity = _pick_weighted(u["quantity"], list(range(1, 16)), QUANTITY_WEIGHTS).cast("long")
    price = round_half_even(F.col("price_low") + u["price"] * (F.col("price_high")
                                                               - F.col("price_low")), 2)
    rows = drawn.select(
        rid, "date", "customer_id", "region", "product_category",
        "product_name", price.alias("unit_price"), quantity.alias("quantity"), "salesperson")
    revenue = round_half_even(F.col("quantity") * F.col("unit_price"), 2)
    return rows.select(
        F.format_string("ORD-%06d", rid + 1).alias("order_id"),
        "date",
        "customer_id",
        "product_category",
        F.when(u["null_name"] >= NULL_RATES["product_name"], F.col("product_name"))
        .alias("product_name"),
        "quantity",
        F.when(u["null_price"] >= NULL_RATES["unit_price"], F.col("unit_price"))
        .alias("unit_price"),
        F.when(u["null_revenue"] >= NULL_RATES["revenue"], revenue).alias("revenue"),
        "region",
        "salesperson",
    )


# Copies of one row are regenerated in chunks of at most this many rows per task.
COPY_CHUNK = 10_000


def inject_nulls(lines: DataFrame, seed: int, rates: dict[str, float] | None = None) -> DataFrame:
    """A copy of ``lines`` with values blanked independently at the given rates.

    Exact copies of a row cannot be told apart, so each row's draws are
    keyed by its values and its occurrence number among its copies: copies
    are first counted (combined map-side, so even a row repeated across a
    third of the table costs one row per task), then regenerated. Only rows
    with more than ``COPY_CHUNK`` copies are shuffled again, to spread their
    chunks over the cluster. Every row gets its own draws and the result is
    the same for any partitioning.
    """
    rates = rates or NULL_RATES
    cols = lines.columns
    counted = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies, chunk = F.col("_copies"), F.lit(COPY_CHUNK).cast("long")
    few = counted.where(copies <= chunk).select(
        *cols, F.lit(0).cast("long").alias("_from"), copies.alias("_to"))
    # A stated number of partitions is kept, however small the rows are before they multiply.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = (
        counted.where(copies > chunk)
        .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, chunk)))
        .select(*cols, "_from", F.least(F.col("_from") + chunk, copies).alias("_to"))
        .repartition(tasks, *cols, "_from"))
    copies = few.unionByName(many).select(
        *cols, F.explode(F.sequence(F.col("_from"), F.col("_to") - 1)).alias("_copy"))
    identity = [F.col(c) for c in cols] + [F.col("_copy")]
    keep = {name: uniform(seed, f"blank_{name}", *identity) >= F.lit(float(rate))
            for name, rate in rates.items()}
    return copies.select(*[F.when(keep[c], F.col(c)).alias(c) if c in keep else F.col(c)
                           for c in cols])

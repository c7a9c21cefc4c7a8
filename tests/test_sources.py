from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.operators import distributions, labels, quality
from ordermart.sources import generator
from ordermart.sources.csv_files import csv_export
from ordermart.sources.tables import read_order_lines, read_source
from tests.conftest import data_dir
from tests.fixtures import nine_rows


def test_generator_is_partition_independent(spark):
    root = data_dir("sf0.001")
    look = [read_source(spark, root, t) for t in ("product_catalog", "sales_staff",
                                                  "sales_regions")]
    a = generator.generate_sales(spark, 5000, 7, *look, partitions=1).collect()
    b = generator.generate_sales(spark, 5000, 7, *look, partitions=8).collect()
    assert sorted(a) == sorted(b)
    assert a[0]["order_id"] == "ORD-000001"
    c = generator.generate_sales(spark, 5000, 8, *look, partitions=8).collect()
    assert sorted(a) != sorted(c)


def test_generator_rates_and_domains(spark):
    root = data_dir("sf0.001")
    look = [read_source(spark, root, t) for t in ("product_catalog", "sales_staff",
                                                  "sales_regions")]
    n = 200_000
    df = generator.generate_sales(spark, n, 42, *look)
    stats = df.agg(
        F.count_if(F.col("revenue").isNull()), F.count_if(F.col("unit_price").isNull()),
        F.count_if(F.col("product_name").isNull()), F.min("date"), F.max("date"),
        F.min("quantity"), F.max("quantity"), F.count_if(F.col("quantity") == 1)).first()
    for got, p in zip(stats[:3], (0.008, 0.006, 0.004)):
        assert abs(got / n - p) <= 4 * (p * (1 - p) / n) ** 0.5
    assert str(stats[3]) == "2023-01-01" and str(stats[4]) <= "2025-12-30"
    assert (stats[5], stats[6]) == (1, 15)
    p1 = 0.35 / 0.995
    assert abs(stats[7] / n - p1) <= 4 * (p1 * (1 - p1) / n) ** 0.5
    staff = {(r.region, r.salesperson) for r in look[1].collect()}
    pairs = {(r.region, r.salesperson) for r in df.select("region", "salesperson").distinct()
             .collect()}
    assert pairs <= staff


def test_inject_nulls(spark):
    lines = read_order_lines(spark, data_dir("sf0.01"))
    a = generator.inject_nulls(lines, 3)
    again = generator.inject_nulls(lines.repartition(7), 3)
    assert Counter(a.collect()) == Counter(again.collect())
    before = lines.agg(*[F.count(c) for c in ("revenue", "unit_price", "product_name")]).first()
    after = a.agg(*[F.count(c) for c in ("revenue", "unit_price", "product_name")]).first()
    for b, x, p in zip(before, after, (0.008, 0.006, 0.004)):
        assert abs((b - x) / b - p) <= 4 * (p * (1 - p) / b) ** 0.5


def test_csv_round_trip(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("odd"))
    odd = spark.createDataFrame(
        # Made-up text with the characters CSV must protect.
        [(1, "", None, "C-1", 'say "hi", ok', "line\nbreak", 1, 0.1 + 0.2, -3.5, " East ",
          "Zoë", None)], lines.schema)
    df = lines.unionByName(odd)
    back = csv_export(spark, df, f"{scratch_dir}/csv")
    assert back.schema == df.schema
    assert Counter(back.collect()) == Counter(df.collect())


def test_csv_files_stay_small(spark, scratch_dir):
    """A file is read by one task, so a task with many rows writes several files."""
    back = csv_export(spark, spark.range(0, 450_000, numPartitions=1), f"{scratch_dir}/csv")
    assert len(back.inputFiles()) == 3 and back.distinct().count() == 450_000


def test_null_profile_and_row_counts(spark):
    prof = {r.column_name: r.null_count for r in quality.null_profile(nine_rows(spark)).collect()}
    assert prof["order_id"] == 1 and prof["unit_price"] == 4 and prof["line_id"] == 0
    assert len(prof) == 12
    counts = quality.table_row_counts({"a": nine_rows(spark), "b": nine_rows(spark).limit(2)})
    assert {r.table_name: r.row_count for r in counts.collect()} == {"a": 9, "b": 2}


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 10, 10]],
                               "customer_lifetime_value double")
    got = [(r.bin, r.customers) for r in distributions.clv_histogram(df, 5).collect()]
    assert got == [(0, 2), (1, 1), (4, 2)]
    same = spark.createDataFrame([(3.0,), (3.0,)], "customer_lifetime_value double")
    assert [(r.bin, r.customers) for r in distributions.clv_histogram(same).collect()] == [(0, 2)]


def test_labels(spark):
    k = spark.createDataFrame([(2.5, 1234567, 1500, 2.675)],
                              "total_revenue double, total_orders long, total_customers long, "
                              "avg_order_value double")
    r = labels.kpi_labels(k).first()
    assert tuple(r) == ("$2", "1,234,567", "1,500", "$2.67")
    m = spark.createDataFrame([("a", 1.0, 0.25), ("b", 1.0, -12.34), ("c", 1.0, None),
                               ("d", 1.0, -0.01)],
                              "year_month string, total_revenue double, mom_growth_pct double")
    assert [x.mom_growth_pct_label for x in labels.growth_labels(m).collect()] == [
        "+0.2%", "-12.3%", "N/A", "-0.0%"]
    neg = spark.createDataFrame([(-1234.5,)], "total_revenue double")
    assert neg.select(labels.dollars_label(F.col("total_revenue"))).first()[0] == "$-1,234"


@pytest.mark.parametrize("scale", ["odd"])
def test_late_arrivals(spark, scale):
    lines = read_order_lines(spark, data_dir(scale))
    out = quality.late_arrivals_by_month(lines).collect()
    assert sum(r.total_lines for r in out) == lines.where(F.col("date").isNotNull()).count()
    assert all(0 <= r.late_lines <= r.total_lines for r in out)


def test_seller_region_and_price_checks(spark):
    staff = spark.createDataFrame([(1, "Ann Lee", "East", None), (2, "Bo Ray", "West", None)],
                                  "staff_key long, salesperson string, region string, "
                                  "hired_on date")
    catalog = spark.createDataFrame(
        [(10, "Toys", "Kite", 5.0, 9.0, 0.5, None)],
        "product_key long, product_category string, product_name string, price_low double, "
        "price_high double, category_weight double, listed_on date")
    lines = nine_rows(spark).select(
        "date", F.lit(" east ").alias("region"),
        F.when(F.col("line_id") <= 2, F.lit("ann lee ")).otherwise(F.lit("Bo Ray"))
        .alias("salesperson"),
        F.lit("toys").alias("product_category"),
        F.when(F.col("line_id") == 3, F.lit("Ball")).otherwise(F.lit("KITE"))
        .alias("product_name"),
        F.when(F.col("line_id") == 1, F.lit(4.0)).when(F.col("line_id") == 2, F.lit(12.0))
        .otherwise(F.lit(6.0)).alias("unit_price"))
    seller = quality.seller_region_mismatch(lines, staff).collect()
    assert {r.region for r in seller} == {"east"}
    assert sum(r.total_lines for r in seller) == 8  # one line has no date
    assert sum(r.mismatched_lines for r in seller) == 6  # Bo Ray works in West
    price = quality.catalog_price_outliers(lines, catalog).collect()
    matched = [r for r in price if r.product_key == 10]
    assert sum(r.below_range for r in matched) == 1 and sum(r.above_range for r in matched) == 1
    assert sum(r.priced_lines for r in price if r.product_key is None) == 1


def test_inject_nulls_draws_each_copy(spark):
    # One made-up row repeated 30,000 times: copies must be blanked independently.
    row = nine_rows(spark).where(F.col("line_id") == 1)
    copies = row.select("*", F.explode(F.sequence(F.lit(1), F.lit(30_000))).alias("k")).drop("k")
    out = generator.inject_nulls(copies, 11)
    assert out.count() == 30_000
    n = 30_000
    for col, p in (("revenue", 0.008), ("unit_price", 0.006), ("product_name", 0.004)):
        blanked = out.where(F.col(col).isNull()).count()
        assert abs(blanked / n - p) <= 4 * (p * (1 - p) / n) ** 0.5, col


def test_duplicate_lines_by_month(spark):
    lines = nine_rows(spark)
    first = lines.where(F.col("line_id") == 1)
    reloaded = first.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))
    df = lines.unionByName(first).unionByName(first).unionByName(reloaded)
    got = {r.year_month: r for r in quality.duplicate_lines_by_month(df).collect()}
    nov = got["2023-11"]
    assert (nov.total_lines, nov.exact_copies, nov.reloaded_line_ids) == (6, 2, 1)
    assert got["2023-12"].exact_copies == 0 and got["2023-12"].reloaded_line_ids == 0

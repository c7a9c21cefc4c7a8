import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ordermart.operators.quality import report_reconciliation
from ordermart.plans import dashboard, pipeline
from ordermart.schema import ORDER_LINE_SCHEMA, REPORT_TABLES, SALES_COLUMNS
from ordermart.session import staged
from ordermart.sources.store import MissingTableError, TableStore
from ordermart.sources.tables import read_order_lines, read_source
from tests.conftest import data_dir


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_build_twice_replaces_tables(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("sf0.001"))
    store = TableStore(spark, f"{scratch_dir}/reports")
    first = counts(pipeline.build_report_tables(spark, lines, store))
    second = counts(pipeline.build_report_tables(spark, lines, store))
    assert set(first) == set(REPORT_TABLES)
    assert first == second
    assert first["orders_clean"] == lines.where(
        F.col("order_id").isNotNull() & F.col("date").isNotNull()).count()
    stored = store.read("orders_clean")
    assert stored.where(F.col("revenue").isNull() | F.col("quantity").isNull()).count() == 0
    monthly = store.read("monthly_revenue").orderBy("year_month").first()
    assert monthly["mom_growth_pct"] == 0.0


def test_missing_table_fails_clearly(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/empty")
    with pytest.raises(MissingTableError, match="orders_clean"):
        dashboard.dashboard_datasets(store)


def test_dashboard_from_stored_tables(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("sf0.001"))
    reports_store = TableStore(spark, f"{scratch_dir}/reports")
    pipeline.build_report_tables(spark, lines, reports_store)
    out = counts(dashboard.write_dashboard_datasets(reports_store,
                                                    TableStore(spark, f"{scratch_dir}/dash")))
    assert set(out) == set(dashboard.DASHBOARD_TABLES)
    assert out["kpi_summary"] == 1 and out["top_products"] == 15
    heat = TableStore(spark, f"{scratch_dir}/dash").read("retention_heatmap")
    assert heat.where(F.col("cohort_age") == 0).agg(F.min("retention_rate")).first()[0] == 1.0


def test_etl_refuses_output_inside_input(spark):
    root = data_dir("sf0.001")
    lines = read_source(spark, root, "feed_lines")
    source = os.path.join(root, "feed_lines.parquet")
    store = TableStore(spark, os.path.join(source, "out"))
    with pytest.raises(ValueError, match="overlaps"):
        pipeline.run_etl(spark, lines, store, input_paths=[source])


def test_consolidated_sales_ignore_repeated_loads(spark, scratch_dir):
    # Lines made up for the test: one reloaded with a correction, one file sent again.
    order = ("O1", date(2024, 1, 1), "C1", "Toys", "Ball", 1, 1.0, 1.0, "North", "Ann")
    at = [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (2, 3)]
    lines = spark.createDataFrame(
        [(1, *order, at[0]), (1, *order, at[0]), (1, "O9", *order[1:], at[1]), (2, *order, at[0])],
        ORDER_LINE_SCHEMA)
    header = ",".join(SALES_COLUMNS)
    good = "F1,2024-01-01,C1,Toys,Ball,1,1.0,1.0,North,Ann"
    feed = [(10, "b.csv", 1, header), (11, "b.csv", 2, good), (12, "b.csv", 3, good),
            (20, "a_resend.csv", 1, header), (21, "a_resend.csv", 2, good), (22, "a_resend.csv", 3, good),
            (30, "c.csv", 1, header), (31, "c.csv", 2, "short")]
    feed_lines = spark.createDataFrame(
        feed, "feed_line_id long, file_name string, line_no long, line string")
    got = pipeline.consolidated_sales(lines, feed_lines, TableStore(spark, f"{scratch_dir}/all"))
    assert sorted((r.source, r.source_id, r.order_id) for r in got.collect()) == [
        ("feed", 11, "F1"), ("feed", 12, "F1"), ("orders", 1, "O9"), ("orders", 2, "O1")]


def test_reports_account_for_all_revenue(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/checked")
    pipeline.build_report_tables(spark, read_order_lines(spark, data_dir("odd")), store)
    rows = report_reconciliation(store.read).collect()
    assert len(rows) == 7 and all(r.balanced for r in rows)
    short = TableStore(spark, f"{scratch_dir}/short")
    short.write("clv", store.read("clv").limit(1))
    read = lambda name: (short if name == "clv" else store).read(name)
    assert [r.table_name for r in report_reconciliation(read).where("not balanced").collect()] == ["clv"]


def test_stored_tables_are_small(spark, scratch_dir):
    """Stored tables and stages use the codec that writes fewer bytes."""
    store = TableStore(spark, f"{scratch_dir}/small")
    store.write("numbers", spark.range(3))
    for df in (store.read("numbers"), staged(spark.range(3), "numbers")):
        assert df.count() == 3 and all(".zstd." in file for file in df.inputFiles())

"""Plan checks: no Python in the hot path, pushed filters, pruned scans, checked broadcasts."""

import pytest

from ordermart.operators import cleaning, cohorts, reports
from ordermart.plans import jobs
from ordermart.sources.tables import read_order_lines
from tests.conftest import data_dir

REPORTS = ["orders_clean", "clv", "monthly_revenue", "product_performance", "df_cohort",
           "retention_rates_long", "new_vs_returning_revenue", "csv_extract", "feed_quarantine",
           "forecast_smoothed_by_region", "top_customers", "late_arrivals_by_month"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text


def test_scan_is_pruned_and_filtered(spark):
    text = plan_text(jobs.monthly_revenue(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(date)]" in text
    read = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "salesperson" not in read and "ingested_at" not in read


@pytest.mark.parametrize("name", ["df_cohort", "new_vs_returning_revenue"])
def test_busiest_customer_is_split(spark, name):
    # A reseller holds a tenth of all lines; without broadcasts its partition must be divided.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "1k",
                "spark.sql.shuffle.partitions": "16"}
    lines = read_order_lines(spark, data_dir("sf0.01")).repartition(12)
    clean = cleaning.orders_clean(lines)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = getattr(cohorts, name)(clean)
        df.collect()
        assert "skew=true" in plan_text(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name,scans", [("first_purchase_month", 1), ("month_index", 1),
                                        ("retention_unpivot", 0), ("clv", 1), ("clv_histogram", 0)])
def test_scans_left_in_the_final_plan(spark, name, scans):
    # What a report reads more than once is stored first; the lines are scanned once more at most.
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert text.count("order_lines.parquet") == scans


def test_windows_run_after_aggregation(spark):
    # The growth window is fed by the monthly aggregate, never by raw lines.
    text = plan_text(reports.monthly_revenue(jobs.orders_clean(spark, data_dir("sf0.001"))))
    window_at = text.index("Window")
    assert "HashAggregate" in text[window_at:]

"""Invariants that hold on any input: totals reconcile, ranks are dense, partitions don't matter."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.operators import cleaning, cohorts, reports
from ordermart.sources.tables import read_order_lines
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.orders_clean(read_order_lines(spark, data_dir("odd"))).cache()


def cents(x):
    return round(x * 100)


def test_report_totals_reconcile_with_kpi(clean):
    kpi = reports.kpi_summary(cleaning.zero_fill_numeric(clean)).first()
    monthly = reports.monthly_revenue(clean).collect()
    assert sum(cents(r.total_revenue) for r in monthly) == cents(kpi.total_revenue)
    keyed = clean.where(F.col("region").isNotNull())
    regional = reports.regional_breakdown(clean).collect()
    expected = keyed.agg(F.sum(F.rint(F.col("revenue") * 100))).first()[0] or 0
    assert sum(cents(r.total_revenue) for r in regional) == expected


def test_cohort_sizes_sum_to_customers(clean):
    first = cohorts.first_purchase_month(clean)
    sizes = cohorts.cohort_sizes(first).collect()
    customers = clean.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert sum(r.cohort_size for r in sizes) == customers.count()


def test_retention_starts_at_one_and_stays_in_range(clean):
    first = cohorts.first_purchase_month(clean)
    rates = cohorts.retention_rates_long(
        cohorts.cohort_activity(cohorts.customer_months(clean)),
        cohorts.cohort_sizes(first)).collect()
    assert all(0 < r.retention_rate <= 1 for r in rates)
    assert all(r.retention_rate == 1.0 for r in rates if r.cohort_month == r.activity_month)


def test_ranks_are_one_to_n(clean):
    ranks = sorted(r["rank"] for r in reports.salesperson_perf(clean).collect())
    assert ranks == list(range(1, len(ranks) + 1))
    by_region = reports.salesperson_rank_by_region(clean).collect()
    per = Counter(r.region for r in by_region)
    for region, n in per.items():
        got = sorted(r.region_rank for r in by_region if r.region == region)
        assert got == list(range(1, n + 1))


@pytest.mark.parametrize("report", [reports.clv, reports.product_performance,
                                    reports.monthly_revenue, reports.salesperson_perf])
def test_results_do_not_depend_on_partitioning(spark, report):
    lines = read_order_lines(spark, data_dir("odd"))
    one = Counter(report(cleaning.orders_clean(lines.coalesce(1))).collect())
    many = Counter(report(cleaning.orders_clean(lines.repartition(13))).collect())
    assert one == many


def test_cleaning_keeps_stored_values(spark):
    lines = read_order_lines(spark, data_dir("odd"))
    clean = cleaning.orders_clean(lines)
    kept = lines.where(F.col("order_id").isNotNull() & F.col("date").isNotNull())
    assert clean.count() == kept.count()
    for col in ("revenue", "unit_price"):
        stored = kept.where(F.col(col).isNotNull()).select(
            "line_id", "ingested_at", F.rint(F.col(col) * 100).alias("c"))
        out = clean.select("line_id", "ingested_at", F.rint(F.col(col) * 100).alias("c"))
        # Every stored value comes through, to the cent, as many times as it was loaded.
        missing = Counter(stored.collect()) - Counter(out.collect())
        assert not missing, (col, list(missing)[:3])

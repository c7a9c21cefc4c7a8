"""Datasets behind the reporting dashboard, computed from the stored tables.

Each dataset reads the stored (zero-filled) tables by name and is written
as its own table, so the dashboard only reads small, final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.months import months_between_keys
from ordermart.operators import distributions, forecast, labels, reports, topn
from ordermart.plans.pipeline import stored_row_counts
from ordermart.sources.store import TableStore

DASHBOARD_TABLES = [
    "kpi_summary", "kpi_labels", "top_categories", "region_revenue_share", "growth_labels",
    "history_with_forecast", "top_products", "category_performance", "regional_breakdown",
    "regional_monthly_revenue", "retention_heatmap", "clv_histogram", "top_customers",
    "clv_tenure_grid", "leaderboard_labels",
]


def heatmap_from_wide(rates_wide: DataFrame) -> DataFrame:
    """Retention heatmap cells from the stored wide rate matrix: ages 0 and up."""
    months = [c for c in rates_wide.columns if c != "cohort_month"]
    if not months:
        return rates_wide.select("cohort_month", F.lit(None).cast("long").alias("cohort_age"),
                                 F.lit(None).cast("double").alias("retention_rate")).limit(0)
    long = rates_wide.unpivot(["cohort_month"], months, "activity_month", "retention_rate")
    aged = long.select(
        "cohort_month",
        months_between_keys(F.col("cohort_month"), F.col("activity_month")).alias("cohort_age"),
        F.col("retention_rate").cast("double").alias("retention_rate"))
    return aged.where(F.col("cohort_age") >= 0)


def dashboard_datasets(reports_store: TableStore) -> dict[str, DataFrame]:
    """Every dataset the dashboard shows, from the stored reporting tables."""
    s = reports_store
    clean = s.read("orders_clean")
    monthly = s.read("monthly_revenue").orderBy("year_month")
    clv_table = s.read("clv")
    kpis = reports.kpi_summary(clean)
    return {
        "kpi_summary": kpis,
        "kpi_labels": labels.kpi_labels(kpis),
        "top_categories": topn.top_categories(s.read("category_performance")),
        "region_revenue_share": reports.region_revenue_share(s.read("regional_breakdown")),
        "growth_labels": labels.growth_labels(monthly),
        "history_with_forecast": forecast.history_with_forecast(monthly, "linear", n_periods=3),
        "top_products": topn.top_products(s.read("product_performance"), 15),
        "category_performance": s.read("category_performance"),
        "regional_breakdown": s.read("regional_breakdown"),
        "regional_monthly_revenue": reports.regional_monthly_revenue(clean),
        "retention_heatmap": heatmap_from_wide(s.read("retention_rate")),
        "clv_histogram": distributions.clv_histogram(clv_table),
        "top_customers": topn.top_customers(clv_table),
        "clv_tenure_grid": distributions.clv_tenure_grid(clv_table),
        "leaderboard_labels": labels.leaderboard_labels(
            s.read("salesperson_perf").orderBy("rank")),
    }


def write_dashboard_datasets(reports_store: TableStore, out: TableStore) -> DataFrame:
    """Compute and write the fifteen dashboard tables; return their row counts."""
    out.write_all(dashboard_datasets(reports_store), zero_fill=False)
    return stored_row_counts(out, DASHBOARD_TABLES)



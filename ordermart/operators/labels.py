"""Report rows formatted as dashboard text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.labels import cents_label, count_label, dollars_label, growth_label


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """The four headline figures as text."""
    return kpis.select(
        dollars_label(F.col("total_revenue")).alias("total_revenue_label"),
        count_label(F.col("total_orders")).alias("total_orders_label"),
        count_label(F.col("total_customers")).alias("total_customers_label"),
        cents_label(F.col("avg_order_value")).alias("avg_order_value_label"),
    )


def growth_labels(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with growth as signed percent text."""
    return monthly.select(
        "year_month", "total_revenue", "mom_growth_pct",
        growth_label(F.col("mom_growth_pct")).alias("mom_growth_pct_label"),
    ).orderBy("year_month")


def leaderboard_labels(leaderboard: DataFrame) -> DataFrame:
    """The salesperson leaderboard as shown: rank first, money as text."""
    return leaderboard.select(
        "rank", "salesperson",
        dollars_label(F.col("total_revenue")).alias("total_revenue"),
        "order_count",
        cents_label(F.col("avg_order_value")).alias("avg_order_value"),
        "unique_customers",
    ).orderBy("rank")


def forecast_labels(forecast: DataFrame) -> DataFrame:
    """The forecast table as shown: month and predicted revenue in whole dollars."""
    return forecast.select(
        "year_month", dollars_label(F.col("predicted_revenue")).alias("predicted_revenue_label"),
    ).orderBy("year_month")

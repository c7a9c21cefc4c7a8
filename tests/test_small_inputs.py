"""Results worked out by hand on a few rows made up for the tests."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ordermart.operators import approx, cleaning, cohorts, distributions, forecast, labels, reports, topn
from ordermart.functions.money import money_sum
from ordermart.sources import generator
from ordermart.sources.csv_files import csv_export

LINES = [
    # customer, order, day, category, product, quantity, price, revenue, region
    ("C1", "O1", date(2024, 1, 5), "Toys", "Ball", 1, 10.0, 10.0, "North"),
    ("C1", "O1", date(2024, 1, 5), "Toys", "Kite", 2, 10.0, 20.0, "North"),
    ("C1", "O2", date(2024, 2, 9), "Toys", "Ball", 1, 10.0, 10.0, "South"),
    ("C2", "O3", date(2024, 2, 1), "Books", "Atlas", 3, 20.0, 60.0, "North"),
    ("C2", "O4", date(2024, 4, 1), "Books", "Atlas", 1, 20.0, 20.0, "North"),
    ("C3", "O5", date(2024, 2, 3), "Books", "Novel", 1, 5.0, 5.0, "South"),
]


@pytest.fixture(scope="module")
def clean(spark):
    lines = spark.createDataFrame(
        LINES, "customer_id string, order_id string, date date, product_category string, "
        "product_name string, quantity long, unit_price double, revenue double, region string")
    return cleaning.dated_lines(lines)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_new_and_returning_revenue(clean):
    got = cohorts.new_vs_returning_revenue(clean)
    assert sorted(rows(got, *got.columns)) == [
        ("2024-01", "new", 30.0, 1, 1), ("2024-02", "new", 65.0, 2, 2),
        ("2024-02", "returning", 10.0, 1, 1), ("2024-04", "returning", 20.0, 1, 1)]


def test_cohort_values(clean):
    got = cohorts.clv_by_cohort(reports.clv(clean))
    assert sorted(rows(got, "cohort_month", "customers", "total_value", "avg_value",
                       "avg_tenure_days")) == [
        ("2024-01", 1, 40.0, 40.0, 35.0), ("2024-02", 2, 85.0, 42.5, 30.0)]
    months = cohorts.customer_months(clean)
    per = cohorts.cohort_revenue(months, cohorts.cohort_sizes(cohorts.first_months(months)))
    assert sorted(rows(per, *per.columns)) == [
        ("2024-01", "2024-01", 30.0, 1, 30.0), ("2024-01", "2024-02", 10.0, 1, 10.0),
        ("2024-02", "2024-02", 65.0, 2, 32.5), ("2024-02", "2024-04", 20.0, 1, 10.0)]
    assert sorted(rows(cohorts.month_index(clean), "year_month", "month_index")) == [
        ("2024-01", 0), ("2024-02", 1), ("2024-04", 2)]


def test_product_reports(clean):
    got = reports.product_monthly_revenue(clean)
    assert ("Ball", "2024-01", 10.0) in rows(got, "product_name", "year_month", "total_revenue")
    share = {(r.year_month, r.product_category): r.revenue_share for r in
             reports.category_monthly_share(clean).collect()}
    assert share == {("2024-01", "Toys"): 1.0, ("2024-02", "Toys"): 10 / 75,
                     ("2024-02", "Books"): 65 / 75, ("2024-04", "Books"): 1.0}
    top = topn.top_products_by_region(clean)
    assert {r.product_name for r in top.where("region = 'South'").collect()} == {"Ball", "Novel"}
    assert [r.product_name for r in topn.top_products(reports.product_performance(clean)).collect()
            ] == ["Atlas", "Ball", "Kite", "Novel"]
    assert [r.customer_id for r in topn.top_customers(reports.clv(clean)).collect()] == [
        "C2", "C1", "C3"]


def test_tenure_grid_and_sketches(clean):
    grid = distributions.clv_tenure_grid(reports.clv(clean), nbins=2)
    assert {(r.tenure_bin, r.clv_bin): r.customers for r in grid.collect()} == {
        (0, 0): 1, (1, 0): 1, (1, 1): 1, (0, None): 1, (1, None): 2, (None, 0): 2, (None, 1): 1,
        (None, None): 3}
    assert sorted(rows(approx.approx_median_price_by_category(clean), "product_category", "n",
                       "approx_median")) == [("Books", 3, 20.0), ("Toys", 3, 10.0)]
    assert sorted(rows(approx.approx_monthly_customers(clean), "year_month", "approx_customers")) == [
        ("2024-01", 1), ("2024-02", 3), ("2024-04", 1)]
    assert ("Atlas", 1, 2) in rows(approx.approx_product_customers(clean), "product_name",
                                   "approx_customers", "approx_orders")


def test_labels(spark):
    ahead = spark.createDataFrame([("2024-02", -0.4), ("2024-01", 1234.5), ("2024-03", 2.5)],
                                  "year_month string, predicted_revenue double")
    assert rows(labels.forecast_labels(ahead), "year_month", "predicted_revenue_label") == [
        ("2024-01", "$1,234"), ("2024-02", "$-0"), ("2024-03", "$2")]
    board = spark.createDataFrame([(2, "Bo", 10.0, 1, 10.0, 1), (1, "Al", 1500.5, 2, 750.25, 2)],
                                  "rank int, salesperson string, total_revenue double, "
                                  "order_count long, avg_order_value double, unique_customers long")
    assert [tuple(r) for r in labels.leaderboard_labels(board).collect()] == [
        (1, "Al", "$1,500", 2, "$750.25", 2), (2, "Bo", "$10", 1, "$10.00", 1)]


def test_values_that_are_no_money_fail(spark):
    for bad in (math.nan, math.inf, 1e300):
        df = spark.createDataFrame([(bad,), (None,), (2.0,)], "revenue double")
        with pytest.raises(PySparkException):
            df.agg(money_sum(df.revenue)).collect()


def test_zero_fill_keeps_nan(spark):
    df = cleaning.zero_fill_numeric(spark.createDataFrame(
        [(math.nan, None, None), (None, 3, "x")], "a double, b int, c string"))
    first, second = df.collect()
    assert math.isnan(first.a) and (first.b, first.c) == (0, None) and tuple(second) == (0.0, 3, "x")
    assert df.dtypes == [("a", "double"), ("b", "int"), ("c", "string")]


def test_csv_keeps_control_characters(spark, scratch_dir):
    df = spark.createDataFrame([("\u0001", "a"), ("", "b"), (None, "c")], "t string, k string")
    back = csv_export(spark, df, f"{scratch_dir}/csv")
    assert {r.k: r.t for r in back.collect()} == {"a": "\u0001", "b": "", "c": None}


def test_parameters_out_of_range(spark):
    series = spark.createDataFrame([("2024-01", 1.0)], "year_month string, total_revenue double")
    for alpha in (0.05, 0.95):
        with pytest.raises(ValueError):
            forecast.forecast_smoothed(series, alpha=alpha)
    with pytest.raises(ValueError):
        generator.generate_sales(spark, 0, 1, None, None, None)


def test_seasonal_forecast_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    t = np.array([i for i in range(30) if i not in (4, 16, 28)])  # May never occurs
    season = t % 12
    y = 50 * t + 100 * season + rng.normal(size=len(t)) * 20
    monthly = spark.createDataFrame(
        [(f"{2022 + i // 12}-{i % 12 + 1:02d}", float(v)) for i, v in zip(t, y, strict=True)],
        "year_month string, total_revenue double")
    months = sorted(set(season))
    design = lambda at: np.array([[i, *(float(i % 12 == m) for m in months)] for i in at])
    x = design(t)
    beta, rss, _, _ = np.linalg.lstsq(x, y)
    ahead = np.array([30, 31, 32])
    new = design(ahead)
    error = 1.96 * np.sqrt(rss[0] / (len(t) - len(months) - 1)
                           * (1 + np.einsum("ij,jk,ik->i", new, np.linalg.inv(x.T @ x), new)))
    got = np.array([r[1:] for r in forecast.forecast_seasonal(monthly).collect()])
    assert np.allclose(got, np.stack([new @ beta, new @ beta - error, new @ beta + error], axis=1))
    assert forecast.forecast_seasonal(monthly.limit(5)).count() == 0
    assert len(forecast.forecast_seasonal(monthly.where("year_month < '2024-04'"), 3).collect()) == 2

"""Spending predictions, forecast backtests and the star schema's laws."""

import numpy as np
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from ordermart.operators import customer_value, forecast
from ordermart.plans import jobs
from ordermart.sources.store import TableStore
from tests.conftest import data_dir


def test_predictions_beat_the_plain_rate(spark, scratch_dir):
    got = jobs.predicted_clv(spark, data_dir("sf0.01"), scratch_dir).toPandas()
    lines = jobs.orders_clean(spark, data_dir("sf0.01")).where(
        "customer_id IS NOT NULL").select("customer_id", "date", "revenue").toPandas()
    lines["date"] = lines["date"].astype("datetime64[s]")
    cutoff = lines.date.max() - np.timedelta64(90, "D")
    past = lines[lines.date <= cutoff].groupby("customer_id").agg(
        first=("date", "min"), revenue=("revenue", "sum"))
    later = lines[lines.date > cutoff].groupby("customer_id").revenue.sum()
    got = got.set_index("customer_id").sort_index()
    assert list(got.index) == list(past.index) and got.notna().all(axis=None)
    np.testing.assert_allclose(got.actual_revenue, later.reindex(got.index).fillna(0), atol=1e-6)
    naive = past.revenue / ((cutoff - past["first"]).dt.days + 1) * 90
    assert (((got.predicted_revenue - got.actual_revenue) ** 2).mean()
            < ((naive - got.actual_revenue) ** 2).mean())
    best = got.nlargest(len(got) // 10, "predicted_revenue")
    assert best.actual_revenue.sum() >= 0.3 * got.actual_revenue.sum()
    assert LinearRegressionModel.load(f"{scratch_dir}/model").numFeatures == 3


def test_predictions_without_history(spark, scratch_dir):
    schema = "customer_id string, date date, revenue double"
    none = spark.createDataFrame([], schema)
    assert customer_value.predicted_clv(none, f"{scratch_dir}/a").count() == 0
    new = spark.sql("SELECT 'C1' AS customer_id, explode(array(date'2024-01-01', date'2024-03-31'))"
                    " AS date, 10D AS revenue")
    row = customer_value.predicted_clv(new, f"{scratch_dir}/b").first()
    assert (row.customer_id, row.actual_revenue) == ("C1", 10.0) and 0 < row.predicted_revenue < 10


def test_backtest_equals_refitting_each_month(spark):
    values = [float(v) for v in (100, 120, 90, 0, 130, 150, 160, 140, 170, 155, 180, 200, 0, 210, 190)]
    months = [f"{2023 + i // 12}-{i % 12 + 1:02d}" for i in range(len(values))]
    series = spark.createDataFrame(list(zip(months, values)), "year_month string, total_revenue double")
    got = {(r.model, r.horizon): tuple(r)[2:] for r in forecast.forecast_backtest(series).collect()}
    assert len(got) == 18 * 3
    for name, predict in {
        "linear": lambda seen: forecast.forecast_linear(seen),
        "smoothed_0.30": lambda seen: forecast.forecast_smoothed(seen, alpha=0.3),
    }.items():
        errors = {1: [], 2: [], 3: []}
        for m in range(12, len(values)):
            ahead = predict(series.where(F.col("year_month") <= months[m - 1])).orderBy("year_month")
            for h, row in enumerate(ahead.collect(), 1):
                if m + h <= len(values):
                    errors[h].append((abs(row.predicted_revenue - values[m + h - 1]), values[m + h - 1]))
        for h, pairs in errors.items():
            percent = [100 * e / y for e, y in pairs if y]
            np.testing.assert_allclose(
                got[name, h], (len(pairs), np.mean([e for e, _ in pairs]), np.mean(percent)))
    assert forecast.forecast_backtest(series.limit(12)).count() == 0


def test_every_fact_key_is_in_its_dimension_once(spark, scratch_dir):
    facts = jobs.sales_star_schema(spark, data_dir("odd"), scratch_dir)
    store = TableStore(spark, scratch_dir)
    for dimension, key in {"product": "product_key", "region": "region_key", "staff": "staff_key",
                           "customer": "customer_id", "date": "date"}.items():
        keys = store.read(dimension).select(key)
        assert keys.distinct().count() == keys.count()
        assert facts.where(F.col(key).isNotNull()).join(keys, key, "left_anti").isEmpty()


def test_scores_of_no_and_of_equal_customers(spark):
    same = spark.sql("SELECT cast(id AS string) AS customer_id, date'2024-01-01' AS last_purchase,"
                     " 2L AS order_count, -5D AS customer_lifetime_value FROM range(7)")
    scores = ["recency_score", "frequency_score", "value_score"]
    got = customer_value.customer_rfm(same).select(*scores).distinct().collect()
    assert [tuple(r) for r in got] == [(1, 1, 1)]
    assert customer_value.customer_rfm(same.where("false")).count() == 0

import pytest

from ordermart.operators import cleaning, forecast, reports
from tests.fixtures import nine_rows


def series(spark, rows, by=False):
    if by:
        return spark.createDataFrame(rows, "region string, year_month string, total_revenue double")
    return spark.createDataFrame(rows, "year_month string, total_revenue double")


def test_fixture_forecasts(spark):
    monthly = reports.monthly_revenue(cleaning.orders_clean(nine_rows(spark)))
    lin = [(r.year_month, r.predicted_revenue)
           for r in forecast.forecast_linear(monthly).orderBy("year_month").collect()]
    assert [m for m, _ in lin] == ["2024-03", "2024-04", "2024-05"]
    assert [v for _, v in lin] == pytest.approx([33.103333, 28.113333, 23.123333], abs=1e-6)
    ses = [r.predicted_revenue for r in forecast.forecast_smoothed(monthly).collect()]
    assert ses == pytest.approx([34.3991] * 3)


def test_one_point_and_year_rollover(spark):
    s = series(spark, [("2024-12", 10.0)])
    lin = forecast.forecast_linear(s).orderBy("year_month").collect()
    assert [(r.year_month, r.predicted_revenue) for r in lin] == [
        ("2025-01", 10.0), ("2025-02", 10.0), ("2025-03", 10.0)]
    assert [r.predicted_revenue for r in forecast.forecast_smoothed(s).collect()] == [10.0] * 3


def test_empty_and_no_periods(spark):
    empty = series(spark, [])
    assert forecast.forecast_linear(empty).count() == 0
    assert forecast.forecast_smoothed(empty).count() == 0
    s = series(spark, [("2024-01", 1.0), ("2024-02", 2.0)])
    assert forecast.forecast_linear(s, n_periods=0).count() == 0
    assert forecast.forecast_smoothed(s, n_periods=0).count() == 0


def test_gaps_are_skipped_and_groups_are_separate(spark):
    s = series(spark, [("r1", "2024-01", 1.0), ("r1", "2024-05", 2.0), ("r1", "2024-06", 3.0),
                       ("r2", "2023-11", 5.0)], by=True)
    got = {(r.region, r.year_month): r.predicted_revenue
           for r in forecast.forecast_linear(s, by=["region"]).collect()}
    assert got[("r1", "2024-07")] == pytest.approx(4.0)
    assert got[("r2", "2023-12")] == pytest.approx(5.0)
    sm = {(r.region, r.year_month): r.predicted_revenue
          for r in forecast.forecast_smoothed(s, by=["region"], alpha=0.5).collect()}
    assert sm[("r1", "2024-07")] == pytest.approx(0.5 * 3 + 0.5 * (0.5 * 2 + 0.5 * 1))


def test_history_with_forecast_never_overlaps(spark):
    s = series(spark, [("2024-01", 1.0), ("2024-02", 2.0)])
    out = forecast.history_with_forecast(s, "smoothed").collect()
    assert [r.kind for r in out] == ["history"] * 2 + ["forecast"] * 3
    assert len({r.year_month for r in out}) == 5

"""Growth effects and expected revenue on hand-worked months."""

import datetime as dt

import pytest
from ordermart.operators.nowcast import revenue_nowcast

D = dt.date


def test_revenue_nowcast(spark):
    def line(month, loaded, revenue):
        at = loaded and dt.datetime(2024, loaded, 9, tzinfo=dt.timezone.utc)
        return f"2024-{month:02}", D(2024, month, 9), at, revenue

    clean = spark.createDataFrame([
        line(1, 1, 80.0), line(1, 2, 20.0), line(1, 3, 10.0), line(1, None, 1.0),
        line(2, 1, 40.0), line(2, 3, 20.0), line(2, 6, 5.0),  # loaded before its month: age 0
        line(3, 3, 50.0), line(3, 4, None), line(4, 5, 9.0),
    ], "year_month string, date date, ingested_at timestamp, revenue double")
    found = {r[0]: tuple(r[1:]) for r in revenue_nowcast(clean, "2024-03").collect()}
    first, second = (100 + 60) / (80 + 40), 110 / 100
    assert found == {"2024-01": (110.0, 110.0, 111.0),
                     "2024-02": (60.0, pytest.approx(60 * second), 65.0),
                     "2024-03": (50.0, pytest.approx(50 * first * second), 50.0)}
    # April's only line loads in May, so April isn't known yet in April.
    assert {r[0] for r in revenue_nowcast(clean).collect()} == {"2024-01", "2024-02", "2024-03"}
    assert revenue_nowcast(clean.limit(0)).collect() == []

"""Revenue forecasts over monthly series, one series per ``by`` group in one job.

A series is ``(*by, year_month, value)`` with one row per month that has
sales; ``t`` is the position in month order, so gaps are skipped. Forecast
months follow each group's own last month.

* linear: the least-squares line ``y = a + b t`` with intercept
  (``regr_intercept`` / ``regr_slope``), evaluated at ``t = n - 1 + h``;
  a one-point series gives a flat line at its value.
* smoothed: simple exponential smoothing; the level starts at the first
  value and becomes ``alpha * y + (1 - alpha) * level`` for each later one.
  The fold runs over the group's months in order (``aggregate`` over a sorted
  array); the array is bounded by the number of months, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import money_sum
from ordermart.functions.months import future_month
from ordermart.operators.cleaning import with_orders_clean


def _horizon(fitted: DataFrame, n_periods: int) -> DataFrame:
    """One row per group and step ``h`` = 1..n_periods, with ``year_month`` of that step."""
    if n_periods < 1:
        return fitted.withColumn("h", F.lit(0)).where(F.lit(False)).withColumn(
            "year_month", F.lit(None).cast("string"))
    stepped = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(int(n_periods)))))
    return stepped.withColumn("year_month", future_month(F.col("last_month"), F.col("h")))


def forecast_linear(series: DataFrame, by: list[str] | None = None, value: str = "total_revenue",
                    n_periods: int = 3) -> DataFrame:
    """Linear-trend forecast for the next ``n_periods`` months of each group."""
    by = list(by or [])
    order = Window.partitionBy(*by).orderBy("year_month")
    indexed = series.where(F.col(value).isNotNull()).select(
        *by, "year_month", F.col(value).alias("y"),
        (F.row_number().over(order) - 1).cast("double").alias("t"))
    fitted = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("year_month").alias("last_month"),
        F.regr_slope("y", "t").alias("b"),
        F.regr_intercept("y", "t").alias("a"),
        F.first("y").alias("only"),
    ).where(F.col("n") > 0)  # a global aggregate of an empty series still yields one row
    # One point has no slope: the forecast is flat at that value.
    a = F.when(F.col("n") == 1, F.col("only")).otherwise(F.col("a"))
    b = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("b"))
    steps = _horizon(fitted.select(*by, "n", "last_month", a.alias("a"), b.alias("b")), n_periods)
    predicted = F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("h")).cast("double")
    return steps.select(*by, "year_month", predicted.alias("predicted_revenue"))


def _smoothed_level(values: Column, alpha: float) -> Column:
    """Level of exponential smoothing after an array of values in time order."""
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
        F.element_at(values, 1),
        lambda level, y: F.lit(float(alpha)) * y + F.lit(1.0 - float(alpha)) * level)


def forecast_smoothed(series: DataFrame, by: list[str] | None = None,
                      value: str = "total_revenue", alpha: float = 0.3,
                      n_periods: int = 3) -> DataFrame:
    """Exponential-smoothing forecast for the next ``n_periods`` months of each group."""
    if not 0.1 <= alpha <= 0.9:
        raise ValueError("alpha must lie in [0.1, 0.9]")
    by = list(by or [])
    points = series.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("year_month", F.col(value).alias("y")))).alias("s"),
        F.max("year_month").alias("last_month"),
    ).where(F.size("s") > 0)
    level = _smoothed_level(F.col("s.y"), alpha)
    fitted = points.select(*by, "last_month", level.alias("level"))
    steps = _horizon(fitted, n_periods)
    return steps.select(*by, "year_month", F.col("level").alias("predicted_revenue"))


def forecast_seasonal(monthly: DataFrame, n_periods: int = 3) -> DataFrame:
    """Forecast by trend and month of the year, with a 95% prediction interval.

    Least squares of one slope and one level per month of the year: taking
    each month's own means off both sides leaves a plain line through the
    origin. Months of the year never seen get no row, and there are none at
    all while the series has no more values than the model has parameters.
    """
    place = (F.substring("year_month", 1, 4).cast("int") * 12
             + F.substring("year_month", 6, 2).cast("int"))
    series = monthly.where(F.col("total_revenue").isNotNull()).select(
        "year_month", F.substring("year_month", 6, 2).alias("season"), place.alias("t"),
        F.col("total_revenue").alias("y"))
    seasons = series.groupBy("season").agg(
        F.count("*").alias("seen"), F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"))
    dt, dy = F.col("t") - F.col("mean_t"), F.col("y") - F.col("mean_y")
    free = F.count("*") - F.count_distinct("season") - 1
    fit = (
        series.join(seasons, "season")
        .agg(F.sum(dt * dt).alias("tt"), F.sum(dt * dy).alias("ty"), F.sum(dy * dy).alias("yy"),
             free.alias("free"), F.max("year_month").alias("last_month"), F.max("t").alias("last_t"))
        .where("free > 0").withColumn("slope", F.col("ty") / F.col("tt"))
        .withColumn("variance", F.greatest(F.col("yy") - F.col("slope") * F.col("ty"), F.lit(0.0))
                    / F.col("free")))
    ahead = F.col("last_t") + F.col("h") - F.col("mean_t")
    value = F.col("mean_y") + F.col("slope") * ahead
    margin = 1.96 * F.sqrt(F.col("variance") * (1 + 1 / F.col("seen") + ahead * ahead / F.col("tt")))
    return (
        _horizon(fit, n_periods).withColumn("season", F.substring("year_month", 6, 2))
        .join(seasons, "season")
        .select("year_month", value.alias("predicted_revenue"), (value - margin).alias("lower_95"),
                (value + margin).alias("upper_95"))
        .orderBy("year_month"))


def forecast_backtest(monthly: DataFrame, first: int = 12, n_periods: int = 3) -> DataFrame:
    """How far each method would have been off in past months, by model and months ahead.

    Every model forecasts from each month on, seeing only the values up to it,
    once ``first`` of them exist. Windows over the series give what was known
    then; a series is bounded by the number of months.
    """
    known = Window.orderBy("year_month")
    series = monthly.where(F.col("total_revenue").isNotNull()).select(
        "year_month", F.col("total_revenue").alias("y"),
        F.row_number().over(known).cast("double").alias("t"))
    seen = series.select(
        "t", F.collect_list("y").over(known).alias("values"),
        F.regr_slope("y", "t").over(known).alias("b"),
        F.regr_intercept("y", "t").over(known).alias("a"),
        F.array(*[F.struct(F.lit(h).cast("long").alias("horizon"), F.lead("y", h).over(known)
                           .alias("actual")) for h in range(1, n_periods + 1)]).alias("ahead"),
    ).where(F.col("t") >= first)
    alphas = [step / 100 for step in range(10, 91, 5)]
    levels = F.array(*[F.struct(F.lit(f"smoothed_{alpha:.2f}"),
                                _smoothed_level(F.col("values"), alpha)) for alpha in alphas])
    steps = seen.select("t", "a", "b", levels.alias("levels"), F.inline("ahead")).where(
        F.col("actual").isNotNull())
    linear = steps.select(
        F.lit("linear").alias("model"), "horizon", "actual",
        (F.col("a") + F.col("b") * (F.col("t") + F.col("horizon"))).alias("predicted"))
    smoothed = steps.select("horizon", "actual", F.inline("levels").alias("model", "predicted"))
    error = F.abs(F.col("predicted") - F.col("actual"))
    return linear.unionByName(smoothed).groupBy("model", "horizon").agg(
        F.count("*").alias("forecasts"), F.avg(error).alias("mean_abs_error"),
        F.avg(F.when(F.col("actual") != 0, 100 * error / F.abs("actual")))
        .alias("mean_abs_pct_error"))


def history_with_forecast(monthly: DataFrame, method: str = "linear", alpha: float = 0.3,
                          n_periods: int = 3) -> DataFrame:
    """Monthly history (kind ``history``) followed by a forecast (kind ``forecast``)."""
    if method == "linear":
        forecast = forecast_linear(monthly, n_periods=n_periods)
    elif method == "smoothed":
        forecast = forecast_smoothed(monthly, alpha=alpha, n_periods=n_periods)
    else:
        raise ValueError("method must be 'linear' or 'smoothed'")
    history = monthly.select("year_month", F.col("total_revenue").alias("revenue"),
                             F.lit("history").alias("kind"))
    ahead = forecast.select("year_month", F.col("predicted_revenue").alias("revenue"),
                            F.lit("forecast").alias("kind"))
    return history.unionByName(ahead).orderBy("year_month")


def category_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (category, month) series for category forecasts."""
    return (
        clean.where(F.col("product_category").isNotNull())
        .groupBy("product_category", "year_month")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"))
    )


# --- Reference SQL (DuckDB dialect) over a view ``order_lines``. ---

_MONTHLY = """
monthly AS (SELECT year_month,
                   coalesce(sum(round_even(revenue * 100, 0)::BIGINT), 0) / 100.0 AS y
            FROM orders_clean GROUP BY year_month),
pts AS (SELECT year_month, y, (row_number() OVER (ORDER BY year_month) - 1)::DOUBLE AS t
        FROM monthly),
fit AS (SELECT count(*) AS n, max(year_month) AS last_month,
               CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(y, t) END AS b,
               CASE WHEN count(*) = 1 THEN max(y) ELSE regr_intercept(y, t) END AS a FROM pts)
"""

FORECAST_LINEAR_SQL = with_orders_clean("").rstrip() + "," + _MONTHLY + """
SELECT strftime(date_add(strptime(last_month || '-01', '%Y-%m-%d')::DATE, INTERVAL (h) MONTH),
                '%Y-%m') AS year_month,
       a + b * (n - 1 + h) AS predicted_revenue
FROM (SELECT *, unnest(range(1, 4)) AS h FROM fit) f
"""

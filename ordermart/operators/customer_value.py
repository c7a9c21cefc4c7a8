"""Customer segments, and a model of what each customer will spend next."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import cents, money_sum
from ordermart.operators.reports import CLV_SQL

# Neighbouring values counted by one task when values are ranked.
_RANK_SPAN = 10_000


def _fifths(customers: DataFrame, measures: dict[str, F.Column]) -> dict[str, list[int]]:
    """The four values of each measure at which a fifth of the customers ends.

    Customers are counted per distinct value and the counts are summed up span
    by span, so no task ranks all customers. Only the limits reach the driver.
    """
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value"))
                       for name, value in measures.items()])
    counts = (
        customers.select(F.inline(values)).groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("span", F.floor(F.col("value") / _RANK_SPAN)))
    within = Window.partitionBy("measure", "span").orderBy("value")
    upto = Window.partitionBy("measure").orderBy("span")
    spans = (
        counts.groupBy("measure", "span").agg(F.sum("n").alias("size"))
        .withColumn("before", F.sum("size").over(upto) - F.col("size")))
    reached = counts.withColumn("reached", F.sum("n").over(within)).join(spans, ["measure", "span"])
    share = 5 * (F.col("before") + F.col("reached"))
    total = customers.count()
    limits = reached.groupBy("measure").agg(F.array(*[
        F.min(F.when(share >= k * total, F.col("value"))) for k in range(1, 5)]).alias("limits"))
    return {row.measure: row.limits for row in limits.collect()}


def customer_rfm(clv_table: DataFrame) -> DataFrame:
    """Scores from 1 to 5 (best) for recency, frequency and value of each customer.

    A score is 1 plus the full fifths of all customers who do strictly worse,
    so equal customers score alike. ``clv_table`` is a stored table.
    """
    measures = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("order_count"),
                "value_score": cents(F.col("customer_lifetime_value"))}
    limits = _fifths(clv_table, measures)
    latest = clv_table.agg(F.max("last_purchase")).first()[0]
    scores = [sum([(value > limit).cast("long") for limit in limits.get(name, [])],
                  F.lit(1).cast("long")).alias(name) for name, value in measures.items()]
    return clv_table.select(
        "customer_id", F.datediff(F.lit(latest), "last_purchase").cast("long").alias("recency_days"),
        "order_count", "customer_lifetime_value", *scores)


CUSTOMER_RFM_SQL = f"""
SELECT customer_id, date_diff('day', last_purchase, max(last_purchase) OVER ()) AS recency_days,
       order_count, customer_lifetime_value,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY customer_lifetime_value) - 1) // count(*) OVER ()
         AS value_score
FROM ({CLV_SQL}) c
"""


# --- predicted spending -------------------------------------------------------

# Spending over the horizon at the customer's long-run, recent and last year's pace.
_PACES = ["steady", "recent", "year"]


def spending_history(clean: DataFrame, cutoffs: list[date], horizon: int) -> DataFrame:
    """Per customer and cutoff: their paces up to it and what they spent in the horizon after it.

    One aggregation serves all cutoffs. A customer appears at the cutoffs on or
    after their first purchase.
    """
    totals = []
    for cutoff in cutoffs:
        age = F.datediff(F.lit(cutoff), "date")

        def spent(when: F.Column) -> F.Column:
            return money_sum(F.when(when, F.col("revenue")))

        totals.append(F.struct(
            F.lit(cutoff).alias("cutoff"), spent(age >= 0).alias("total"),
            spent(age.between(0, horizon - 1)).alias("recent"),
            spent(age.between(0, 364)).alias("last_year"),
            spent(age.between(-horizon, -1)).alias("actual_revenue")))
    days = F.datediff("cutoff", "first") + 1
    return (
        clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
        .agg(F.min("date").alias("first"), F.array(*totals).alias("totals"))
        .select("customer_id", "first", F.inline("totals")).where("first <= cutoff")
        # Counting the horizon as observed time tames customers with few days of history.
        .select("customer_id", "cutoff", (F.col("total") / (days + horizon) * horizon).alias("steady"),
                "recent", (F.col("last_year") / 365 * horizon).alias("year"), "actual_revenue"))


def predicted_clv(clean: DataFrame, model_path: str, horizon: int = 90, cutoff: date | None = None,
                  periods: int = 4) -> DataFrame:
    """What each customer will spend in the ``horizon`` days after ``cutoff``, and what they did.

    A linear model learns from the same customers at ``periods`` earlier
    cutoffs, whose horizons all end by ``cutoff``. It is saved at ``model_path``
    as a Spark ML model of the three paces. With no earlier period to learn
    from, the long-run pace is the prediction and no model is saved.
    """
    if cutoff is None:
        latest = clean.where(F.col("customer_id").isNotNull()).agg(F.max("date")).first()[0]
        cutoff = (latest or date(1970, 1, 1)) - timedelta(days=horizon)
    cutoffs = [cutoff - timedelta(days=horizon * k) for k in range(periods + 1)]
    # Large accounts would otherwise decide the fit for everybody.
    weight = 1 / F.sqrt(1 + F.abs("steady"))
    history = VectorAssembler(inputCols=_PACES, outputCol="paces").transform(
        spending_history(clean, cutoffs, horizon).withColumn("weight", weight))
    earlier = history.where(F.col("cutoff") < F.lit(cutoff))
    now = history.where(F.col("cutoff") == F.lit(cutoff))
    if earlier.isEmpty():
        predicted = now.withColumn("predicted_revenue", F.col("steady"))
    else:
        LinearRegression(featuresCol="paces", labelCol="actual_revenue", weightCol="weight",
                         predictionCol="predicted_revenue").fit(earlier).write().overwrite().save(
        model_path)
        predicted = LinearRegressionModel.load(model_path).transform(now)
    return predicted.select("customer_id", "predicted_revenue", "actual_revenue")

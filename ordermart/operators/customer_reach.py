"""How many customers bought in recent months, from summaries that merge.

Each load of sales lines leaves one small sketch of its customers per month and region.
Sketches of the same customers merge without counting them twice, so any window of months
and any set of regions is answered from them, whatever loads the lines came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.months import future_month

WINDOWS = (1, 3, 12)
#: Two to this power registers per sketch: an error of about 0.8%.
PRECISION = 14


class CustomerReach:
    """Stored customer summaries under ``root``, one folder for each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, load: str, lines: DataFrame) -> None:
        """Summarise a load of dated lines; the same load given again replaces its summary."""
        (lines.where(F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
         .groupBy("year_month", "region")
         .agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
         .write.mode("overwrite").parquet(f"{self.root}/load={load}"))

    def add_by_year(self, lines: DataFrame) -> None:
        """Summarise dated lines as one load for each year in which they were loaded."""
        year = F.year("ingested_at")
        for loaded in sorted(r[0] for r in lines.select(year).distinct().collect()):
            self.add(str(loaded), lines.where(year == loaded))

    def active_customers(self, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
        """Customers active in the months up to each month, per region and (null region) overall."""
        stored = self.spark.read.parquet(self.root).drop("load")
        last = stored.agg(F.max("year_month")).first()[0]
        spans = F.array(*(F.struct(F.lit(w).cast("long").alias("window_months"), F.lit(k).alias("later"))
                          for w in windows for k in range(w)))
        everywhere = F.struct(F.lit(None).cast("string").alias("region"), F.lit(True).alias("overall"))
        here = F.when(F.col("region").isNotNull(),
                      F.struct(F.col("region"), F.lit(False).alias("overall")))
        # A month and region's loads merge first, so that windows copy one sketch each.
        monthly = stored.groupBy("year_month", "region").agg(
            F.hll_union_agg("customers").alias("customers"))
        return (
            monthly.select("year_month", "customers", F.explode(F.array_compact(
                F.array(here, everywhere))).alias("area"))
            .select("*", F.inline(spans))
            .select(future_month(F.col("year_month"), F.col("later")).alias("year_month"),
                    "window_months", "area", "customers")
            .where(F.col("year_month") <= F.lit(last))
            .groupBy("year_month", "window_months", "area")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
            .select("year_month", "window_months", "area.region", "approx_customers"))

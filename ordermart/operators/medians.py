"""Exact medians of groups with any number of different values.

``percentile`` sorts a group's different values in one task. Here the range that
holds the median is narrowed first, pass by pass: values are counted in equal parts of
the range, and all that lie outside the part with the middle one are folded into two
infinite values that keep their weight. What is left fits one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import staged

#: Different values that one task may sort for a group.
SORTED_VALUES = 200_000
PARTS = 4096
LOWEST, HIGHEST = float("-inf"), float("inf")


def _inside(value: Column) -> Column:
    return (value > LOWEST) & (value < HIGHEST)


def narrowed(values: DataFrame, group: str, most: int = SORTED_VALUES) -> DataFrame:
    """``values`` (``group``, value, n) with at most ``most`` rows per group and the same medians.

    ``n`` is a value's weight, a whole number. Values are finite, and each occurs once per group;
    null groups have no median and are left out.
    """
    values = values.where(F.col(group).isNotNull())
    while True:
        inside = _inside(F.col("value"))
        sizes = values.groupBy(group).agg(
            F.count_if(inside).alias("rows"), F.sum("n").alias("total"),
            F.min(F.when(inside, F.col("value"))).alias("low"),
            F.max(F.when(inside, F.col("value"))).alias("high"))
        if (sizes.agg(F.max("rows")).first()[0] or 0) <= most:
            return values
        sizes = staged(sizes, "value-ranges")
        # Halves are subtracted, so that the range of any two numbers is finite.
        place = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        part = (F.when(F.col("value") == LOWEST, -1).when(F.col("value") == HIGHEST, PARTS)
                .otherwise(F.least(F.floor(place * PARTS), F.lit(PARTS - 1))))
        parts = values.join(sizes.where(F.col("rows") > most), group).groupBy(
            group, "total", part.alias("part")).agg(
            F.sum("n").alias("n"), F.min("value").alias("least"), F.max("value").alias("greatest"))
        upto = F.sum("n").over(Window.partitionBy(group).orderBy("part"))
        # The middle value, or the two middle ones, counted from 1.
        first, second = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1

        def holds(rank: Column) -> Column:
            return (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank)

        found = parts.withColumn("upto", upto).groupBy(group).agg(
            F.max(F.when(holds(first), F.struct("part", "least", "greatest"))).alias("one"),
            F.max(F.when(holds(second), F.struct("part", "least", "greatest"))).alias("two"))
        together = F.col("one.part") == F.col("two.part")
        keep = staged(found.select(
            group, F.when(together, F.col("one.least")).otherwise(F.col("one.greatest")).alias("from"),
            F.when(together, F.col("two.greatest")).otherwise(F.col("two.least")).alias("to")),
            "median-ranges")
        folded = (F.when(F.col("value") < F.col("from"), LOWEST)
                  .when(F.col("value") > F.col("to"), HIGHEST).otherwise(F.col("value")))
        values = staged(values.join(keep, group, "left").groupBy(group, folded.alias("value"))
                        .agg(F.sum("n").alias("n")), "median-values")

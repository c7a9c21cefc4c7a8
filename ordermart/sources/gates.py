"""Checks that a delivered file must pass before its lines are loaded."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.schema import SALES_COLUMNS
from ordermart.sources import feed


def file_gates(feed_lines: DataFrame, parsed: DataFrame, max_share: float = 0.02) -> DataFrame:
    """Four rows for each delivered file, one for each gate, and whether the file passes them all.

    ``missing_columns``  how many sales columns its header lacks (all, without a header)
    ``bad_lines``        the share of its non-empty data lines that can't be read
    ``missing_values``   the greatest share of nulls in any sales column of its good lines
    ``resent``           1 if an earlier file has exactly the same lines, else 0

    The shares may be up to ``max_share``, the others 0. ``parsed`` is ``parse_feed`` of the
    same lines. Files are measured by sums, so a file may hold any part of all lines.
    """
    def share(part: Column, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, F.col(whole)), F.lit(0.0))

    lacking = reduce(add, [F.when(F.col(f"pos_{c}") > 0, 0).otherwise(1) for c in SALES_COLUMNS])
    headers = feed.file_headers(feed_lines).select("file_name", lacking.alias("lacking"))
    good = F.col("reason").isNull()
    lines = parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(good).alias("good"),
        F.greatest(*[F.count_if(good & F.col(c).isNull()) for c in SALES_COLUMNS]).alias("nulls"))
    first = feed.first_deliveries(feed_lines).withColumn("first", F.lit(True))
    files = feed_lines.select("file_name").distinct()
    for found in (headers, lines, first):
        files = files.join(found, "file_name", "left")
    gates = {
        "missing_columns": (F.coalesce("lacking", F.lit(len(SALES_COLUMNS))), 0.0),
        "bad_lines": (share(F.col("lines") - F.col("good"), "lines"), max_share),
        "missing_values": (share(F.col("nulls"), "good"), max_share),
        "resent": (F.when(F.col("first"), 0).otherwise(1), 0.0),
    }
    accepted = reduce(and_, [measured <= limit for measured, limit in gates.values()])
    rows = F.array(*[
        F.struct(F.lit(name).alias("gate"), measured.cast("double").alias("measured"),
                 (measured <= limit).alias("passed"))
        for name, (measured, limit) in gates.items()])
    return files.select("file_name", F.explode(rows).alias("row"), accepted.alias("accepted")).select(
        "file_name", "row.*", "accepted")

"""Reading the text tables and picking whole rows from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rows_of(docs: DataFrame, kept: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` are found in ``kept``, each key combination once.

    ``keys`` maps columns of ``kept`` to expressions over ``docs``. The rows
    travel packed in one struct, so no column name of theirs can clash.
    """
    packed = docs.select(F.struct("*").alias("row"), *(e.alias(f"key_{k}") for k, e in keys.items()))
    match = None
    for k in keys:
        same = packed[f"key_{k}"].eqNullSafe(kept[k])
        match = same if match is None else match & same
    found = packed.join(kept, match, "left_semi")
    return found.dropDuplicates([f"key_{k}" for k in keys]).select("row.*")

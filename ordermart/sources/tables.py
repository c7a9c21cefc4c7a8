"""Source tables in a folder of Parquet files, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermart.schema import ORDER_LINE_COLUMNS

SOURCE_TABLES = ["order_lines", "feed_lines", "product_catalog", "sales_staff", "sales_regions"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The loaded order lines, columns in their documented order."""
    return read_source(spark, root, "order_lines").select(*ORDER_LINE_COLUMNS)

"""Headered CSV files of order lines, written and read back without loss.

Nulls are empty fields and an empty string is a quoted empty field; fields
holding commas, quotes or line breaks are quoted with quotes doubled; text
keeps its leading and trailing spaces; dates are ``yyyy-MM-dd`` and
timestamps ISO 8601 in UTC with microseconds. Doubles are written in their
shortest round-trip form, so they read back to the same value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Stands for null while reading. It is drawn anew for each process, so no text holds it.
NULL_MARKER = f"\u0001null-{uuid.uuid4().hex}\u0001"


#: A field may hold line breaks, so one task reads a whole file; this keeps files small.
RECORDS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV files under ``path`` with the rows of ``df``."""
    # An empty string is written as a quoted empty field, a null as nothing.
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""')
     .option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema."""
    # The parser hands an unquoted empty field over as ``nullValue`` and a quoted
    # one as ``emptyValue``; a marker that no field can hold keeps the two apart.
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", NULL_MARKER)
            .option("emptyValue", "").option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def csv_export(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headered CSV under ``path`` and return the rows read back."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)

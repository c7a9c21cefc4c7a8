"""Ingesting delivered CSV export files as they arrive.

The file source records every file it has handed over in its checkpoint, so
after a restart a file name is never processed twice, while a resent copy
under a new name is. A file arrives whole within one micro-batch, though several
tasks may read it; its lines are numbered and parsed by its own header exactly as
the batch reader does. A micro-batch takes files up to a total size, as it costs about the same
for one small file as for thousands. Each micro-batch appends its typed rows and its quarantined lines
into a partition named after the batch, replacing that partition, so a
batch replayed after a failure writes the same rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordermart.schema import SALES_SCHEMA
from ordermart.session import intermediates, staged
from ordermart.sources import feed
from ordermart.sources.store import path_exists

# What ingested rows and quarantined lines have besides the sales columns.
INGESTED_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("reason", StringType())])


def delivered_file_stream(spark: SparkSession, landing: str,
                          bytes_per_batch: int = 1 << 30) -> DataFrame:
    """``file_name, split, line`` for CSV files arriving under ``landing``.

    ``file_name`` is the path below ``landing``, and ``split`` tells apart the parts of
    a file that different tasks read. A file larger than ``bytes_per_batch`` is a batch of its own.
    """
    raw = (spark.readStream.format("text").option("lineSep", "\n")
           .option("recursiveFileLookup", "true")
           .option("maxBytesPerTrigger", bytes_per_batch).load(landing))
    return feed.delivered_lines(raw.select("value", "_metadata"), landing)


def start_feed_ingest(files: DataFrame, rows_path: str, quarantine_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start ingestion; typed rows and quarantined lines land under the two paths."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        with intermediates(batch.sparkSession):
            parsed = staged(feed.parse_feed(feed.numbered_lines(batch)), "feed-parsed")
            for df, path in ((feed.extract_rows(parsed), rows_path),
                             (feed.quarantine(parsed), quarantine_path)):
                (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Everything ingested so far under ``path``; no rows if no file held any."""
    known = [*SALES_SCHEMA, *INGESTED_SCHEMA]
    schema = StructType([next(f for f in known if f.name == c) for c in columns])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*columns)

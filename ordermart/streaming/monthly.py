"""Monthly revenue kept current while order lines stream in.

Each arriving line is cleaned once, with fixed fill values (computed over the
table as a whole), and counted in the month of its order date, however late
it arrives; nothing is dropped by a watermark. Revenue and the different orders and
customers of each month are one state that merges (``operators/report_state``), stored
beside the checkpoint under the number of the micro-batch. A batch that is
repeated after a failure replaces its own state, so no line counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators import report_state
from ordermart.operators.cleaning import CleaningStats, apply_cleaning
from ordermart.schema import ORDER_LINE_SCHEMA
from ordermart.session import intermediates

MONTHLY_COLUMNS = ["year_month", "total_revenue", "order_count", "unique_customers"]


def order_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Order lines arriving as Parquet files under ``landing`` (any folder depth)."""
    return (spark.readStream.schema(ORDER_LINE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def start_monthly_revenue(lines: DataFrame, stats: CleaningStats, table_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; each micro-batch replaces the table at ``table_path``.

    The table has one row per month, so rewriting it per batch is cheap, and rewriting is
    idempotent if a batch is replayed after a failure.
    """
    report = "monthly_revenue"

    def publish(batch: DataFrame, batch_id: int) -> None:
        with intermediates(batch.sparkSession):
            changes = apply_cleaning(batch, stats).withColumn("sign", F.lit(1))
            state = report_state.stored_state(
                f"{checkpoint}/report-state", [report], changes, batch_id + 1)
            (report_state.report_rows(state, report).select(*MONTHLY_COLUMNS)
             .write.mode("overwrite").parquet(table_path))

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

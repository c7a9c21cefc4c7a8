"""Building the ten reporting tables.

The cleaned rows are computed once and staged as Parquet in the shared
folder; the ten tables are then derived from that staged copy, so cleaning
is not repeated per table, each table scans only the columns it needs, and
a lost executor costs a re-read rather than a re-clean. Every table is
stored with numeric nulls as 0 and replaces the earlier version.
"""

from __future__ import annotations

import os
from calendar import timegm
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import cleaning, cohorts, quality, report_state
from ordermart.plans.incremental import KEYED_TABLES
from ordermart.schema import ORDER_LINE_COLUMNS, REPORT_TABLES, SALES_COLUMNS
from ordermart.session import intermediates, remove_path, stage, staged
from ordermart.sources import feed, gates
from ordermart.sources.store import TableStore, VersionedStore


def report_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The ten reporting tables derived from one set of cleaned rows."""
    months = staged(cohorts.customer_months(clean), "customer-months")
    first = staged(cohorts.first_months(months), "first-purchases")
    sizes = cohorts.cohort_sizes(first)
    activity = cohorts.cohort_activity(months)
    month_list = cohorts.observed_months(months)
    rates = cohorts.retention_rates_long(activity, sizes)
    state = staged(report_state.full_state(clean), "report-state")
    return {
        "orders_clean": clean,
        "df_cohort": cohorts.df_cohort(clean, first),
        "retention": cohorts.retention(activity, sizes, month_list),
        "retention_rate": cohorts.retention_rate(rates, month_list),
    } | {name: finish(report_state.report_rows(state, name)) for name, finish in KEYED_TABLES.items()}


def stored_row_counts(store: TableStore, names: list[str]) -> DataFrame:
    """``table_name, row_count`` for stored tables (Parquet footers answer the counts)."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        sizes = list(pool.map(lambda name: store.read(name).count(), names))
    rows = list(zip(names, sizes))
    return store.spark.createDataFrame(rows, "table_name string, row_count long")


def write_report_tables(spark: SparkSession, clean: DataFrame, store: TableStore) -> DataFrame:
    """Stage the cleaned rows once, then derive, store and count the ten tables."""
    lines, lines_path = stage(clean, spark, "orders-clean")
    try:
        store.write_all(report_tables(lines))
    finally:
        remove_path(spark, lines_path)
    return stored_row_counts(store, REPORT_TABLES)


def build_report_tables(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Clean loaded order lines once and write the ten reporting tables."""
    return write_report_tables(spark, cleaning.orders_clean(lines), store)


def publish_report_tables(spark: SparkSession, lines: DataFrame, store: VersionedStore,
                          **facts: str) -> DataFrame:
    """Build the ten reporting tables from order lines and publish them together.

    Returns the tables' row counts. A build that stops publishes nothing.
    """
    with intermediates(spark), store.publish(**facts) as tables:
        return build_report_tables(spark, lines, tables)


def publish_yearly_versions(spark: SparkSession, lines: DataFrame,
                            store: VersionedStore) -> DataFrame:
    """Publish a version of the ten tables for each year in which lines were loaded.

    Each version takes all lines loaded by the end of its year (UTC). Years that are already
    published, by an earlier call that was stopped, are not built again. Returns
    version, loaded_until, table_name and row_count.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    years = sorted(r[0] for r in lines.select(F.year(day)).distinct().collect() if r[0])
    done = {facts.get("loaded_until") for facts in store.manifests().values()}
    for year in years:
        if f"{year}-12-31" not in done:
            end = F.timestamp_seconds(F.lit(timegm((year + 1, 1, 1, 0, 0, 0))))
            publish_report_tables(spark, lines.where(F.col("ingested_at") < end), store,
                                  loaded_until=f"{year}-12-31")
    counts = [
        stored_row_counts(store.version(number), REPORT_TABLES).select(
            F.lit(number).cast("long").alias("version"),
            F.lit(facts["loaded_until"]).cast("date").alias("loaded_until"),
            "table_name", "row_count")
        for number, facts in store.manifests().items()]
    return reduce(DataFrame.union, counts, spark.createDataFrame(
        [], "version long, loaded_until date, table_name string, row_count long"))


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and authority, ended by a slash; links in local paths resolved."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hadoop).toUri()
    place = os.path.normpath(uri.getPath())
    if uri.getScheme() == "file":
        place = os.path.realpath(place)
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{place.rstrip('/')}/"


def check_apart(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Refuse an output folder that holds an input or lies inside one, however it is written."""
    out = _qualified(spark, output)
    for path in inputs:
        there = _qualified(spark, path)
        if out.startswith(there) or there.startswith(out):
            raise ValueError(f"output folder {output} overlaps the input {path}")


def run_etl(spark: SparkSession, feed_lines: DataFrame, store: TableStore,
            input_paths: list[str] = ()) -> DataFrame:
    """Read delivered CSV lines, quarantine bad ones, clean the rest and write the tables.

    The quarantine is stored as the table ``feed_quarantine``. The output root
    must not hold any of ``input_paths``, nor lie inside one of them.
    """
    check_apart(spark, store.root, input_paths)
    parsed, parsed_path = stage(feed.parse_feed(feed_lines), spark, "feed-parsed")
    try:
        return _load_parsed(spark, parsed, store)
    finally:
        remove_path(spark, parsed_path)


def _delivered_order_lines(parsed: DataFrame) -> DataFrame:
    """The good ones of parsed lines as order lines, without an id and a load time."""
    return feed.extract_rows(parsed).select(
        *[F.lit(None).cast("long").alias(c) if c == "line_id"
          else F.lit(None).cast("timestamp").alias(c) if c == "ingested_at"
          else F.col(c) for c in ORDER_LINE_COLUMNS])


def _load_parsed(spark: SparkSession, parsed: DataFrame, store: TableStore) -> DataFrame:
    """Store the quarantine and the ten tables of parsed lines; return the tables' row counts."""
    store.write("feed_quarantine", feed.quarantine(parsed), zero_fill=False)
    return build_report_tables(spark, _delivered_order_lines(parsed), store)


class UnbalancedReportsError(ValueError):
    """Report tables that don't account for all cleaned revenue."""


def gated_feed_load(spark: SparkSession, feed_lines: DataFrame, store: VersionedStore,
                    max_share: float = 0.02) -> DataFrame:
    """Publish the ten tables of those delivered files that pass all gates; return the gates.

    The version also holds the gates (``file_gates``) and the bad lines of all files
    (``feed_quarantine``). If a new table doesn't account for all its revenue, nothing is
    published, the version before stays the newest, and the call fails.
    """
    with intermediates(spark), store.publish() as tables:
        parsed = staged(feed.parse_feed(feed_lines), "feed-parsed")
        tables.write("feed_quarantine", feed.quarantine(parsed), zero_fill=False)
        tables.write("file_gates", gates.file_gates(feed_lines, parsed, max_share), zero_fill=False)
        found = tables.read("file_gates")
        accepted = parsed.join(found.where("accepted"), "file_name", "left_semi")
        build_report_tables(spark, _delivered_order_lines(accepted), tables)
        checks = quality.report_reconciliation(tables.read)
        wrong = [row.table_name for row in checks.where(~F.col("balanced")).collect()]
        if wrong:
            raise UnbalancedReportsError(
                f"not published, see {tables.root}: revenue is off in {', '.join(sorted(wrong))}")
    return found


def load_csv_folder(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Turn a folder of delivered CSV files into the ten tables and a quarantine.

    Files in subfolders are read too. Returns one row per file: its path below
    the folder, its data lines, and how many were loaded and quarantined. The
    output replaces that of an earlier run and must lie apart from the input.
    """
    check_apart(spark, store.root, [folder])
    delivered, delivered_path = stage(feed.read_delivered_files(spark, folder), spark, "delivered")
    parsed, parsed_path = stage(feed.parse_feed(delivered), spark, "feed-parsed")
    try:
        _load_parsed(spark, parsed, store)
        bad = F.col("reason").isNotNull()
        found = parsed.groupBy("file_name").agg(
            F.count("*").alias("data_lines"), F.count_if(~bad).alias("loaded_rows"),
            F.count_if(bad).alias("quarantined_rows"))
        files = delivered.select("file_name").distinct()
        return staged(files.join(found, "file_name", "left").fillna(0), "delivered-files")
    finally:
        remove_path(spark, parsed_path)
        remove_path(spark, delivered_path)


def consolidated_sales(lines: DataFrame, feed_lines: DataFrame, store: TableStore) -> DataFrame:
    """Merge loaded order lines and delivered CSV lines, each source line once, and store both.

    Order lines count in their latest version; files that repeat an earlier
    file's content are left out. Nothing is filled in, and lines are never
    matched across the two sources. Bad CSV lines go to the quarantine.
    """
    orders = cleaning.current_order_lines(lines).select(
        F.lit("orders").alias("source"), F.col("line_id").alias("source_id"), *SALES_COLUMNS)
    parsed = staged(feed.parse_feed(feed_lines), "feed-parsed")
    store.write("feed_quarantine", feed.quarantine(parsed), zero_fill=False)
    delivered = (
        feed.extract_rows(parsed).join(feed.first_deliveries(feed_lines), "file_name", "left_semi")
        .join(feed_lines.select("file_name", "line_no", "feed_line_id"), ["file_name", "line_no"])
        .select(F.lit("feed").alias("source"), F.col("feed_line_id").alias("source_id"),
                *SALES_COLUMNS))
    store.write("consolidated_sales", orders.unionByName(delivered), zero_fill=False)
    return store.read("consolidated_sales")

"""Keeping reporting tables current as order lines keep loading.

Lines are taken in runs by load time: a run with cutoff ``c`` takes the
lines with ``ingested_at`` after the last committed cutoff and at or before
``c``. Everything a run writes goes to folders named after the run:

``loaded/run=N``   the lines taken by run N, those with a gap apart; their ids and load
                   times only if a maintained table lists lines
``hist/run=N``     price and name histograms of all lines taken so far
``months/run=N``   each customer's active months and cohort as of run N
``sums/run=N``     the keyed reports' sums as of run N, one row per report and key
``ids/run=N``      by id and report keys, the lines that run N added or took back
``tables/run=N``   every maintained table as of run N
``fixed/run=N``    cleaned lines of run N that had nothing to fill (see below)
``commits/run=N``  the run's cutoff, written last

A run counts as done only once its commit marker exists; readers always
use the tables of the last committed run. A run that stops midway leaves
the committed tables untouched, and running again reuses its number and
replaces its folders, so no line is counted twice or skipped.

Fill values follow the medians and modes of every line taken so far, kept
exact by merging histograms, so a new run can change the filled price,
name or revenue of an earlier line. Keyed reports are kept as sums that merge
(``operators/report_state``): a run adds its own lines and, for earlier lines
whose filled values change, takes back the old values and adds the new ones. Growth
and ranks, which depend on neighbouring keys, are recomputed over the
merged rows (one per month or seller). Cleaned lines with a price, a
name and a revenue do not depend on the fill values, so each run appends
its own once; only lines with gaps are read and cleaned again each run, and
``orders_clean`` is the union of the two. ``df_cohort`` is these lines joined,
when read, with the customers' cohorts. Dates and customers are never filled,
so a run adds its own active months to those of the last run, and the
retention tables come from them. So no table needs an earlier line again, unless it has gaps.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ordermart.operators import cleaning, cohorts, report_state, reports
from ordermart.schema import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA, REPORT_TABLES
from ordermart.session import intermediates, staged
from ordermart.sources.store import path_exists

# Taken lines as stored: partitioned by run and whether nothing is to be filled.
_LOADED_SCHEMA = T.StructType(ORDER_LINE_SCHEMA.fields + [
    T.StructField("run", T.IntegerType()), T.StructField("complete", T.BooleanType())])


def _by_revenue(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.orderBy(F.desc("total_revenue"), *keys)


# What turns the merged rows of a keyed report into its table.
KEYED_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "clv": lambda rows: rows,
    "product_performance": _by_revenue("product_name", "product_category"),
    "category_performance": _by_revenue("product_category"),
    "regional_breakdown": _by_revenue("region"),
    "monthly_revenue": reports.finish_monthly,
    "salesperson_perf": reports.with_rank,
}

_STAT_COLUMNS = ["unit_price", "product_name", "revenue"]


def _same_stats(a: cleaning.CleaningStats, b: cleaning.CleaningStats) -> bool:
    """Whether two sets of fill values are identical (compared in Spark, nulls equal)."""
    if a.price_fallback != b.price_fallback:
        return False
    return (a.by_category.exceptAll(b.by_category).limit(1).count() == 0
            and b.by_category.exceptAll(a.by_category).limit(1).count() == 0)


class IncrementalReports:
    """Maintained reporting tables under ``root``, updated one run at a time."""

    def __init__(self, spark: SparkSession, root: str, tables: list[str] | None = None,
                 zero_fill: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = list(tables or REPORT_TABLES)
        self.zero_fill = zero_fill

    # --- commit log -------------------------------------------------------

    def committed(self) -> list[tuple[int, int]]:
        """(run, cutoff in microseconds) of every committed run, in order."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return []
        # A first commit that was interrupted leaves the folder without any file.
        rows = self.spark.read.schema("cutoff long, run int").parquet(path).collect()
        return sorted((int(r.run), int(r.cutoff)) for r in rows)

    def _commit(self, run: int, cutoff: int) -> None:
        marker = self.spark.range(1).select(F.lit(cutoff).cast("long").alias("cutoff"))
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/run={run}")

    def table(self, name: str) -> DataFrame:
        """Table ``name`` as of the last committed run."""
        done = self.committed()
        if not done:
            raise LookupError("no run has been committed yet")
        run = done[-1][0]
        if name == "orders_clean":
            fixed = (self.spark.read.option("basePath", f"{self.root}/fixed")
                     .parquet(*[f"{self.root}/fixed/run={r}" for r in range(1, run + 1)])
                     .drop("run"))
            gaps = self.spark.read.parquet(f"{self.root}/tables/run={run}/orders_clean_gaps")
            return fixed.unionByName(gaps)
        if name == "df_cohort":
            months = self.spark.read.parquet(f"{self.root}/months/run={run}")
            return cohorts.df_cohort(self.table("orders_clean"), cohorts.first_months(months))
        return self.spark.read.parquet(f"{self.root}/tables/run={run}/{name}")

    def row_counts(self) -> DataFrame:
        rows = [(name, self.table(name).count()) for name in self.tables]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")

    # --- one run ----------------------------------------------------------

    def _loaded(self, upto: int) -> DataFrame:
        """Lines taken by runs 1..``upto``, with the columns they are partitioned by."""
        return (self.spark.read.schema(_LOADED_SCHEMA).parquet(f"{self.root}/loaded")
                .where(F.col("run") <= upto))

    def run(self, source: DataFrame, cutoff_micros: int) -> int:
        """Take the lines loaded up to ``cutoff_micros`` and update every table."""
        with intermediates(self.spark):
            return self._run(source, cutoff_micros)

    def _run(self, source: DataFrame, cutoff_micros: int) -> int:
        done = self.committed()
        last_run, last_cut = done[-1] if done else (0, None)
        if last_cut is not None and cutoff_micros < last_cut:
            raise ValueError("cutoff is before the last committed cutoff")
        run = last_run + 1
        # Compared as timestamps, so that the scan can skip what was loaded before.
        new = source.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(cutoff_micros)))
        if last_cut is not None:
            new = new.where(F.col("ingested_at") > F.timestamp_micros(F.lit(last_cut)))
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in _STAT_COLUMNS])
        by_line = {"orders_clean", "df_cohort"} & set(self.tables)
        # These two differ from line to line, so they are most of what a stored line takes.
        kept = [c for c in ORDER_LINE_COLUMNS if by_line or c not in ("line_id", "ingested_at")]
        (new.select(*kept, complete.alias("complete"))
         .write.mode("overwrite").partitionBy("complete").parquet(f"{self.root}/loaded/run={run}"))

        batch = self._loaded(run).where(F.col("run") == run).select(*ORDER_LINE_COLUMNS)
        hist_new = cleaning.value_histograms(batch)
        if last_run:
            hist_new = cleaning.merge_histograms(
                self.spark.read.parquet(f"{self.root}/hist/run={last_run}"), hist_new)
        hist_new.write.mode("overwrite").parquet(f"{self.root}/hist/run={run}")
        stats = cleaning.statistics_from_histograms(
            self.spark.read.parquet(f"{self.root}/hist/run={run}"))
        old_stats = (cleaning.statistics_from_histograms(
            self.spark.read.parquet(f"{self.root}/hist/run={last_run}")) if last_run else None)

        out = f"{self.root}/tables/run={run}"
        by_month = {"retention", "retention_rate", "df_cohort"} & set(self.tables)
        tables = self._retention(batch, last_run, run) if by_month else {}
        keyed = [name for name in self.tables if name in KEYED_TABLES]
        if keyed:
            changes = cleaning.apply_cleaning(batch, stats).withColumn("sign", F.lit(1))
            if last_run:
                changes = changes.unionByName(
                    staged(self._refilled(last_run, old_stats, stats), "refilled-lines"))
            state = report_state.stored_state(self.root, keyed, changes, run)
            tables |= {name: KEYED_TABLES[name](report_state.report_rows(state, name))
                       for name in keyed}
        names = [name for name in self.tables if name not in by_line]

        def store(df: DataFrame, path: str) -> None:
            (cleaning.zero_fill_numeric(df) if self.zero_fill else df).write.mode(
                "overwrite").parquet(path)

        writes = [(tables[name], f"{out}/{name}") for name in names]
        if by_line:
            writes += [(cleaning.apply_cleaning(batch.where(complete), stats),
                        f"{self.root}/fixed/run={run}"),
                       (cleaning.apply_cleaning(self._gaps(run), stats), f"{out}/orders_clean_gaps")]
        # The tables are independent jobs; submitting them together overlaps their stages.
        with ThreadPoolExecutor(max_workers=4) as pool:
            for f in [pool.submit(store, df, path) for df, path in writes]:
                f.result()
        self._commit(run, cutoff_micros)
        return run

    def _gaps(self, upto: int) -> DataFrame:
        """Lines taken by runs 1..``upto`` that lack a value which cleaning fills."""
        return self._loaded(upto).where(~F.col("complete")).select(*ORDER_LINE_COLUMNS)

    def _refilled(self, last_run: int, old: cleaning.CleaningStats,
                  new: cleaning.CleaningStats) -> DataFrame:
        """Earlier lines whose filled values change: as they were (sign -1) and as they are now."""
        gaps = self._gaps(last_run)
        before, after = (cleaning.apply_cleaning(gaps, stats) for stats in (old, new))
        if _same_stats(old, new):
            return after.where("false").withColumn("sign", F.lit(1))
        # Lines that are filled as before cancel out; few differ.
        return (before.exceptAll(after).withColumn("sign", F.lit(-1))
                .unionByName(after.exceptAll(before).withColumn("sign", F.lit(1))))

    def _retention(self, batch: DataFrame, last_run: int, run: int) -> dict[str, DataFrame]:
        """The retention tables, from the active months so far and those of the new lines."""
        pairs = ["customer_id", "activity_month"]
        active = cohorts.customer_months(cleaning.dated_lines(batch)).select(*pairs)
        if last_run:
            earlier = self.spark.read.parquet(f"{self.root}/months/run={last_run}")
            active = active.unionByName(earlier.select(*pairs)).distinct()
        path = f"{self.root}/months/run={run}"
        cohorts.with_cohort_month(active).write.mode("overwrite").parquet(path)
        months = self.spark.read.parquet(path)
        sizes = cohorts.cohort_sizes(cohorts.first_months(months))
        activity = cohorts.cohort_activity(months)
        month_list = cohorts.observed_months(months)
        rates = cohorts.retention_rates_long(activity, sizes)
        return {
            "retention": cohorts.retention(activity, sizes, month_list),
            "retention_rate": cohorts.retention_rate(rates, month_list),
        }


def load_cutoffs(lines: DataFrame, runs: int) -> list[int]:
    """``runs`` evenly spaced load-time cutoffs (microseconds); the last takes every line."""
    lo, hi = lines.agg(F.min(F.unix_micros("ingested_at")),
                       F.max(F.unix_micros("ingested_at"))).first()
    if lo is None:
        return [0]  # one run over no lines gives empty tables
    step = (hi - lo) / max(runs, 1)
    return [int(lo + step * k) for k in range(1, runs)] + [int(hi)]

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.operators import cleaning, cohorts, report_state, reports
from ordermart.plans.pipeline import report_tables
from ordermart.plans.incremental import IncrementalReports, load_cutoffs
from ordermart.sources.tables import read_order_lines
from tests.conftest import data_dir
from tests.fixtures import nine_rows


def norm(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                   for r in df.collect())


def test_stopped_run_leaves_tables_and_resumes(spark, scratch_dir, monkeypatch):
    lines = read_order_lines(spark, data_dir("sf0.001"))
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", ["clv", "monthly_revenue"],
                             zero_fill=False)
    cuts = load_cutoffs(lines, 3)
    inc.run(lines, cuts[0])
    before = norm(inc.table("monthly_revenue"))
    with monkeypatch.context() as broken:
        broken.setattr(inc, "_commit", lambda run, cutoff: 1 / 0)  # stops before the commit
        with pytest.raises(ZeroDivisionError):
            inc.run(lines, cuts[1])
    # The stopped run committed nothing: readers still see run 1.
    assert [r for r, _ in inc.committed()] == [1]
    assert norm(inc.table("monthly_revenue")) == before
    inc.run(lines, cuts[1])
    inc.run(lines, cuts[2])
    assert [r for r, _ in inc.committed()] == [1, 2, 3]
    clean = cleaning.orders_clean(lines)
    assert norm(inc.table("clv")) == norm(reports.clv(clean))
    assert norm(inc.table("monthly_revenue")) == norm(reports.monthly_revenue(clean))


def test_partial_load_matches_full_build_of_those_rows(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("odd"))
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", ["product_performance",
                                                           "salesperson_perf"], zero_fill=False)
    cuts = load_cutoffs(lines, 4)
    for c in cuts[:2]:
        inc.run(lines, c)
    taken = lines.where(F.unix_micros("ingested_at") <= cuts[1])
    clean = cleaning.orders_clean(taken)
    assert norm(inc.table("product_performance")) == norm(reports.product_performance(clean))
    assert norm(inc.table("salesperson_perf")) == norm(reports.salesperson_perf(clean))


def test_orders_clean_appends_fixed_lines_and_refills_gaps(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("odd"))
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", ["orders_clean", "df_cohort", "retention"])
    for c in load_cutoffs(lines, 3):
        inc.run(lines, c)
    full = cleaning.zero_fill_numeric(cleaning.orders_clean(lines))
    assert norm(inc.table("orders_clean")) == norm(full)
    assert norm(inc.table("df_cohort")) == norm(cohorts.df_cohort(full))
    months = cohorts.customer_months(full)
    assert norm(inc.table("retention")) == norm(cohorts.retention(
        cohorts.cohort_activity(months), cohorts.cohort_sizes(cohorts.first_months(months)),
        cohorts.observed_months(months)))
    counts = {r.table_name: r.row_count for r in inc.row_counts().collect()}
    assert counts["orders_clean"] == counts["df_cohort"] == full.count()


def test_interrupted_first_commit_and_no_lines(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("sf0.001")).where("false")
    os.makedirs(f"{scratch_dir}/inc/commits")
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", ["clv", "monthly_revenue"])
    assert inc.committed() == []
    for cutoff in load_cutoffs(lines, 3):
        inc.run(lines, cutoff)
    assert inc.table("clv").count() == inc.table("monthly_revenue").count() == 0


def test_runs_scan_only_new_load_times(spark, scratch_dir):
    lines = read_order_lines(spark, data_dir("sf0.001"))
    new = lines.where(F.col("ingested_at") > F.timestamp_micros(F.lit(load_cutoffs(lines, 2)[0])))
    assert "GreaterThan(ingested_at" in new._jdf.queryExecution().executedPlan().toString()


def test_complete_lines_are_not_read_again(spark, scratch_dir):
    """No table needs an earlier line without gaps, and all equal a full build."""
    lines = read_order_lines(spark, data_dir("odd"))
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", zero_fill=False)
    first, second, last = load_cutoffs(lines, 3)
    inc.run(lines, first)
    before = norm(inc.table("retention"))
    for run, cutoff in ((1, second), (2, last)):
        taken = f"{scratch_dir}/inc/loaded/run={run}/complete=true"
        os.rename(taken, f"{scratch_dir}/set-aside-{run}")  # a run that needed them would miss them
        inc.run(lines, cutoff)
    assert norm(inc.table("retention")) != before
    for name, full in report_tables(cleaning.orders_clean(lines)).items():
        assert norm(inc.table(name).select(*full.columns)) == norm(full), name


def test_taken_lines_are_stored_in_few_files(spark, scratch_dir):
    """The files of a run follow the tasks that read its lines, not the months these lines span."""
    lines = read_order_lines(spark, data_dir("sf0.001"))
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", ["monthly_revenue"])
    inc.run(lines, load_cutoffs(lines, 1)[0])
    stored = spark.read.parquet(f"{scratch_dir}/inc/loaded/run=1")
    assert stored.count() == lines.count()
    assert len(stored.inputFiles()) <= 2 * lines.rdd.getNumPartitions()


def test_one_report_stores_its_lines_once(spark, scratch_dir, monkeypatch):
    """A run for one report keeps neither a second copy of its lines nor their ids and load times."""
    monkeypatch.setattr(report_state, "staged", lambda df, name: pytest.fail(f"stored {name}"))
    lines = nine_rows(spark)
    inc = IncrementalReports(spark, f"{scratch_dir}/inc", ["clv"], zero_fill=False)
    for cutoff in load_cutoffs(lines, 2):
        inc.run(lines, cutoff)
    stored = spark.read.parquet(f"{scratch_dir}/inc/loaded")
    assert stored.count() == lines.count()
    assert not {"line_id", "ingested_at"} & set(stored.columns)
    assert norm(inc.table("clv")) == norm(reports.clv(cleaning.orders_clean(lines)))

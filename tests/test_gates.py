"""Delivered files behind gates: what is measured, loaded, held back and published."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.plans import pipeline
from ordermart.schema import REPORT_TABLES, SALES_COLUMNS
from ordermart.sources.store import TableStore, VersionedStore

HEADER = ",".join(SALES_COLUMNS)


def sale(n, name="Kite", price="2.00"):
    return f"O{n},2024-01-02,C-{n % 3},Toys,{name},1,{price},2.00,East,Ann"


def deliveries(spark, files):
    lines = [(name, k + 1, line) for name, text in files.items() for k, line in enumerate(text)]
    return spark.createDataFrame([(i, *line) for i, line in enumerate(lines)],
                                 "feed_line_id long, file_name string, line_no long, line string")


# Made-up deliveries; each file but the first, the last and the empty one fails one gate.
FILES = {
    "good.csv": [HEADER, *map(sale, range(50)), ""],
    "short.csv": [HEADER.replace(",region,salesperson", ""), "O1,2024-01-02,C-1,Toys,Kite,1,2,2"],
    "broken.csv": [HEADER, *map(sale, range(8)), sale(8, price="two"), "O9"],
    "gaps.csv": [HEADER, *map(sale, range(100, 130)), sale(130, name="NA")],
    "again.csv": [HEADER, *map(sale, range(50)), ""],
    "empty.csv": [HEADER],
    "limit.csv": [HEADER, *map(sale, range(200, 249)), sale(249, name="")],
}


def test_gates_decide_what_is_loaded(spark, scratch_dir):
    lines = deliveries(spark, FILES)
    store = VersionedStore(spark, f"{scratch_dir}/gated")
    rows = pipeline.gated_feed_load(spark, lines, store).collect()
    assert len(rows) == 4 * len(FILES)
    failed = {(r.file_name, r.gate): round(r.measured, 6) for r in rows if not r.passed}
    assert failed == {("short.csv", "missing_columns"): 2, ("short.csv", "bad_lines"): 1,
                      ("broken.csv", "bad_lines"): 0.2, ("gaps.csv", "missing_values"): 0.032258,
                      ("again.csv", "resent"): 1}
    accepted = {r.file_name for r in rows if r.accepted}
    assert accepted == {"good.csv", "empty.csv", "limit.csv"}
    published = store.version()
    assert {(r.file_name, r.line_no) for r in published.read("feed_quarantine").collect()} == {
        ("short.csv", 2), ("broken.csv", 10), ("broken.csv", 11)}
    plain = TableStore(spark, f"{scratch_dir}/plain")
    pipeline.run_etl(spark, lines.where(F.col("file_name").isin(*accepted)), plain)
    for name in REPORT_TABLES:
        assert Counter(map(str, published.read(name).collect())) == Counter(
            map(str, plain.read(name).collect())), name


def test_files_that_all_fail(spark, scratch_dir):
    # A file without a header lacks every column.
    lines = deliveries(spark, {"a.csv": [sale(1)]}).withColumn("line_no", F.lit(2).cast("long"))
    store = VersionedStore(spark, scratch_dir)
    gates = {r.gate: r.measured for r in pipeline.gated_feed_load(spark, lines, store).collect()}
    assert gates == {"missing_columns": 10, "bad_lines": 1, "missing_values": 0, "resent": 0}
    assert store.version().read("orders_clean").count() == 0

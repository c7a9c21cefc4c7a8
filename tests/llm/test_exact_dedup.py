import hashlib
import re

from pyspark.sql import functions as F

from ordermart.llm import exact_dedup
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, text_sha256 string"


def expected(rows):
    """By definition: group texts without white space, longest original first, then smallest id."""
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc, text or ""))
    out = {}
    for squeezed, own in groups.items():
        keep = min(own, key=lambda r: (-len(r[1]), r[0]))[0]
        for doc, _ in own:
            out[doc] = (keep, len(own), doc == keep, hashlib.sha256(squeezed.encode()).hexdigest())
    return out


def test_matches_definition_on_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected(
        docs.select("doc_id", "text").collect())


def test_odd_rows(spark):
    rows = [(5, "a b", "x"), (3, "ab", "x"), (4, " a b", None), (9, "a\tb ", None), (1, None, None),
            (2, "", None), (6, "  \n", None), (7, "Ab", None), (8, "a b", None),
            (10, "w " * 30_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {d: (r.keep_id, r.group_size, r.kept, r.text_sha256) for d, r in got.items()} == expected(
        [r[:2] for r in rows])
    assert got[4].kept and got[9].keep_id == 4 and got[6].kept


def test_drop_keeps_columns_and_one_row_per_text(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (None, "c", "z"), (None, "c", "z")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "text_sha256"]
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "a b", "x"), (None, "c", "z")]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_runs_merge_to_one_entry_per_text(spark):
    entries = spark.range(0, 10_000, 1, 50).select(
        (F.col("id") % 3).cast("string").cast("binary").alias("digest"),
        F.struct(F.lit(0).alias("less"), "id").alias("best"))
    merged = exact_dedup.merge_runs(entries, runs=16, fan_in=4).collect()
    assert sorted((r["best"]["id"], r["size"]) for r in merged) == [(0, 3334), (1, 3333), (2, 3333)]

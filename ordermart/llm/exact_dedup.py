"""Exact duplicates by a tree of merged digest runs.

Every task turns its documents into a run of text digests. Runs are then
merged in rounds, ``fan_in`` of them at a time, until one is left. A merge
keeps one entry per text: how many rows had it and the best of them. Each
round is an aggregation on (run, digest), so a run is spread over all tasks
and a text that a third of all rows share shrinks to one entry per run before
it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import rows_of
from ordermart.session import staged

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """One row per text: its digest, its number of rows and its best row.

    ``entries`` holds (digest, best); of equal digests the smallest ``best``
    stays at every level.
    """
    level = entries.select(
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"), "digest", "best",
        F.lit(1).cast("long").alias("size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest")
            .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
    return level.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For every row of ``docs``, the document that stays for its text.

    Texts are equal when they match after white space is deleted. Of equal
    texts the longest original stays, then the smallest id (a null id is the
    smallest). Returns ``id_col``, keep_id, group_size, kept, text_sha256 and
    text_chars. Null and empty texts form one group. Rows that repeat both id
    and text are counted in group_size and share one verdict. An empty table
    gives an empty result.
    """
    text = F.col(text_col)
    digests = staged(docs.select(
        F.col(id_col).alias("id"), F.unhex(text_digest(text)).alias("digest"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("chars")), "text-digests")
    best = F.struct((-F.col("chars")).alias("less"), F.col("id"))
    merged = merge_runs(digests.select("digest", best.alias("best")), runs, fan_in)
    repeated = staged(merged.where("size > 1"), "repeated-texts")
    own = digests["chars"] == -F.col("best.less")
    return digests.join(repeated, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (own & F.col("id").eqNullSafe(F.col("best.id")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("chars").alias("text_chars"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    text = F.col(text_col)
    return rows_of(docs, kept, {
        id_col: F.col(id_col), "text_sha256": text_digest(text),
        "text_chars": F.coalesce(F.char_length(text), F.lit(0))})

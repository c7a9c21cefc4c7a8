"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and is written
as Parquet before the next one starts, so a lost executor never costs more
than a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import exact_dedup, mixing, near_dup, quality, queries
from ordermart.llm.tables import read_table
from ordermart.session import intermediates, remove_path, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= queries.GOOD_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each class of near duplicates."""
    return near_dup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix uses, each as often as it uses them.

    A document's copies stand apart, so that they don't meet in one sequence.
    """
    mixed = mixing.mix_sources(docs, queries.source_levels(), queries.MIX_WEIGHTS)
    return (mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .sortWithinPartitions("copy").select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return queries.packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables.

    What a stage read or made on its way is removed once its result is stored.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with intermediates(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if last:
            remove_path(spark, last)
        last = path
    return docs

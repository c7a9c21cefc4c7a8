"""The text operators applied to a folder of tables, with production settings.

Each function takes the session and the folder and returns the operator's
result over the whole table.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    chat, exact_dedup, infill, language, licenses, mixing, near_dup, near_vectors, nearest,
    packing, quality, token_counts)
from ordermart.llm.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"  # the same vocabulary with its special tokens
PIECES_FILE = "piece_bpe_32k.model"
#: Target shares of the mix; whatever isn't named weighs 1.
MIX_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
GOOD_QUALITY = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_remainder(id_col: str, parts: int) -> Column:
    """A fixed split of the documents: CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, once per participant as the assistant."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document under the unigram vocabulary."""
    pieces = token_counts.read_pieces(tokenizer_file(PIECES_FILE))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.token_count(pieces, F.col("text")).alias("n_tokens"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; one fifth of the ids is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = quality.fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents, with their families."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one quarter of the ids is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.fit_language_model(
        docs.where(~held_out), language.read_vocabulary(tokenizer_file(PIECES_FILE)))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.predicted_language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near duplicates and its number of links."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of at most 1024 tokens of the byte-level vocabulary."""
    with open(tokenizer_file(RANKS_FILE), "rb") as file:
        ranks = file.read()
    with open(tokenizer_file(TOKENIZER_FILE), encoding="utf-8") as file:
        special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    return packing.pack_documents(docs, ranks, special=special)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def source_levels() -> dict[str, Column]:
    """The mix's tree over documents: four domains that share out the sources, languages, sources."""
    domain = F.concat(F.lit("domain"), F.crc32("source") % 4)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the mix uses and how often, as many tokens as there are."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, source_levels(), MIX_WEIGHTS)
    return mixed.select("doc.doc_id", "domain", "lang", "source", "tokens", "copies")


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by digests of the example and of its text."""
    docs = read_table(spark, folder, "documents")
    made = docs.select("doc_id", infill.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    return made.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("made.output"), F.col("made.form")), 256)
        .alias("restored_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding, its links to others of its label and its group of linked ones."""
    return near_vectors.near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), within="label")

"""Near duplicates: a Jaccard self-join on word n-grams by MinHash banding.

1. Each text becomes its set of hashed word n-grams and a MinHash signature,
   cut into bands. Texts with equal sets are one entry from here on.
2. Entries are shuffled on their band hashes. Those that share a band compare
   sketches of their whole signatures, which drops nearly all pairs that met by
   chance; the connected components of what is left bring every candidate pair
   together without listing pairs.
3. Within a component the full n-gram sets are compared, in blocks of bounded
   size, as products of 0/1 matrices. Only sums per text leave a task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.components import connected_components
from ordermart.llm.near_vectors import whole_groups
from ordermart.llm.tables import rows_of
from ordermart.session import staged

CACHED_WORDS = 200_000
BLOCK = 512
SKETCH_BLOCK = 2048
WORD = re.compile(r"\w+")
_codes: dict[str, int] = {}


def banding(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the longest rows that still reach ``recall``.

    A pair at the threshold shares a band with probability
    1 - (1 - threshold ** rows) ** bands.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        miss = 1 - threshold ** rows
        if miss == 1:
            break
        bands = 1 if miss <= 0 else math.ceil(math.log(1 - recall) / math.log(miss))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"recall {recall} at {threshold} needs more than {max_hashes} hashes")
    return best


def least_matches(hashes: int, threshold: float, miss: float) -> int:
    """The most equal hashes to ask for, so that a pair at the threshold has fewer with
    probability ``miss`` at most."""
    below = 0.0
    for equal in range(hashes + 1):
        below += math.comb(hashes, equal) * threshold ** equal * (1 - threshold) ** (hashes - equal)
        if below > miss:
            return equal
    return hashes


def _code(word: str) -> int:
    code = _codes.get(word)
    if code is None:
        if len(_codes) >= CACHED_WORDS:
            _codes.clear()
        raw = word.encode("utf-8", "replace")
        code = _codes[word] = int.from_bytes(blake2b(raw, digest_size=8).digest(), "little")
    return code


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct 32-bit hashes of a text's word n-grams.

    Words are runs of letters, digits and underscores in lower case. A text of
    fewer than ``n`` words has one n-gram, all its words; a text without words
    has none.
    """
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint32)
    codes = np.fromiter(map(_code, words), np.uint64, len(words))
    n = min(n, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ codes[k:len(codes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


@lru_cache
def _draws(hashes: int) -> np.ndarray:
    """An odd factor and a shift for each hash function."""
    draws = np.random.default_rng(11).integers(0, 1 << 32, (2, hashes, 1), np.uint64)
    draws[0] |= np.uint64(1)
    return draws.astype(np.uint32)


def signature(grams: np.ndarray, hashes: int) -> np.ndarray:
    """The set's MinHash signature: the lowest value of each hash function."""
    factors, shifts = _draws(hashes)
    lows = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(grams), 1024):
        hashed = grams[None, start:start + 1024] * factors
        hashed += shifts
        np.minimum(lows, hashed.min(axis=1), out=lows)
    return lows


def signature_bands(lows: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of a signature."""
    mixed = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for row in lows.reshape(bands, rows).T.astype(np.uint64):
        mixed = (mixed ^ row) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.astype(np.int64)


def signature_sketch(lows: np.ndarray) -> bytes:
    """One byte for each hash of a signature."""
    return ((lows * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def similar_groups(sketches: np.ndarray, least: int) -> np.ndarray:
    """For each sketch, the first one that it reaches over pairs with ``least`` equal bytes.

    A group grows from its first sketch, and only sketches that it hasn't taken in
    are compared again, so a group of close copies costs one pass.
    """
    root = np.arange(len(sketches))
    left = root.copy()
    while len(left) > 1:
        first, left = left[0], left[1:]
        new = np.array([first])
        while len(new) and len(left):
            step = max(1, (1 << 18) // len(left))
            some, new = new[:step], new[step:]
            equal = (sketches[some, None] == sketches[None, left]).sum(axis=2, dtype=np.int32)
            near = (equal >= least).any(axis=0)
            root[left[near]] = first
            new, left = np.concatenate([new, left[near]]), left[~near]
    return root


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]))
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    return shared


def compare_block(sets: list[np.ndarray], sides: np.ndarray, copies: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the documents linked to it and the first set of its linked group.

    ``sides`` is 0 throughout for a block compared with itself. Where two
    blocks meet they are 1 and 2, and only pairs across them count.
    """
    shared = shared_grams(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if sides.any():
        linked &= sides[:, None] != sides[None, :]
    links = linked @ copies
    root = np.arange(len(sets))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1))
        if (low == root).all():
            return links, root
        root = low


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``block`` value, from batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table["block"].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in zip([0, *cuts], cuts, strict=False):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest):
        yield rest


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n: int = 5, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """For every row of ``docs``, its class of near duplicates and its number of links.

    Two texts are linked when their sets of word ``n``-grams have a Jaccard
    similarity of at least ``threshold``; a pair at the threshold is found with
    probability ``recall``. Classes are the connected groups of linked texts,
    named by their smallest id. Returns ``id_col``, class_id, n_links (other
    documents linked to this one, exact copies included), kept (the class's
    representative) and text_hash.

    Texts without words (null and empty ones too) have no links and are classes
    of their own, as are all texts without a near duplicate. Rows that repeat
    both id and text share one result and count as copies of each other. An
    empty table gives an empty result.
    """
    # A tenth of the pairs that may be missed is left to the sketches.
    bands, rows = banding(threshold, recall + (1 - recall) / 10)
    least = least_matches(bands * rows, threshold, (1 - recall) / 10)
    id_type = docs.schema[id_col].dataType

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), n) for t in batch.column(2)]
            lows = [signature(s, bands * rows) if len(s) else None for s in sets]
            marks = [[] if s is None else signature_bands(s, bands, rows) for s in lows]
            sketches = [None if s is None else signature_sketch(s) for s in lows]
            digests = [blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(digests, pa.binary()),
                pa.array(marks, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "text_hash", "digest", "bands", "sketch", "grams"])

    fields = [("id", id_type), ("text_hash", T.LongType()), ("digest", T.BinaryType()),
              ("bands", T.ArrayType(T.LongType())), ("sketch", T.BinaryType()),
              ("grams", T.BinaryType())]
    sets = staged(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col))
        .mapInArrow(signed, T.StructType([T.StructField(*f) for f in fields])), "ngram-sets")

    # One node per distinct set: its first document's id, then the set's digest.
    texts = staged(
        sets.where("digest is not null").groupBy("digest")
        .agg(F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("copies"),
             F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.struct("first.id", "digest")), "distinct-sets")
    members = texts.select(F.explode("bands").alias("band"), "node")
    shared = staged(members.groupBy("band").agg(F.count("*").alias("members"))
                    .where("members > 1")
                    .select("band", F.ceil(F.col("members") / SKETCH_BLOCK).cast("int").alias("parts")),
                    "shared-bands")
    met = (
        members.join(shared, "band").join(texts.select("node", "sketch"), "node")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or part != other")  # two parts that meet also compare their own rows
        .select("band", F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high"), "node", "sketch"))
    keys = ["band", "low", "high"]

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, keys):
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8)
            sketches = sketches.reshape(len(table), -1)
            start = np.searchsorted(group, group)
            near = (sketches == sketches[start]).sum(axis=1) >= least
            root = np.where(near, start, np.arange(len(table)))
            # Where all are close to the first, or only two met, that settles it.
            sizes = np.searchsorted(group, group, side="right") - start
            for first in np.unique(start[~near & (sizes > 2)]):
                end = first + sizes[first]
                root[first:end] = first + similar_groups(sketches[first:end], least)
            joined = np.flatnonzero(root != np.arange(len(table)))
            if len(joined):
                node = table["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [node.take(joined), node.take(root[joined])], ["node", "leader"])

    node_type = texts.schema["node"].dataType
    edges = (met.repartition(*keys).sortWithinPartitions(*keys, "node")
             .mapInArrow(screened, T.StructType([
                 T.StructField("node", node_type), T.StructField("leader", node_type)])))
    found = connected_components(edges)

    candidates = found.union(found.select("leader", "leader").distinct())
    blocks = staged(candidates.groupBy("leader").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "component-sizes")
    candidates = (
        candidates.join(blocks, "leader").join(texts.drop("bands", "sketch"), "node")
        .withColumn("own", F.pmod(F.hash("node"), F.col("blocks"))))
    placed = (
        candidates.join(
            sets.select("digest", F.struct("id", "text_hash").alias("first"), "grams"),
            ["digest", "first"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
            "node", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
            .otherwise(2).alias("side"), "copies", "grams"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            group = group.combine_chunks()
            # A row that repeats both id and text comes more than once; its node counts once.
            codes = group["node_hash"].to_numpy()
            group = group.take(np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])))
            own = [np.frombuffer(g.as_buffer(), np.uint32) for g in group["grams"]]
            links, root = compare_block(
                own, group["side"].to_numpy(), group["copies"].to_numpy(), threshold)
            linked = np.flatnonzero(links)
            if len(linked):
                node = group["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [node.take(linked), node.take(root[linked]), pa.array(links[linked])],
                    ["node", "leader", "links"])

    ordered = (placed.withColumn("node_hash", F.xxhash64("node"))
               .repartition("block").sortWithinPartitions("block", "node"))
    verified = staged(ordered.mapInArrow(compared, T.StructType([
        T.StructField("node", node_type), T.StructField("leader", node_type),
        T.StructField("links", T.LongType())])), "verified-links")
    classes = connected_components(verified.where(F.col("node") > F.col("leader")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    verdicts = staged(
        texts.drop("bands", "sketch").join(links, "node", "left").join(classes, "node", "left")
        .where("copies > 1 or links is not null")
        .select("digest", "first",
                F.coalesce("leader", "node").getField("id").alias("class_id"),
                F.col("leader").isNull().alias("leads"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "near-duplicate-verdicts")
    alone = F.col("n_links").isNull()
    return (
        sets.select("id", "text_hash", "digest").join(verdicts, "digest", "left").select(
            F.col("id").alias(id_col),
            F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            (alone | (F.col("leads") & (F.struct("id", "text_hash") == F.col("first"))))
            .alias("kept"),
            "text_hash"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each class of near duplicates, all columns unchanged."""
    kept = near_duplicates(docs, id_col, text_col).where("kept")
    return rows_of(docs, kept, {id_col: F.col(id_col), "text_hash": F.xxhash64(text_col)})

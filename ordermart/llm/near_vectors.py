"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and
hashed to the nearest signed axis; two such hashes make a bucket of one table.
A vector lives in one bucket for each table and also visits the next likeliest
ones. Vectors that meet where one of them lives are compared in full. Pairs are
compared inside tasks, in blocks of bounded size, and only sums per vector leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.components import connected_components
from ordermart.llm.nearest import usable
from ordermart.session import staged

BLOCK = 1024
PAIRS = 1 << 16
LIKELY = 4  # axes for each hash that visits choose from
NOWHERE = np.iinfo(np.int64).max


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(n, width) / np.sqrt(width)


@lru_cache
def _signs(width: int, tables: int) -> np.ndarray:
    """Three rounds of sign flips for two hashes in each table."""
    return np.random.default_rng(13).choice([-1.0, 1.0], (tables, 2, 3, width))


def buckets(units: np.ndarray, tables: int, visits: int) -> np.ndarray:
    """For each unit vector and table, its own bucket and then the ``visits`` next likeliest."""
    width = max(8, 1 << (units.shape[1] - 1).bit_length())
    rows = np.zeros((len(units), width))
    rows[:, :units.shape[1]] = units
    out = np.zeros((len(units), tables, 1 + visits), np.int64)
    for table, both in enumerate(_signs(width, tables)):
        axes, short = [], []
        for flips in both:
            turned = rows
            for flip in flips:
                turned = hadamard(turned * flip)
            size = np.abs(turned)
            top = np.argsort(-size, axis=1, kind="stable")[:, :LIKELY]
            lengths = np.take_along_axis(size, top, 1)
            axes.append(2 * top + (np.take_along_axis(turned, top, 1) < 0))
            short.append((lengths[:, :1] - lengths) ** 2)
        code = axes[0][:, :, None] * (2 * width) + axes[1][:, None, :]
        loss = short[0][:, :, None] + short[1][:, None, :]
        order = np.argsort(loss.reshape(len(rows), -1), axis=1, kind="stable")[:, :1 + visits]
        out[:, table] = table * (2 * width) ** 2 + np.take_along_axis(
            code.reshape(len(rows), -1), order, 1)
    return out


def first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest bucket where one of two vectors lives and the other lives or visits."""
    at_b = np.where((a == b[:, :, :1]).any(axis=2), b[:, :, 0], NOWHERE)
    at_a = np.where((b == a[:, :, :1]).any(axis=2), a[:, :, 0], NOWHERE)
    return np.minimum(at_a, at_b).min(axis=1)


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each row's lowest known relative) after also linking rows ``a`` and ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def compare_blocks(group: np.ndarray, lives: np.ndarray, part: np.ndarray, across: np.ndarray,
                   bucket: np.ndarray, units: np.ndarray, codes: np.ndarray, copies: np.ndarray,
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the vectors linked to it that it first meets here, and its lowest relative.

    Rows of one ``group`` are neighbours, with those that live in the bucket first.
    Where ``across``, only pairs of different ``part`` count.
    """
    rows = np.arange(len(group))
    end = np.searchsorted(group, group, side="right")
    partners = np.where(lives, end - rows - 1, 0)
    before = np.concatenate([[0], np.cumsum(partners)])
    links, root = np.zeros(len(group), np.int64), rows.copy()
    start = 0
    while start < len(group):
        stop = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, side="right")) - 1)
        a = np.repeat(rows[start:stop], partners[start:stop])
        b = a + 1 + np.arange(len(a)) - np.repeat(before[start:stop] - before[start],
                                                  partners[start:stop])
        wanted = (part[a] != part[b]) | ~across[a]
        a, b = a[wanted], b[wanted]
        close = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
        a, b = a[close], b[close]
        root = join_groups(root, a, b)
        first = first_meeting(codes[a], codes[b]) == bucket[a]
        np.add.at(links, a[first], copies[b[first]])
        np.add.at(links, b[first], copies[a[first]])
        start = stop
    return links, root


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple]:
    """Tables that hold complete groups of rows with equal ``keys``, and the group of each row."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        new = np.zeros(len(table), bool)
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        cut = int(np.flatnonzero(new)[-1]) if new.any() else 0
        if cut:
            yield table.slice(0, cut).combine_chunks(), np.cumsum(new[:cut])
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.zeros(len(rest), np.int64)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def near_duplicate_vectors(vectors: DataFrame, within: str, threshold: float = 0.93,
                           id_col: str = "vec_id", vector_col: str = "embedding",
                           tables: int = 5, visits: int = 4) -> DataFrame:
    """For every row of ``vectors``, its links and its group of linked vectors.

    Two vectors are linked when their ``within`` columns are equal and not null and
    their cosine, in double precision, is at least ``threshold``. With the default
    tables and visits a pair of cosine 0.93 is found with probability 0.999, and
    closer ones more surely; every link reported is real. Returns ``id_col``,
    n_links (other rows linked to this one), component_id (the smallest id
    reachable by links) and kept (whether that is the row's own id).

    Rows without an id or ``within`` value, and vectors that are null, empty or
    zero or hold null or non-finite components, have no links and are groups of their
    own, as are vectors of different lengths for each other. Repeated rows count
    as linked copies and share one result. An empty table gives an empty result.
    """
    id_type = vectors.schema[id_col].dataType
    # Floats stay floats, which halves what is shuffled; comparisons are in double precision.
    packed_type = np.float32 if vectors.schema[vector_col].dataType.elementType == T.FloatType() else np.float64
    ready = usable(F.col(vector_col)) & F.col(within).isNotNull() & F.col(id_col).isNotNull()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            sizes = np.array([len(v) if v.is_valid else 0 for v in column], np.int64)
            starts = np.cumsum(sizes) - sizes
            flat = column.flatten().to_numpy(zero_copy_only=False)
            digests, packed, codes = ([None] * len(sizes) for _ in range(3))
            spaces = batch.column(1).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                own = flat[starts[rows][:, None] + np.arange(size)] + 0.0
                found = buckets(_units(own), tables, visits)
                for row, vector, code in zip(rows, own, found, strict=True):
                    packed[row], codes[row] = vector.astype(packed_type).tobytes(), code.ravel()
                    digests[row] = blake2b(packed[row] + int(spaces[row]).to_bytes(8, "little", signed=True),
                                           digest_size=16).digest()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()),
                 pa.array(packed, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
                ["id", "space", "digest", "vector", "buckets"])

    fields = [("id", id_type), ("space", T.LongType()), ("digest", T.BinaryType()),
              ("vector", T.BinaryType()), ("buckets", T.ArrayType(T.LongType()))]
    rows = staged(vectors.select(
        F.col(id_col).alias("id"), F.xxhash64(within, F.size(vector_col)).alias("space"),
        F.when(ready, F.col(vector_col).cast("array<double>")).alias("vector"))
        .mapInArrow(hashed, T.StructType([T.StructField(*f) for f in fields])), "hashed-vectors")

    # One node per distinct vector: its smallest id, then its digest.
    nodes = staged(
        rows.where("digest is not null").groupBy("digest", "space")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
             F.first("vector").alias("vector"), F.first("buckets").alias("buckets"))
        .select(F.struct("id", "digest").alias("node"), "space", "copies", "vector", "buckets"),
        "distinct-vectors")
    large = staged(
        nodes.select("space", F.explode("buckets").alias("bucket")).groupBy("space", "bucket")
        .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1"),
        "large-buckets")
    placed = (
        nodes.select("*", F.posexplode("buckets").alias("place", "bucket"))
        .join(large, ["space", "bucket"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("space", "bucket", F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high"), "part",
                (F.col("place") % (1 + visits) == 0).cast("int").alias("lives"),
                "node", "copies", "vector", "buckets"))
    keys = ["space", "bucket", "low", "high"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, keys):
            column = {c: table[c].to_numpy() for c in [*keys, "part", "lives", "copies"]}
            sizes = np.array([len(v) for v in table["vector"].to_pylist()])
            codes = table["buckets"].combine_chunks().flatten().to_numpy().reshape(
                len(table), tables, 1 + visits)
            links, root = np.zeros(len(table), np.int64), np.arange(len(table))
            for size in np.unique(sizes):  # a group's vectors all have one size
                at = np.flatnonzero(sizes == size)
                raw = b"".join(table["vector"].take(pa.array(at)).to_pylist())
                links[at], own = compare_blocks(
                    group[at], column["lives"][at] == 1, column["part"][at],
                    (column["low"] != column["high"])[at], column["bucket"][at],
                    _units(np.frombuffer(raw, packed_type).astype(np.float64).reshape(len(at), -1)), codes[at],
                    column["copies"][at], threshold)
                root[at] = at[own]
            linked = np.flatnonzero((links > 0) | (root != np.arange(len(table))))
            if len(linked):
                node = table["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [node.take(linked), node.take(root[linked]), pa.array(links[linked])],
                    ["node", "relative", "links"])

    node_type = nodes.schema["node"].dataType
    found = staged(
        placed.repartition(*keys).sortWithinPartitions(*keys, F.desc("lives"))
        .mapInArrow(compared, T.StructType([
            T.StructField("node", node_type), T.StructField("relative", node_type),
            T.StructField("links", T.LongType())])), "vector-links")
    groups = connected_components(found.where("node != relative").select(
        F.greatest("node", "relative").alias("node"), F.least("node", "relative").alias("leader")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    verdicts = staged(
        nodes.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
        .select("node.digest", F.coalesce("leader", "node")["id"].alias("component_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "vector-verdicts")
    return (
        rows.select("id", "digest").join(verdicts, "digest", "left").select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))

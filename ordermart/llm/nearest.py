"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

A tree splits its vectors by their distance to a vantage point. A search
skips a side when the triangle inequality shows that it can't hold a nearer
vector than those already found; ``relax`` below one scales the distance kept
as a margin and skips more. At one the search is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF = 128
SLACK = 1e-7


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> tuple:
    """Nested (vantage row, radius, inner tree, outer tree); a leaf is an array of rows."""
    if len(rows) <= LEAF:
        return (np.sort(rows),)
    vantage = rows[rng.integers(len(rows))]
    away = np.linalg.norm(points[rows] - points[vantage], axis=1)
    radius = float(np.median(away))
    near = away <= radius
    if near.all():  # most vectors coincide: no distance tells them apart
        order = np.argsort(rows)
        near = np.zeros(len(rows), bool)
        near[order[:len(rows) // 2]] = True
    return (int(vantage), radius, float(away[near].max()), float(away[~near].min()),
            build_tree(points, rows[near], rng), build_tree(points, rows[~near], rng))


class Search:
    """The ``k`` best rows of one shard for a block of queries, all searched together."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, tree: tuple, queries: np.ndarray,
                 query_ids: np.ndarray, k: int, relax: float):
        self.points, self.ids, self.queries, self.query_ids = points, ids, queries, query_ids
        self.k, self.relax = k, relax
        self.score = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), -1)
        self.seen: dict[int, np.ndarray] = {}
        self._home(tree, np.arange(len(queries)))
        self._visit(tree, np.arange(len(queries)))

    def _leaf(self, rows: np.ndarray, active: np.ndarray) -> None:
        if id(rows) in self.seen:
            active = np.setdiff1d(active, self.seen[id(rows)], assume_unique=True)
        score = self.queries[active] @ self.points[rows].T
        score[self.query_ids[active][:, None] == self.ids[rows][None, :]] = -np.inf
        better = score.max(axis=1, initial=-np.inf) >= self.score[active, -1] - SLACK
        active, score = active[better], score[better]
        both = np.concatenate([self.score[active], score], axis=1)
        row = np.concatenate(
            [self.row[active], np.broadcast_to(rows, (len(active), len(rows)))], axis=1)
        # Rows are in id order, and so the stable sort leaves ties with the smaller id.
        order = np.argsort(row, axis=1, kind="stable")
        both, row = np.take_along_axis(both, order, 1), np.take_along_axis(row, order, 1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :self.k]
        self.score[active] = np.take_along_axis(both, order, 1)
        self.row[active] = np.take_along_axis(row, order, 1)

    def _away(self, node: tuple, active: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.queries[active] - self.points[node[0]], axis=1)

    def _home(self, node: tuple, active: np.ndarray) -> None:
        """Search each query's own leaf first, for a close bound from the start."""
        if not len(active):
            return
        if len(node) == 1:
            self._leaf(node[0], active)
            self.seen[id(node[0])] = active
            return
        near = self._away(node, active) <= node[1]
        self._home(node[4], active[near])
        self._home(node[5], active[~near])

    def _visit(self, node: tuple, active: np.ndarray) -> None:
        if not len(active):
            return
        if len(node) == 1:
            self._leaf(node[0], active)
            return
        away = self._away(node, active)
        for side in (0, 1):
            worst = np.maximum(self.score[active, -1], -1)
            reach = self.relax * np.sqrt(2 - 2 * np.minimum(worst, 1)) + SLACK
            reach[np.isneginf(self.score[active, -1])] = np.inf
            if side == 0:
                self._visit(node[4], active[away - node[2] <= reach])
            else:
                self._visit(node[5], active[node[3] - away <= reach])


def build_index(vectors: DataFrame, shards: int, id_col: str, vector_col: str) -> DataFrame:
    """One row per shard and vector length: its vectors, ids and tree, packed as bytes."""
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dims"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"))

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        raw = np.stack(group["vector"].to_list()).astype(np.float64)
        points = _units(raw)
        tree = build_tree(points, np.arange(len(points)), np.random.default_rng(5))
        packed = pickle.dumps((group["id"].to_numpy(), raw, points, tree), protocol=5)
        return pd.DataFrame({"shard": [key[0]], "dims": [key[1]], "index": [packed]})

    return rows.groupBy("shard", "dims").applyInPandas(
        build, "shard int, dims int, index binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0,
            id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 20_000,
            block_rows: int = 5_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Returns query_id, rank (from 1), ``id_col`` and score, in double precision on
    the original vectors; ties go to the smaller id. A query never finds rows
    of its own id. With fewer than ``k`` candidates all are returned. Vectors
    that are null or zero, or hold null or non-finite components, take no part,
    nor do rows without an id; vectors of different lengths are never compared.
    A repeated row is one candidate each time. An empty side gives an empty result.

    Shards and query blocks have bounded sizes, and each task searches one block
    in one shard.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    index = (build_index(vectors, shards, id_col, vector_col)
             .withColumn("block", F.explode(every)))
    asked = (
        queries.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dims"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(trees: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "id": [], "score": []}
        if len(trees) and len(block):
            ids, raw, points, tree = pickle.loads(trees["index"].iloc[0])
            block = block.drop_duplicates("id")
            own = np.stack(block["vector"].to_list()).astype(np.float64)
            own_ids = block["id"].to_numpy()
            best = Search(points, ids, tree, _units(own), own_ids, k, relax)
            query, place = np.nonzero(np.isfinite(best.score))
            row = best.row[query, place]
            a, b = own[query], raw[row]
            norms = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b))
            found = {"query_id": own_ids[query], "id": ids[row],
                     "score": np.einsum("ij,ij->i", a, b) / norms}
        return pd.DataFrame(found)

    keys = ["shard", "dims", "block"]
    partial = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, T.StructType([T.StructField("query_id", T.LongType()),
                              T.StructField("id", T.LongType()),
                              T.StructField("score", T.DoubleType())]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

import numpy as np

from ordermart.llm import nearest, queries
from tests.conftest import data_dir


def brute_force(rows, wanted, k):
    ids = np.array([r[0] for r in rows])
    points = np.array([r[1] for r in rows], np.float64)
    norms = np.linalg.norm(points, axis=1)
    out = {}
    for q in np.flatnonzero(wanted(ids)):
        score = points @ points[q] / norms / norms[q]
        others = np.flatnonzero(ids != ids[q])
        order = others[np.lexsort((ids[others], -np.round(score[others], 12)))][:k]
        out[int(ids[q])] = [(int(ids[i]), score[i]) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_neighbours_of_embeddings(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = brute_force(rows, lambda ids: ids % 50 == 0, 5)
    got = found(queries.embedding_neighbours(spark, folder))
    assert got.keys() == want.keys()
    assert all([i for i, _ in got[q]] == [i for i, _ in want[q]] for q in want)
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]]) for q in want)


def test_exact_with_shards_blocks_and_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 6))
    rows = [(i, [float(x) for x in centres[i % 20] + 0.1 * rng.normal(size=6)]) for i in range(900)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(nearest.nearest(vectors, vectors.where("vec_id % 9 = 0"), k=7, shard_rows=300,
                                block_rows=40))
    want = brute_force(rows, lambda ids: ids % 9 == 0, 7)
    assert {q: [i for i, _ in own] for q, own in got.items()} == {
        q: [i for i, _ in own] for q, own in want.items()}


def test_odd_rows(spark):
    same = [1.0, 2.0]
    rows = [(0, same, 1), (3, same, 1), (2, same, 1), (4, [2.0, 4.0], 1), (5, None, 1), (6, [0.0, 0.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [None, 1.0], 1), (10, [], 1),
            (None, same, 1), (11, [1.0, 2.0, 3.0], 1), (12, [-1e200, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = found(nearest.nearest(vectors, vectors, k=3))
    assert [i for i, _ in got[0]] == [2, 3, 4] and [i for i, _ in got[3]] == [0, 2, 4]
    assert got.keys() == {0, 2, 3, 4, 12} and abs(got[0][0][1] - 1) < 1e-12
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_equal_vectors_fill_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 4)
    vectors = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(100)],
                                    "vec_id long, embedding array<double>")
    got = found(nearest.nearest(vectors, vectors.where("vec_id in (0, 50)"), k=3))
    assert {q: [i for i, _ in own] for q, own in got.items()} == {0: [1, 2, 3], 50: [0, 1, 2]}

import numpy as np

from ordermart.llm import near_vectors, queries
from tests.conftest import data_dir


def brute_force(rows, threshold=0.93):
    """Links and smallest reachable id of each usable row, from all pairs."""
    ids = np.array([r[0] for r in rows])
    points = np.array([r[1] for r in rows], np.float64)
    points /= np.linalg.norm(points, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (points @ points.T >= threshold) & (labels[:, None] == labels[None, :])
    root = ids.copy()
    while True:
        low = np.where(linked, root[None, :], ids.max()).min(axis=1)
        if (low == root).all():
            return {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
        root = low


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_embeddings(spark):
    folder = data_dir("sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    assert found(queries.near_duplicate_vectors(spark, folder)) == brute_force(rows)


def test_links_at_the_threshold_and_split_buckets(spark, monkeypatch):
    """Pairs as far apart as allowed are found, and large groups are compared in parts."""
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    monkeypatch.setattr(near_vectors, "PAIRS", 64)
    rng = np.random.default_rng(8)
    rows = []
    for i in range(300):
        a, b = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        rows += [(2 * i, a, i % 3), (2 * i + 1, 0.935 * a + np.sqrt(1 - 0.935 ** 2) * b, i % 3)]
    crowd = rng.normal(size=48)
    rows += [(1000 + i, crowd + 0.1 * rng.normal(size=48), 1) for i in range(120)]
    want = brute_force(rows)
    vectors = spark.createDataFrame([(i, [float(x) for x in v], g) for i, v, g in rows],
                                    "vec_id long, embedding array<double>, label int")
    got = found(near_vectors.near_duplicate_vectors(vectors, within="label"))
    assert np.mean([got[i] == want[i] for i in want]) >= 0.99
    assert all(got[i][0] <= want[i][0] for i in want)
    assert all(got[i] == want[i] for i in want if i >= 1000)


def test_odd_rows(spark):
    same, nan = [1.0, 2.0], float("nan")
    rows = [(4, same, "a", 1), (2, same, "a", 1), (2, same, "a", 1), (7, [2.0, 4.0], "a", 1),
            (3, same, "b", 1), (5, same, None, 1), (6, None, "a", 1), (8, [0.0, 0.0], "a", 1),
            (9, [nan, 1.0], "a", 1), (10, [None, 1.0], "a", 1), (11, [], "a", 1),
            (12, [1.0, 2.0, 0.0], "a", 1), (None, same, "a", 1), (13, [-1.0, -2.0], "a", 1)]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label string, n_links int")
    got = near_vectors.near_duplicate_vectors(vectors, within="label").collect()
    assert len(got) == len(rows)
    linked = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert {linked[i] for i in (2, 4, 7)} == {(3, 2)}
    assert all(linked[i] == (0, i) for i in (3, 5, 6, 8, 9, 10, 11, 12, 13, None))
    assert near_vectors.near_duplicate_vectors(vectors.limit(0), within="label").count() == 0

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordermart.llm import near_dup
from tests.conftest import data_dir


def shingles(text, n=5):
    words = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else set()


def brute_force(rows, threshold=0.8):
    """Links per document and classes, from all pairs that share an n-gram."""
    sets, at = dict(enumerate(shingles(t) for _, t in rows)), defaultdict(list)
    for i, own in sets.items():
        for gram in own:
            at[gram].append(i)
    shared = Counter((a, b) for own in at.values() for k, a in enumerate(own) for b in own[k + 1:])
    links, root = Counter(), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, b), n in shared.items():
        if n >= threshold * (len(sets[a]) + len(sets[b]) - n) - 1e-9:
            links[a] += 1
            links[b] += 1
            a, b = sorted((find(a), find(b)), key=lambda i: rows[i][0])
            root[b] = a
    return {doc: (rows[find(i)][0], links[i]) for i, (doc, _) in enumerate(rows)}


def test_matches_all_pairs_on_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])
    rows = near_dup.near_duplicates(docs).collect()
    got = {r.doc_id: (r.class_id, r.n_links) for r in rows}
    assert len(rows) == len(want)
    assert sum(got[d] == want[d] for d in want) >= 0.998 * len(want)
    assert sum(r.kept for r in rows) == len({c for c, _ in got.values()})


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK", 16)
    monkeypatch.setattr(near_dup, "SKETCH_BLOCK", 32)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(100)]
    rows += [(200 + i, rows[0][1]) for i in range(20)] + [(300, "quite another text of some words")]
    want = brute_force(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_dup.near_duplicates(docs).collect()}
    assert got == want and got[5] == (0, 119) and got[300] == (300, 0)


def test_half_similar_texts_are_not_one_comparison_group(spark, monkeypatch):
    """Sixty texts with a long common passage, and one near copy of the last."""
    passage = " ".join(f"w{i}" for i in range(79))
    rows = [(i, passage + "".join(f" own{i}x{k}" for k in range(45))) for i in range(60)]
    rows.append((60, rows[-1][1] + " end"))
    groups, components = [], near_dup.connected_components

    def kept_components(edges):
        groups.append(components(edges))
        return groups[-1]

    monkeypatch.setattr(near_dup, "connected_components", kept_components)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_dup.near_duplicates(docs).collect()}
    assert got == brute_force(rows) and got[60] == (59, 1)
    assert max(r["count"] for r in groups[0].groupBy("leader").count().collect()) < 10


def test_sketch_groups_match_all_pairs():
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 256, (12, 100), np.uint8)
    sketches = centres[draw.integers(0, 12, 300)]
    sketches[draw.random(sketches.shape) < 0.2] = 0
    near = (sketches[:, None] == sketches[None]).sum(axis=2) >= 66
    want = np.arange(300)
    for _ in range(300):
        want = np.where(near, want[None], 300).min(axis=1)
    assert (near_dup.similar_groups(sketches, 66) == want).all()


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "one two", 0), (4, "One, two!", 0), (5, "...", 0),
            (6, "a b c d e f g", 0), (6, "a b c d e f g", 0), (None, "x y z", 0), (None, "x y z", 0),
            (7, "long text " * 40_000, 0), (8, "long text " * 40_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = [tuple(r)[:4] for r in near_dup.near_duplicates(docs).collect()]
    assert len(got) == len(rows)
    for row in [(1, 1, 0, True), (2, 2, 0, True), (3, 3, 1, True), (4, 3, 1, False), (5, 5, 0, True),
                (6, 6, 1, True), (7, 7, 1, True), (8, 7, 1, False), (None, None, 1, True)]:
        assert row in got
    left = near_dup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "3", "5", "6", "7", "None"]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_dup.near_duplicates(none).count() == 0


def test_banding_reaches_recall():
    bands, rows = near_dup.banding(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995 and bands * rows <= 128
    with pytest.raises(ValueError):
        near_dup.banding(0.01, 0.9999999)

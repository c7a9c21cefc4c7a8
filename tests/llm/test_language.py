from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import language, queries
from tests.conftest import data_dir


def test_held_out_documents(spark):
    got = queries.document_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = got.join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def all_segmentations(word, shares):
    """Sum over every way to cut the word, by recursion."""
    if not word:
        return 1.0
    return sum(
        shares.get(word[:n], language.UNKNOWN if n == 1 else 0) * all_segmentations(word[n:], shares)
        for n in range(1, len(word) + 1))


PIECES = ("▁", "a", "b", "ab", "▁a", "ba", "▁ab", "abab")


def test_forward_sums_all_segmentations():
    shares = np.array([0, .1, .2, .1, .2, .1, .1, .1, .1])
    by_piece = dict(zip(PIECES, shares[1:], strict=True))
    words = ["a", "ab", "abab", "xab", "é", "bababa", "ab" * 9]
    scores = language.word_scores(language.piece_table(PIECES), shares[:, None], words)[:, 0]
    want = [np.log(all_segmentations("▁" + w, by_piece)) for w in words]
    assert np.allclose(scores, want)
    assert np.isfinite(language.word_scores(
        language.piece_table(PIECES), shares[:, None], ["a" * 5_000, "é" * 500])).all()


def test_expected_counts_cover_every_letter():
    prior = np.array([0, .1, .2, .1, .2, .1, .1, .1, .1])
    counts = language.expected_counts(
        language.piece_table(PIECES), prior, Counter({"abab": 3, "ba": 1}))
    letters = sum(len(p) * n for p, n in zip(PIECES, counts[1:], strict=True))
    assert letters == pytest.approx(3 * 5 + 3)


def test_odd_rows(spark):
    # Sentences made up for the test.
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de")
            for i in range(40)]
    rows += [(50, None, "en"), (51, "", None), (52, "12 + 34 = 46 ...", "de"),
             (54, "½ ² ① Ⅷ _", None), (53, "die katze " * 30_000, None), (53, "die katze", None), (None, "the dog", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.read_vocabulary(queries.tokenizer_file(queries.PIECES_FILE))
    model = language.fit_language_model(docs, pieces)
    got = [(r.doc_id, r.found.lang) for r in docs.withColumn(
        "found", language.predicted_language(model, F.col("text"))).collect()]
    assert len(got) == len(rows) and got[0] == (0, "de") and got[1] == (1, "en")
    assert got[40:] == [(50, "und"), (51, "und"), (52, "und"), (54, "und"), (53, "de"), (53, "de"), (None, "en")]
    assert language.fit_language_model(docs.limit(0), pieces).predict(["a"]) == (["und"], [0.0])

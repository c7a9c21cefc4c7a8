import numpy as np
from pyspark.sql import functions as F

from ordermart.llm import quality, queries
from tests.conftest import data_dir


def test_held_out_documents(spark):
    scored = queries.document_quality(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out and quality is not null").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert len(bad) > 50 and np.mean(good) > 0.99 and np.mean(bad) < 0.05
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_odd_rows_and_clashing_names(spark):
    # Texts made up for the test.
    rows = [(i, "The house is by the lake. We went there." if i % 2 else "BUY!! NOW!! $$$ BUY!!", "x")
            for i in range(40)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "A calm day. " * 20_000, "x"), (None, "Hi.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good string")
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(40)] + [(3, 0), (3, 1), (100, None), (None, 1)],
        "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    got = docs.withColumn("score", quality.quality_score(model, F.col("text"))).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert min(r.score for r in got[1:40:2]) > 0.5 > max(r.score for r in got[0:40:2])


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality_model(docs, labels).score("a") == 0.5


def test_dual_coordinate_descent_reaches_the_margin():
    features = [np.array([0, 2]), np.array([1, 2]), np.array([0]), np.array([1])]
    good = np.array([True, False, True, False])
    weights, bias = quality.fit_hinge(features, good, np.ones(quality.DIMENSIONS), cost=100.0,
                                      epochs=200)
    margins = [weights[f].sum() + bias for f in features]
    assert np.allclose(np.minimum(np.where(good, margins, np.negative(margins)), 1), 1, atol=0.02)


def test_every_part_of_an_unspaced_text_counts():
    # Chinese sentences made up for the test.
    start = "今天天气很好我们去公园散步" * 20
    calm, loud = start + "然后回家吃饭。" * 5, start + "快买!!!$$$" * 5
    assert set(quality.text_features(calm)) != set(quality.text_features(loud))
    address = "https://example.org/" + "a1/" * 300
    assert set(quality.text_features(address + "end")) != set(quality.text_features(address + "$$$"))

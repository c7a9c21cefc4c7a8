import corpus_pipeline
from tests.conftest import data_dir


def test_stages_hand_on_whole_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_run_packs_what_is_left(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert {"doc_id", "sequence_id", "length"} <= set(packed.columns) and packed.count() > 0

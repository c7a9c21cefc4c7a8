from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from ordermart.llm import queries, token_counts
from tests.conftest import data_dir

ODD = ["a", "  two  spaces ", "\n\n", "naïve café 東京 🙂🙂", "word\tword", " ", "x" * 5_000, "AAA!!! $$$",
       "▁ mark", "12,345.67", "don't", "trailing   "]


def unigram_tokenizer(model_file):
    """A tokenizer with the same pieces and scores, byte fallback included."""
    vocab = [("<unk>", 0.0), *token_counts.read_pieces(model_file)]
    vocab += [(f"<0x{b:02X}>", min(s for _, s in vocab)) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never", split=False)
    tokenizer.decoder = decoders.Metaspace()
    return tokenizer


def test_counts_equal_the_tokenizer(spark):
    file = queries.tokenizer_file(queries.PIECES_FILE)
    tokenizer, pieces = unigram_tokenizer(file), token_counts.read_pieces(file)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(
        [(10_000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    rows = docs.withColumn("n", token_counts.token_count(pieces, F.col("text"))).collect()
    assert len(rows) >= 200
    for row in rows:
        assert row.n == len(tokenizer.encode(" " + row.text, add_special_tokens=False).ids), row.text[:80]


def test_ties_take_the_longer_last_piece():
    # "ab"+"c" and "a"+"bc" score alike; so do "abcd" whole and its halves.
    counter = token_counts.UnigramCounter(
        (("a", -1.0), ("b", -9.0), ("c", -1.0), ("ab", -1.0), ("bc", -1.0), ("d", -9.0), ("cd", -2.0),
         ("abcd", -3.0)))
    assert counter.count_unit("abc") == 2 and counter.count_unit("abcd") == 1


def test_null_empty_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    count = token_counts.token_count((("a", -1.0),), F.col("text"))
    assert [r[0] for r in docs.select(count).collect()] == [0, 0, 0]
    assert docs.limit(0).select(count).count() == 0

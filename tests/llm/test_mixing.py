import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import mixing
from tests.conftest import data_dir

LEVELS = {"lang": "lang", "source": "source"}


def test_budgets_flow_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("en", "a", 100), ("en", "b", 1000), ("de", "c", 1000)], "lang string, source string, tokens long")
    got = {r.source: r.budget for r in mixing.allocate(
        leaves, ["lang", "source"], {}, total_tokens=1200, max_epochs=1).collect()}
    assert got == {"a": 100, "b": 500, "c": 600}
    got = {r.source: r.budget for r in mixing.allocate(
        leaves, ["lang", "source"], {"lang": {"en": 3.0}}, total_tokens=1600, max_epochs=1).collect()}
    assert got == {"a": 100, "b": 1000, "c": 500}  # all of en is used, the rest goes to de


def test_prefixes_fill_the_budgets(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    total = docs.select(F.sum(mixing.text_tokens(F.col("text")))).first()[0]
    mixed = mixing.mix_sources(docs, LEVELS, {"lang": {"en": 1.0, "de": 1.0, "fr": 1.0, "es": 1.0}})
    by = {r.lang: r.used for r in mixed.groupBy("lang").agg(
        F.sum(F.col("tokens") * F.col("copies")).alias("used")).collect()}
    largest = mixed.agg(F.max("tokens")).first()[0]
    for used in by.values():
        assert total / 4 - 20 * largest < used <= total / 4 + 1
    again = mixing.mix_sources(docs.repartition(7), LEVELS)
    first = mixing.mix_sources(docs, LEVELS)
    pick = lambda df: sorted((r[0], r[1]) for r in df.select("doc.doc_id", "copies").collect())
    assert pick(again) == pick(first)


def test_prefix_is_exact(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 7), "en", "a") for i in range(500)],
                                 "doc_id long, text string, lang string, source string")
    sizes = {r[0]: r[1] for r in docs.select("doc_id", mixing.text_tokens(F.col("text"))).collect()}
    assert sizes[0] == 1 and sizes[3] == 8
    total = sum(sizes.values())
    for wanted in (1, 100, total - 1, total, total + 50):
        mixed = mixing.mix_sources(docs, LEVELS, total_tokens=wanted).collect()
        used = sum(r.tokens * r.copies for r in mixed)
        assert wanted - 15 < used <= wanted


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, None, None, None, 1), (None, "", "en", None, 2),
            (3, "a b", "en", "x", 3), (4, "long " * 50_000, "de", "y", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int")
    mixed = mixing.mix_sources(docs, LEVELS, max_epochs=1)
    assert mixed.count() >= 3 and mixed.select("doc.*").columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), LEVELS).count() == 0


@pytest.mark.parametrize("weight", [0.0])
def test_zero_weight_leaves_a_node_out(spark, weight):
    docs = spark.createDataFrame([(1, "a b", "en", "x"), (2, "c", "de", "x")],
                                 "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, LEVELS, {"lang": {"de": weight}})
    assert {r.lang for r in mixed.collect()} == {"en"}


def test_counts_follow_real_tokens(spark):
    """Shares of the estimated tokens are within 5% of those of a real tokenizer, in each language."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("text is not null")
    found, real = defaultdict(int), defaultdict(int)
    for lang, text, tokens in docs.select("lang", "text", mixing.text_tokens(F.col("text"))).collect():
        found[lang] += tokens
        real[lang] += len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    for lang in real:
        share = real[lang] / sum(real.values())
        assert found[lang] / sum(found.values()) == pytest.approx(share, rel=0.05)
    # A made-up sentence without spaces grows with its length.
    chinese = spark.createDataFrame([("我们希望它能增长。" * n,) for n in (1, 100)], "text string")
    one, hundred = sorted(r[0] for r in chinese.select(mixing.text_tokens(F.col("text"))).collect())
    assert hundred > 90 * (one - 1)


def test_mix_by_brute_force(spark):
    """Budgets by raising the common level bit by bit, prefixes by sorting each leaf."""
    docs = spark.createDataFrame(
        [(i, "t" * (3 * (i % 11)), ("en", "de")[i % 3 == 0], "abc"[i % 5 % 3]) for i in range(900)],
        "doc_id long, text string, lang string, source string")
    weights = {"lang": {"en": 1.0, "de": 3.0}}
    rows = docs.select("doc_id", "lang", "source", mixing.text_tokens(F.col("text")).alias("tokens"),
                       F.xxhash64(F.lit(0), "doc_id", "text").alias("mark"))
    leaves = defaultdict(list)
    for r in rows.withColumn("epochs", F.explode(F.array(*(F.lit(n).cast("long") for n in range(3))))).select(
            "*", mixing.order_key("epochs", "mark").alias("key")).collect():
        leaves[r.lang, r.source].append(r)
    size = {leaf: sum(r.tokens for r in own if r.epochs == 0) for leaf, own in leaves.items()}

    def shared(total, limits, weight):
        low, high = 0.0, 1e9
        for _ in range(200):
            level = (low + high) / 2
            over = sum(min(limits[k], weight.get(k, 1.0) * level) for k in limits) > total
            low, high = (low, level) if over else (level, high)
        return {k: min(limits[k], weight.get(k, 1.0) * low) for k in limits}

    by_lang = {lang: 2 * sum(n for (own, _), n in size.items() if own == lang) for lang in ("en", "de")}
    want = {}
    for lang, budget in shared(sum(size.values()), by_lang, weights["lang"]).items():
        own = {leaf: 2 * n for leaf, n in size.items() if leaf[0] == lang}
        for leaf, part in shared(budget, own, {}).items():
            epochs, rest = divmod(int(part + 1e-4), size[leaf])
            for r in sorted((r for r in leaves[leaf] if r.epochs == epochs), key=lambda r: r.key):
                rest -= r.tokens
                if epochs + (rest >= 0):
                    want[r.doc_id] = epochs + (rest >= 0)
                if rest < 0:
                    rest = -1e9
    mixed = mixing.mix_sources(docs, LEVELS, weights, max_epochs=2)
    assert {r.doc_id: r.copies for r in mixed.select("doc.doc_id", "copies").collect()} == want

import re
from hashlib import sha256

from ordermart.llm import infill, queries
from tests.conftest import data_dir


def by_definition(doc_id, text):
    """The example of one text, put together from strings."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted([h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return sha256(text.encode()).hexdigest()


# Texts made up for the test, with characters of one to four bytes and broken sentinels.
ODD = ["", None, " ", "a", "é", "naïve café 😀 x", "<P> inside", "a<M>b", "<", "<P", "S>", "<<P", "\x00\n",
       "汉字没有空格" * 50, "word " * 5000, "<P<S<M" * 9]


def test_examples_and_their_texts(spark):
    rows = [(i, ODD[i % len(ODD)], i) for i in range(400)] + [(3, "a", 0), (3, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output int")
    made = docs.withColumn("made", infill.fill_in_middle(docs["doc_id"], docs["text"]))
    made = made.withColumn("back", infill.restored_text(made["made.output"], made["made.form"]))
    forms = set()
    for r in made.collect():
        assert tuple(r.made) == by_definition(r.doc_id, r.text)
        assert r.back == (r.text or "")
        forms.add(r.made.form)
    assert forms == {"plain", "psm", "spm"}
    assert made.limit(0).count() == 0


def test_whole_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.infill_examples(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, prefix, middle, output = by_definition(r.doc_id, texts[r.doc_id])
        assert r.asDict() == {
            "doc_id": r.doc_id, "n": n, "form": form, "prefix_chars": prefix,
            "middle_chars": middle, "output_sha256": sha(output),
            "restored_sha256": sha(texts[r.doc_id] or "")}

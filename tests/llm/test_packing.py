import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm import packing, queries
from tests.conftest import data_dir


def ranks():
    with open(queries.tokenizer_file(queries.RANKS_FILE), "rb") as file:
        return file.read()


SPECIAL = {"<|endoftext|>": 50256}


def check(docs, pieces):
    """Every id of every document lies in one piece, and sequences are full powers of two."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == {d.doc_id for d in docs}
    for doc in docs:
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_doc[doc.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == own[0].window <= 1024 and at & (at - 1) == 0
    return by_sequence


def test_round_trip_of_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").repartition(3)
    pieces = packing.pack_documents(docs, ranks(), special=SPECIAL).collect()
    sequences = check(docs.collect(), pieces)
    steps = defaultdict(int)
    for own in sequences.values():
        steps[own[0].step_id] += own[0].window
    assert np.mean([tokens == 8192 for tokens in steps.values()]) > 0.8
    whole = [p for p in pieces if p.doc_tokens <= 1024 and p.length == p.doc_tokens]
    assert len(whole) > 0.5 * len({p.doc_id for p in pieces if p.doc_tokens <= 1024})


def test_odd_rows(spark):
    rows = [(1, None, 9), (2, "", 9), (3, "ab <|endoftext|> c", 9), (4, "word " * 50_000, 9), (5, "é\n\n  x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    check(docs.collect(), packing.pack_documents(docs, ranks(), special=SPECIAL).collect())
    # White space beyond what the split pattern takes in, before words, special tokens and the end.
    gap = " " * 1_200_000
    rows = [(1, gap), (2, "\n" * 1_200_000 + "word"), (3, f"a{gap}<|endoftext|>{gap}\u3000b\n"), (4, gap + "\tx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs.collect(), packing.pack_documents(docs, ranks(), special=SPECIAL).collect())
    twice = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string")
    assert sum(p.length for p in packing.pack_documents(twice, ranks()).collect()) == 4
    assert packing.pack_documents(docs.limit(0), ranks()).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, ranks(), windows=(1000,))

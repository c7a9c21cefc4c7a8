"""Packing documents into training sequences of several lengths.

Each document goes to the shortest window that holds it. Windows are filled
longest first; gaps in long windows take whole documents of the shorter
tiers, and a last gap takes a piece cut from one. So every window is full but
for the few that end a task. Each task packs its own documents: nothing is
shuffled, and memory holds one batch of documents.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the split pattern can't take in at once; it goes to the tokenizer apart.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
END_ID = 0

PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("window", T.IntegerType()), T.StructField("step_id", T.LongType())])


class Tokenizer:
    """A byte-level BPE vocabulary in rank format: a base64 token and its id per line.

    Strings in ``special`` are single tokens wherever they stand in a text.
    """

    def __init__(self, ranks: bytes, special: Mapping[str, int]):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.special = tuple(special)
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merges,
                                       special_tokens=dict(special))
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=merges,
                                       special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1  # the last of the white space belongs to what follows
            parts += [self.words.encode_to_numpy(text[start:run.start()], allowed_special="all"),
                      self.whole.encode_to_numpy(text[run.start():end])]
            start = end
        parts.append(self.words.encode_to_numpy(text[start:], allowed_special="all"))
        return np.concatenate(parts)


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes, special: tuple[tuple[str, int], ...]) -> Tokenizer:
    """One tokenizer for each vocabulary and Python worker."""
    return Tokenizer(ranks, dict(special))


class Packer:
    """Fills windows from the pieces of documents and records where each piece went."""

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first_id: int):
        self.windows = sorted(windows)
        self.longest = self.windows[-1]
        self.step_tokens = step_tokens
        self.sequence = first_id - 1
        self.steps: dict[int, tuple[int, int]] = {}
        self.last_step = first_id - 1
        self.pools: list[list[tuple]] = [[] for _ in range(self.longest + 1)]
        self.lengths = 0  # bit n is set when a document piece of n tokens waits
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc: object, ids: np.ndarray) -> None:
        """Take a document: whole longest windows at once, the rest into its length's pool."""
        start = 0
        while len(ids) - start >= self.longest:
            self._open(self.longest)
            self._place((doc, ids, start), self.longest, 0, self.longest)
            start += self.longest
        if start < len(ids):
            self._wait((doc, ids, start))

    def _wait(self, piece: tuple) -> None:
        n = len(piece[1]) - piece[2]
        self.pools[n].append(piece)
        self.lengths |= 1 << n
        self.waiting += n

    def _take(self, n: int) -> tuple:
        piece = self.pools[n].pop()
        if not self.pools[n]:
            self.lengths ^= 1 << n
        self.waiting -= n
        return piece

    def _open(self, window: int) -> None:
        """Start a sequence, in a step group that holds the same tokens as every other."""
        self.sequence += 1
        step, room = self.steps.get(window, (0, 0))
        if room < window:
            self.last_step += 1
            step, room = self.last_step, self.step_tokens
        self.steps[window] = step, room - window

    def _place(self, piece: tuple, length: int, offset: int, window: int) -> None:
        doc, ids, start = piece
        own = np.ascontiguousarray(ids[start:start + length], "<u4")
        self.rows.append((doc, start, length, zlib.crc32(own), len(ids), self.sequence, offset,
                          window, self.steps[window][0]))

    def pack(self, reserve: int) -> None:
        """Fill windows until at most ``reserve`` tokens wait; 0 empties the pools."""
        while self.waiting > reserve:
            n = self.lengths.bit_length() - 1
            window = next(w for w in self.windows if w >= n)
            while window > self.waiting:  # the last tokens: full windows of a power of two
                window = 1 << (self.waiting.bit_length() - 1)
            self._open(window)
            offset = 0
            while offset < window:
                gap = window - offset
                fits = self.lengths & ((2 << gap) - 1)
                if fits:
                    n = fits.bit_length() - 1
                    piece, used = self._take(n), n
                else:  # nothing fits whole: cut the shortest
                    n = (self.lengths & -self.lengths).bit_length() - 1
                    piece, used = self._take(n), gap
                    self._wait((piece[0], piece[1], piece[2] + gap))
                self._place(piece, used, offset, window)
                offset += used


def pack_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                   windows: tuple[int, ...] = (256, 512, 1024), step_tokens: int = 8192,
                   special: Mapping[str, int] | None = None) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    A document is its token ids and then the end id 0; a null text is an empty
    one, the end id alone. ``ranks`` is the tokenizer's vocabulary in rank
    format, ``special`` its strings that are one token each, and ``windows`` the
    sequence lengths, powers of two. Returns, for each piece, ``id_col``, start and length within the document, ids_crc32,
    doc_tokens, sequence_id, offset within the sequence, window (the
    sequence's length) and step_id.

    Sequences are full. The last of a task are shorter powers of two. A step
    groups windows of one length and holds ``step_tokens`` tokens, so that steps
    cost the same; a task's last steps may hold fewer. Repeated rows are packed
    each time, null ids too. An empty table gives an empty result.
    """
    if any(w & (w - 1) or w < 1 for w in windows):
        raise ValueError("windows must be powers of two")
    id_type = docs.schema[id_col].dataType

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks, tuple((special or {}).items())).encode
        packer = Packer(windows, step_tokens, TaskContext.get().partitionId() << 32)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[]] * 9
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        types = None
        for batch in batches:
            if types is None:
                types = [batch.column(0).type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text or "")
                packer.add(doc, np.append(ids, np.uint32(END_ID)))
            packer.pack(64 * packer.longest)
            yield rows()
        if types is not None:
            packer.pack(0)
            yield rows()

    names = [id_col, *PIECES.fieldNames()]
    schema = T.StructType([T.StructField(id_col, id_type), *PIECES])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packed, schema)

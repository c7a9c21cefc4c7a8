"""Fill-in-the-middle examples: a text's middle is moved behind its prefix and suffix.

The text is cut twice at token boundaries and a sentinel goes before each of
the three segments. Segments then change places by block rotation: two
neighbouring blocks swap when each is reversed and then both together. The same
rotations the other way round restore the text exactly.
"""

from __future__ import annotations

from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)


def token_starts(text: bytes) -> np.ndarray:
    """The byte offsets where tokens begin: runs of ASCII letters, and single other characters."""
    raw = np.frombuffer(text, np.uint8)
    letter = ((raw | 32) >= ord("a")) & ((raw | 32) <= ord("z"))
    after_letter = np.concatenate([[False], letter[:-1]])
    inside = (raw & 0xC0) == 0x80  # second and later bytes of a character
    return np.flatnonzero(~inside & ~(letter & after_letter))


def characters(text: bytes) -> int:
    """The code points in UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks [start, cut) and [cut, end) within ``buffer``."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def move_middle(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """``text`` cut at two byte offsets, with sentinels, its middle at the end."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle = first + len(PREFIX)
    suffix = second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return bytes(buffer)


def move_back(moved: bytes, suffix_first: bool) -> bytes:
    """The text that ``move_middle`` was given."""
    buffer = bytearray(moved)
    if suffix_first:
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _example(key: bytes, text: bytes, rate: int, suffix_first_rate: int) -> tuple:
    starts = token_starts(text)
    n = len(starts)
    draws = unpack(">4I", sha256(key).digest()[:16])
    if not n or draws[2] % 100 >= rate or any(s in text for s in SENTINELS):
        return n, "plain", None, None, text
    first, second = (int(starts[cut]) if cut < n else len(text)
                     for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    suffix_first = draws[3] % 100 < suffix_first_rate
    return (n, "spm" if suffix_first else "psm", characters(text[:first]),
            characters(text[first:second]), move_middle(text, first, second, suffix_first))


def fill_in_middle(id: Column, text: Column, seed: int = 1, rate: int = 90,
                   suffix_first_rate: int = 20) -> Column:
    """A text as a fill-in-the-middle example, a struct of n, form, prefix_chars, middle_chars, output.

    ``n`` counts the text's tokens: runs of ASCII letters, and every other character.
    ``rate`` percent of the texts are rearranged, ``suffix_first_rate`` percent
    of those as ``spm`` (suffix, prefix, middle) and the others as ``psm``
    (prefix, suffix, middle). The rest stay ``plain``, without lengths, as do
    empty texts and those that hold a sentinel. The cuts and the form depend only on
    ``seed`` and ``id``: repeated rows have equal results, and rows without an id
    share their draws. A null text counts as empty. It is a column, so a table
    keeps all its own columns, and an empty table stays empty.
    """
    fields = [pa.field("n", pa.int64()), pa.field("form", pa.string()),
              pa.field("prefix_chars", pa.int64()), pa.field("middle_chars", pa.int64()),
              pa.field("output", pa.binary())]

    def examples(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [_example(k.as_py(), t.as_py(), rate, suffix_first_rate)
                for k, t in zip(keys, texts, strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)

    made = F.arrow_udf(examples, "n long, form string, prefix_chars long, middle_chars long, "
                                 "output binary")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit("")))
    example = made(key.cast("binary"), F.coalesce(text, F.lit("")).cast("binary"))
    return example.withField("output", example["output"].cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text behind an example, rebuilt from its output and form; null for a null output."""

    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([
            o.as_py() if f.as_py() not in ("psm", "spm") or not o.is_valid
            else move_back(o.as_py(), f.as_py() == "spm")
            for o, f in zip(outputs, forms, strict=True)], pa.binary())

    return F.arrow_udf(restored, "binary")(output.cast("binary"), form).cast("string")

"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word. Dynamic
programming over their ends carries the best score and its number of pieces,
with the tokenizer's tie rule: of equal scores the longest last piece wins.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000
CACHED_LENGTH = 64
#: A word with the spaces before it; spaces at the end of a text stand alone.
UNIT = re.compile(r" *[^ ]+| +$")


class UnigramCounter:
    """Counts pieces by a unigram vocabulary: (piece, score) pairs.

    A character that no piece covers counts as its UTF-8 bytes, as byte
    fallback does.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("a piece spans two words; texts can't be counted word by word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.cache: dict[str, int] = {}

    def count_unit(self, unit: str) -> int:
        """Pieces of the best segmentation of one word."""
        size = len(unit)
        best: list[float | None] = [0.0] + [None] * size
        counts = [0] * (size + 1)
        done = 0

        def close(end: int) -> None:
            """Fill the ends before ``end`` that no piece reaches by unknown characters."""
            nonlocal done
            while done < end:
                done += 1
                if not single[done]:
                    score = best[done - 1] + self.unknown
                    if best[done] is None or score > best[done]:
                        best[done] = score
                        counts[done] = counts[done - 1] + len(
                            unit[done - 1].encode("utf-8", "replace"))

        single = [False] * (size + 1)
        for last, (length, score) in self.automaton.iter(unit):
            end = last + 1
            if end > done + 1:
                close(end - 1)
            total = best[end - length] + score
            # Matches of one end come longest first, so an equal score leaves the longer piece.
            if best[end] is None or total > best[end]:
                best[end], counts[end] = total, counts[end - length] + 1
            if length == 1:
                single[end] = True
        close(size)
        return counts[size]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        total, cache = 0, self.cache
        for unit in UNIT.findall(" " + text):
            n = cache.get(unit)
            if n is None:
                n = self.count_unit(unit.replace(" ", SPACE))
                if len(unit) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[unit] = n
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(pieces)


def read_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """The ordinary pieces of a SentencePiece vocabulary file, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple(
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                or model.is_unused(i)))


def token_count(pieces: tuple[tuple[str, float], ...], text: Column) -> Column:
    """The number of tokens of a text; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(pieces)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)

"""Language identification by unigram pieces, summed over all segmentations.

The pieces are a fixed public vocabulary. Each language has a probability for
every piece, and a word's probability in a language is the sum over all ways
to cut the word into pieces, by the forward algorithm. Words are handled in
bulk: one array operation treats the same position of thousands of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
START = "▁"
SLOTS = 1 << 18
CACHED_WORDS = 200_000
UNKNOWN = 1e-7
#: Each letter's share is scaled up by this, so that products stay in range; it cancels out.
LETTER_SCALE = 12.0


class PieceTable:
    """Finds vocabulary pieces in many words at once.

    The id of a single letter that is no piece is 0, as for any other string
    that is none; piece ids start at 1.
    """

    def __init__(self, pieces: tuple[str, ...]):
        self.size = len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)
        self.keys = np.zeros(SLOTS, np.uint64)
        self.ids = np.zeros(SLOTS, np.int32)
        self.probes = 1
        for number, piece in enumerate(pieces, 1):
            key = np.uint64(0)
            for letter in piece:
                key = self._extend(key, np.uint64(ord(letter)))
            slot, probe = int(self._slot(key)), 1
            while self.ids[slot]:
                slot, probe = (slot + 1) % SLOTS, probe + 1
            self.keys[slot], self.ids[slot] = key, number
            self.probes = max(self.probes, probe)

    @staticmethod
    def _extend(key: np.ndarray, letter: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (key + letter) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE5AB)

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return key >> np.uint64(46)

    def find(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each piece length n, the ids of the pieces at (word, start); ``letters`` is padded by 0."""
        found, key = [], np.zeros(letters.shape, np.uint64)
        for n in range(1, min(self.longest, letters.shape[1]) + 1):
            width = letters.shape[1] - n + 1
            key = self._extend(key[:, :width], letters[:, n - 1:])
            slot = self._slot(key).astype(np.int64)
            ids = np.where(self.keys[slot] == key, self.ids[slot], 0)
            for _ in range(self.probes - 1):
                slot = (slot + 1) % SLOTS
                ids = np.where(self.keys[slot] == key, self.ids[slot], ids)
            found.append(ids)
        return found


@lru_cache(maxsize=2)
def piece_table(pieces: tuple[str, ...]) -> PieceTable:
    return PieceTable(pieces)


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words with their start mark, padded by 0, and their lengths."""
    lengths = np.array([len(w) + 1 for w in words])
    letters = np.zeros((len(words), lengths.max()), np.uint64)
    flat = np.frombuffer("".join(START + w for w in words).encode("utf-32-le", "surrogatepass"),
                         "<u4")
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = flat
    return letters, lengths


def _scaled(shares: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The scaled shares of pieces of ``n`` letters; unknown single letters have a small one."""
    own = shares[ids]
    if n == 1:
        own[ids == 0] = UNKNOWN
    return own * LETTER_SCALE ** n


def forward(found: list[np.ndarray], shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all segmentations of each word's first letters, and their scale's logarithm.

    ``shares`` has a row per piece id and a column per language. Sums are
    rescaled as they go, so that words of any length stay in range.
    """
    words, size = found[0].shape
    sums = np.zeros((size + 1, words, shares.shape[1]))
    scale = np.zeros((size + 1, words))
    sums[0] = 1
    for end in range(1, size + 1):
        for n in range(1, min(len(found), end) + 1):
            shift = np.exp(scale[end - n] - scale[end - 1])[:, None]
            sums[end] += sums[end - n] * shift * _scaled(shares, found[n - 1][:, end - n], n)
        top = sums[end].max(axis=1)
        top[top <= 0] = 1
        sums[end] /= top[:, None]
        scale[end] = scale[end - 1] + np.log(top)
    return sums, scale


def word_scores(table: PieceTable, shares: np.ndarray, words: list[str]) -> np.ndarray:
    """The log-probability of each word (rows) in each language (columns)."""
    scores = np.empty((len(words), shares.shape[1]))
    order = np.argsort([len(w) for w in words], kind="stable")
    start = 0
    while start < len(order):  # words of similar length share an array of bounded size
        longest = len(words[order[start]]) + 3
        stop = start + 1
        while (stop < len(order) and len(words[order[stop]]) <= longest
               and (stop - start) * longest < 60_000):
            stop += 1
        own = order[start:stop]
        letters, lengths = spelled([words[i] for i in own])
        sums, scale = forward(table.find(letters), shares)
        place = np.arange(len(own))
        scores[own] = (np.log(sums[lengths, place] + 1e-300) + scale[lengths, place][:, None]
                       - (lengths * np.log(LETTER_SCALE))[:, None])
        start = stop
    return scores


def expected_counts(table: PieceTable, prior: np.ndarray, words: Counter) -> np.ndarray:
    """How often each piece is used over all segmentations, weighed by ``prior``."""
    counts = np.zeros(table.size)
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    for length, group in by_length.items():
        for first in range(0, len(group), 4096):
            own = group[first:first + 4096]
            letters, _ = spelled(own)
            found = table.find(letters)
            ahead, scale = forward(found, prior[:, None])
            # Backwards over the same pieces: the words read from their ends.
            mirrored = [ids[:, ::-1] for ids in found]
            back, back_scale = forward(mirrored, prior[:, None])
            whole = np.log(ahead[-1][:, 0]) + scale[-1]
            times = np.array([words[w] for w in own], np.float64)
            for n, ids in enumerate(found, 1):
                for start in range(ids.shape[1]):
                    rest = length + 1 - start - n
                    share = np.exp(scale[start] + back_scale[rest] - whole) * (
                        ahead[start][:, 0] * back[rest][:, 0]
                        * _scaled(prior[:, None], ids[:, start], n)[:, 0])
                    counts += np.bincount(ids[:, start], share * times, table.size)
    return counts


@dataclass
class LanguageModel:
    """Languages, the vocabulary and each piece's share in each language."""

    langs: list[str]
    pieces: tuple[str, ...]
    shares: np.ndarray

    def __post_init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.langs)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; ``und`` without letters."""
        if not self.langs:
            return ["und"] * len(texts), [0.0] * len(texts)
        table = piece_table(self.pieces)
        split = [WORD.findall((t or "").lower()) for t in texts]
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        new = list({w for words in split for w in words}.difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, word_scores(table, self.shares, new)])
        langs, scores = [], []
        for words in split:
            if not words:
                langs.append("und")
                scores.append(0.0)
                continue
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            total = self.scores[rows].sum(axis=0)
            odds = np.exp(total - total.max())
            langs.append(self.langs[int(total.argmax())])
            scores.append(float(odds.max() / odds.sum()))
        return langs, scores


def read_vocabulary(model_file: str) -> tuple[str, ...]:
    """Lower-case word pieces of a SentencePiece vocabulary file, most frequent first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return tuple(p for p in pieces if p == p.lower()
                 and (p == START or WORD.fullmatch(p.removeprefix(START))))


def fit_language_model(docs: DataFrame, pieces: tuple[str, ...], lang_col: str = "lang",
                       text_col: str = "text", max_rows_per_lang: int = 4_000,
                       id_col: str = "doc_id") -> LanguageModel:
    """Learn each language's piece shares from at most about ``max_rows_per_lang`` documents each.

    Documents are picked by the hash of their id and text, the same ones on
    every run. Rows without a language are left out. The vocabulary's order
    gives the first guess of the shares (by Zipf's law), and the expected use of
    each piece in a language's words gives its shares there.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(F.col(lang_col)).count().collect()}
    keep = F.lit(1.0)
    for lang, size in sizes.items():
        if size > max_rows_per_lang:
            keep = F.when(F.col(lang_col) == lang, max_rows_per_lang / size).otherwise(keep)
    place = F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_003)) / 1_000_003
    prior = 1 / (np.arange(len(pieces) + 1) + 10.0)
    prior[0] = 0
    prior /= prior.sum()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        table = piece_table(pieces)

        def used() -> Iterator[pd.DataFrame]:
            for lang, own in words.items():
                counts = expected_counts(table, prior, own)
                piece = np.flatnonzero(counts[1:]) + 1
                yield pd.DataFrame({"lang": lang, "piece": piece, "uses": counts[piece]})
            words.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words.setdefault(lang, Counter()).update(WORD.findall((text or "").lower()))
            if sum(map(len, words.values())) > CACHED_WORDS:
                yield from used()
        yield from used()

    # At most one row per language and piece comes back.
    uses = (known.where(place < keep).select(F.col(lang_col).alias("lang"),
                                             F.col(text_col).alias("text"))
            .mapInPandas(counted, "lang string, piece long, uses double")
            .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
    langs = sorted(sizes)
    shares = np.full((len(pieces) + 1, len(langs)), 0.01)
    column = uses["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(np.int64)
    shares[uses["piece"].to_numpy(np.int64), column] += uses["uses"].to_numpy()
    shares[0] = 0
    return LanguageModel(langs, pieces, shares / shares.sum(axis=0, keepdims=True))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (its probability) for a text.

    Null texts and texts without letters are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.predict(list(texts[i:i + 500])) for i in range(0, len(texts), 500)]
            yield pd.DataFrame({"lang": [x for langs, _ in found for x in langs],
                                "score": [x for _, scores in found for x in scores]})

    return predict(text)

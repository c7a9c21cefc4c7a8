"""Text quality by a linear classifier with naive Bayes features.

A text is described by the set of its n-grams over word shapes (case,
digits, punctuation and repeated words), which carry over to any vocabulary, and
by the words themselves. Long runs without a space, as in Chinese, count in pieces
of bounded length, so that all of a text has a say. Each n-gram counts with its naive
Bayes log-count ratio between good and bad texts; a linear hinge-loss model
over these values is fitted by dual coordinate descent, and its margins are
turned into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHAPES = 1 << 16
DIMENSIONS = 2 * SHAPES  # those of shapes, then those of words
SHAPE_BITS = 20
CACHED_WORDS = 200_000

#: Words in pieces of at most 24 characters, and line breaks.
_PIECES = re.compile(r"\n|\S{1,24}")
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_codes: dict[str, int] = {}


def _case(match: re.Match) -> str:
    word = match[0]
    if word.isupper() and len(word) > 1:
        return "U"
    return "T" if word[0].isupper() else "l"


def word_shape(word: str) -> str:
    """The word with each run of letters as U, T or l (upper, title, lower case), digits as 0."""
    return _DIGITS.sub("0", _LETTERS.sub(_case, word))


def _code(word: str) -> int:
    """The hash of the word's shape in the low bits, of the word itself above them."""
    code = _codes.get(word)
    if code is None:
        if len(_codes) >= CACHED_WORDS:
            _codes.clear()
        raw = word.encode("utf-8", "replace")
        shape = zlib.crc32(word_shape(word).encode("utf-8", "replace")) % (1 << SHAPE_BITS)
        code = _codes[word] = zlib.crc32(raw) << SHAPE_BITS | shape
    return code


def text_features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text: one to three shapes, and single words."""
    words = _PIECES.findall(text or "")
    codes = np.fromiter(map(_code, words), np.uint64, len(words))
    shapes = codes & np.uint64((1 << SHAPE_BITS) - 1)
    shapes[1:][codes[1:] == codes[:-1]] = (1 << SHAPE_BITS) + 1  # the previous word again
    padded = np.concatenate([np.full(2, 1 << SHAPE_BITS, np.uint64), shapes])
    one, two, three = padded[2:], padded[1:-1], padded[:-2]
    mix = np.uint64(0x9E3779B97F4A7C15)
    pair = (two * mix) ^ (one + np.uint64(1))
    triple = ((pair * mix) ^ three) + np.uint64(7)
    grams = np.concatenate([one, pair, triple]) * mix
    own = (codes >> np.uint64(SHAPE_BITS)) * mix
    return np.unique(np.concatenate([
        grams >> np.uint64(48), (own >> np.uint64(48)) + np.uint64(SHAPES)]).astype(np.int64))


@dataclass(frozen=True)
class QualityModel:
    """Weights per hashed n-gram, a bias, and the line that turns margins into log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        margin = self.weights[text_features(text)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each n-gram's share among good texts over its share among bad ones."""
    counts = np.ones((2, DIMENSIONS))
    for own, label in zip(features, good, strict=True):
        counts[int(label), own] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(features: list[np.ndarray], good: np.ndarray, ratios: np.ndarray,
              cost: float = 0.01, epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent.

    Both classes weigh the same in the loss, however rare one of them is.
    """
    weights, bias = np.zeros(DIMENSIONS), 0.0
    sides = np.where(good, 1.0, -1.0)
    limits = cost * 0.5 / np.where(good, good.mean(), 1 - good.mean())
    values = [ratios[own] for own in features]
    norms = [v @ v + 1 for v in values]
    duals, order = np.zeros(len(features)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            gradient = sides[i] * (weights[features[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            step = (dual - duals[i]) * sides[i]
            if step:
                weights[features[i]] += step * values[i]
                bias += step
                duals[i] = dual
    return weights * ratios, bias


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the log-odds line through the margins (Platt's method).

    Softened targets keep the line finite when the classes separate perfectly.
    """
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    share = np.where(good, 0.5 / n_good, 0.5 / n_bad)
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (share * (p - target)) + 1e-4 * line
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        line = line - move * min(1.0, 2.0 / (np.abs(move).max() + 1e-12))
    return float(max(line[0], 1e-3)), float(line[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                      id_col: str = "doc_id", text_col: str = "text",
                      max_rows: int = 20_000) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad). Null labels are
    left out; an id with several labels takes their majority, ties as good.
    The sample is the ids with the smallest hashes, so it is the same on every
    run. With labels of one class only, or none, every text gets that class's
    side of an even score.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg((F.avg(label_col) >= 0.5).alias("good"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["id"].astype(str), "good": batch["good"],
                "grams": [text_features(t).astype("<i4").tobytes() for t in batch["text"]]})

    # The sample's bound is also the bound of what is broadcast and collected here.
    rows = (texts.join(F.broadcast(chosen), "id")
            .mapInPandas(described, "id string, good boolean, grams binary").toPandas())
    rows = rows.sort_values(["id", "grams"])
    good = rows["good"].to_numpy(bool)
    if not len(good) or good.all() or not good.any():
        side = 0.0 if not len(good) else (1.0 if good.all() else -1.0)
        return QualityModel(np.zeros(DIMENSIONS), side, 1.0, 0.0)
    features = [np.frombuffer(g, "<i4").astype(np.int64) for g in rows["grams"]]
    weights, bias = fit_hinge(features, good, log_count_ratios(features, good))
    margins = np.array([weights[own].sum() + bias for own in features])
    slope, shift = calibrate(margins, good)
    return QualityModel(weights, bias, slope, shift)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good; null scores as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)

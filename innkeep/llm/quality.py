"""Text quality by ordinal regression on graded ratings.

A cumulative-link model gives one score s to a text and cuts it by ordered thresholds:
P(grade <= k) = sigmoid(threshold_k - s).  All grades share the weights.  Features are
hashed: each word, its shape (letters, capitals and digits shortened, marks kept), and
whether it repeats the word before.  A text's score is the mean over its words, so long
and short texts compare.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.labelled import labelled_sample, returns_memory, text_parts
from innkeep.llm.words import PerWord, Words, by_slice, kept_by_worker, split_words
from innkeep.operators.admission import ship_package

ROWS_PER_GRADE = 1000  # bound of the labelled sample
BUCKETS = 1 << 15
_REPEAT, _SCALE = BUCKETS, 10.0


def word_shape(word: str) -> str:
    """'Thnd***' becomes 'Aa*' and 'B2b,' becomes 'A0a,'."""
    kinds = ("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word)
    return re.sub(r"(.)\1+", r"\1", "".join(kinds))


def _buckets(words: list[str]) -> list[tuple[int, int]]:
    hashed = lambda kind, x: zlib.crc32(f"{kind}{x}".encode()) % BUCKETS
    return [(hashed("w", w.lower()), hashed("s", word_shape(w))) for w in words]


def _repeats(words: Words) -> np.ndarray:
    """For each word, whether it equals the one before it in its text."""
    same = np.zeros(len(words.code), dtype=bool)
    same[1:] = (words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])
    return same


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) with one entry for each text and feature."""
    bucket = np.array(_buckets(words.distinct.to_pylist()), dtype=np.int64).reshape(-1, 2)[words.code]
    column = np.concatenate([bucket[:, 0], bucket[:, 1], np.full(len(words.code), _REPEAT)])
    value = np.concatenate([np.ones(2 * len(words.code)), _repeats(words)]) * _SCALE
    keys, place = np.unique(np.tile(words.row, 3) * (BUCKETS + 1) + column, return_inverse=True)
    row, column = np.divmod(keys, BUCKETS + 1)
    n = np.bincount(words.row, minlength=words.rows)
    return row, column, np.bincount(place, weights=value, minlength=len(keys)) / n[row]


def fit_grades(features: tuple, grade: np.ndarray, weight: np.ndarray, grades: int, steps: int = 400) -> dict:
    """Shared weights and `grades` - 1 ordered thresholds by maximum likelihood with Adam.

    `features` are (row, feature, value) as `text_features` returns them.
    """
    row, column, value = features
    rows = len(grade)
    weight = weight / weight.sum()
    # The parameters are the weights, the first threshold, and the logarithms of the steps to the next ones.
    p = np.zeros(BUCKETS + 1 + grades - 1)
    first, second = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, steps + 1):
        cuts = _thresholds(p[BUCKETS + 1 :])
        s = np.bincount(row, weights=value * p[column], minlength=rows)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        above, below = _sigmoid(edges[grade + 1] - s), _sigmoid(edges[grade] - s)
        chance = np.maximum(above - below, 1e-12)
        slope = weight * (1 - above - below)
        grad = np.zeros_like(p)
        grad[: BUCKETS + 1] = np.bincount(column, weights=value * slope[row], minlength=BUCKETS + 1) + 1e-5 * p[: BUCKETS + 1]
        by_cut = np.bincount(grade, weights=-weight * above * (1 - above) / chance, minlength=grades)[:-1]
        by_cut += np.bincount(grade, weights=weight * below * (1 - below) / chance, minlength=grades)[1:]
        later = np.cumsum(by_cut[::-1])[::-1]  # a step moves its own threshold and all after it
        grad[BUCKETS + 1] = later[0]
        grad[BUCKETS + 2 :] = later[1:] * np.exp(p[BUCKETS + 2 :])
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        p -= 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-10)
    return {"w": p[: BUCKETS + 1], "cuts": _thresholds(p[BUCKETS + 1 :])}


def _thresholds(p: np.ndarray) -> np.ndarray:
    return p[0] + np.concatenate([[0.0], np.cumsum(np.exp(p[1:]))])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


@returns_memory
def fit_quality(docs: DataFrame, ratings: DataFrame, grades: int, rows_per_grade: int = ROWS_PER_GRADE) -> dict:
    """Fits on `ratings` (doc_id, grade from 0 to `grades` - 1), at most `rows_per_grade` documents of each grade.

    Without any rated document every text gets the same score and the middle of the scale.
    """
    rows = labelled_sample(docs, ratings, "grade", {g: rows_per_grade for g in range(grades)})
    if not rows:
        return {"w": np.zeros(BUCKETS + 1), "cuts": np.arange(grades - 1) - (grades - 2) / 2}
    parts = [(start, text_features(split_words(texts))) for start, texts in text_parts(rows)]
    row = np.concatenate([start + found[0] for start, found in parts])
    features = (row, *(np.concatenate([found[k] for _, found in parts]) for k in (1, 2)))
    return fit_grades(features, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), grades)


class _Scorer:
    def __init__(self, w: np.ndarray):
        self.w = w
        self.known = PerWord(lambda words: [w[a] + w[b] for a, b in _buckets(words)])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        each = np.array(self.known(words.distinct), dtype=float)[words.code] if len(words.code) else np.zeros(0)
        each = each + self.w[_REPEAT] * _repeats(words)
        n = np.maximum(np.bincount(words.row, minlength=words.rows), 1)
        return _SCALE * np.bincount(words.row, weights=each, minlength=words.rows) / n


def quality_score(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """The score s of each whole text; 0 for null and empty texts."""
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast({"given": model["w"]})

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(by_slice(texts, kept_by_worker(shared, _Scorer)))

    return score(F.col(text))


def at_least(score: Column, model: dict, grade: int) -> Column:
    """Probability that a text deserves `grade` or better."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(model["cuts"][grade - 1])) - score))


def expected_grade(score: Column, model: dict) -> Column:
    return sum((at_least(score, model, k + 1) for k in range(1, len(model["cuts"]))), at_least(score, model, 1))

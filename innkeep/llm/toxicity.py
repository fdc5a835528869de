"""Toxicity by compression distance.

There are two zstandard dictionaries: one trained on ordinary text, and one that adds the
words for which toxic documents give clear evidence, however rare their language is.
Both compressors share what ordinary text holds; the toxic one also knows the segments
that keep coming back in toxic text only.  Each window of a text is compressed with
both.  A window that the toxic dictionary makes shorter speaks for toxicity.  Abuse is
a word here and there in otherwise ordinary prose, so a window is one word, padded
because the compressor finds no match in the last bytes of its input.

A document's gains are summed up by their maximum and by the share of windows above
several thresholds.  A logistic curve calibrates these on documents that the
dictionaries in use have not seen.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.labelled import labelled_sample, returns_memory, text_parts
from innkeep.llm.words import PerWord, Words, by_slice, kept_by_worker, split_words
from innkeep.operators.admission import ship_package

TOXIC_ROWS, ORDINARY_ROWS = 1000, 3000  # bound of the labelled sample
ORDINARY_BYTES = 65_536
EVIDENCE = 15.0  # log-likelihood ratio of a toxic word; chance alone gives it to one word in 10,000
FOLDS = 3
_GAINS = (1, 2, 3, 5, 8)


def letter_words(texts: pa.Array) -> Words:
    """Runs of letters in lower case."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    return split_words(pc.replace_substring_regex(lower, pattern=r"[^\p{L}]+", replacement=" "))


def _dictionary(samples: list[str], size: int) -> str:
    """A trained dictionary; the samples themselves if they are too few to train on."""
    data = [s.encode() for s in samples if len(s) > 8]
    try:
        content = zstd.train_dictionary(size, data).as_bytes()
    except zstd.ZstdError:
        content = b" ".join(data)[-size:]
    return content.decode(errors="ignore")


def evidence(toxic: int, toxic_docs: int, ordinary: int, ordinary_docs: int) -> float:
    """Log-likelihood ratio (G squared) that a word found in so many documents of each kind prefers one of them."""
    found, docs = toxic + ordinary, toxic_docs + ordinary_docs
    cells = (
        (toxic, found, toxic_docs), (ordinary, found, ordinary_docs),
        (toxic_docs - toxic, docs - found, toxic_docs), (ordinary_docs - ordinary, docs - found, ordinary_docs),
    )
    return 2 * sum(n * math.log(n * docs / (row * column)) for n, row, column in cells if n)


def train_dictionaries(toxic: list[set[str]], ordinary: list[set[str]]) -> tuple[str, str]:
    """(ordinary, toxic) dictionaries from the distinct words of each document.

    The toxic one holds all words that are at least eight times as frequent in toxic
    documents as in ordinary ones, if that is more than chance.
    """
    in_toxic, in_ordinary = Counter(w for d in toxic for w in d), Counter(w for d in ordinary for w in d)

    def marks(word: str) -> bool:
        ratio = (in_toxic[word] + 0.5) / (len(toxic) + 1) / ((in_ordinary[word] + 0.5) / (len(ordinary) + 1))
        return ratio >= 8

    abuse = {w for w, n in in_toxic.items() if marks(w) and evidence(n, len(toxic), in_ordinary[w], len(ordinary)) >= EVIDENCE}
    common = {w for w, n in in_ordinary.items() if n >= 2 and not marks(w)}
    plain = _dictionary([" ".join(sorted(d & common)) for d in ordinary], ORDINARY_BYTES)
    # Training would cut segments anywhere and leave out rare words; with spaces around it, each word can be matched whole.
    return plain, " ".join(["", *sorted(abuse), ""])


def _wide(text: str) -> bytes:
    """Four bytes for each character.

    A match costs about three bytes whatever its length, so in plain text it would
    hardly pay for a short word.  Here each matched character saves four.
    """
    return b"".join(zlib.crc32(c.encode()).to_bytes(4, "little") for c in text)


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    settings = zstd.ZstdCompressionParameters(
        window_log=19, chain_log=19, hash_log=18, search_log=5, min_match=7, target_length=64,
        strategy=zstd.STRATEGY_LAZY2, write_checksum=0, write_content_size=0, write_dict_id=0,
        format=zstd.FORMAT_ZSTD1_MAGICLESS,
    )
    content = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=content, compression_params=settings)


class CompressionDistance:
    """Measures how much shorter the toxic dictionary makes the windows of a text."""

    def __init__(self, dictionaries: tuple[str, str]):
        plain, abuse = dictionaries
        self.plain, self.toxic = _compressor(_wide(plain + "   ")), _compressor(_wide(plain + abuse + "   "))
        # Length of a window that is one match, whatever its word.
        whole = [len(self.toxic.compress(_wide(f" {w}   "))) for w in abuse.split()]
        self.whole = int(np.median(whole)) + 1 if whole else 0
        self.known = PerWord(self._gains)

    def _gains(self, words: list[str]) -> list[int]:
        windows = [_wide(f" {w}   ") for w in words]
        lengths = [(len(self.plain.compress(w)), len(self.toxic.compress(w))) for w in windows]
        return [plain - toxic if toxic <= self.whole else 0 for plain, toxic in lengths]

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row per text: the largest gain, the share of windows from each gain up, and how many gain at all."""
        words = letter_words(texts)
        gain = np.array(self.known(words.distinct), dtype=float)[words.code] if len(words.code) else np.zeros(0)
        n = np.bincount(words.row, minlength=words.rows)
        most = np.zeros(words.rows)
        np.maximum.at(most, words.row, gain)
        above = {g: np.bincount(words.row[gain >= g], minlength=words.rows) for g in _GAINS}
        return np.column_stack([most, *(above[g] / np.maximum(n, 1) for g in _GAINS), np.log1p(above[2])])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict:
    """Newton's method with a small ridge."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    weight = weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + 1e-3 * w)
    return {"mean": mean, "spread": spread, "w": w}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


@returns_memory
def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, ordinary_rows: int = ORDINARY_ROWS) -> dict:
    """Dictionaries and calibration from at most `toxic_rows` + `ordinary_rows` labelled documents.

    With no toxic or no ordinary example the score is constant: the share of toxic labels.
    """
    rows = labelled_sample(docs, labels, "toxic", {1: toxic_rows, 0: ordinary_rows})
    found, seen = [], {}
    for start, texts in text_parts(rows):
        words = letter_words(texts)
        names = words.distinct.to_pylist()
        edges = np.searchsorted(words.row, np.arange(words.rows + 1))
        for (text, label, weight), a, b in zip(rows[start:], edges, edges[1:]):
            own = {sys.intern(names[k]) for k in np.unique(words.code[a:b])}
            longest = max(own, key=lambda w: (len(w), w), default="")
            earlier = seen.setdefault(longest, own)
            if earlier is not own and 2 * len(own & earlier) > len(own | earlier):
                continue  # another copy of a document, which would make its own words look common
            found.append((text, label, weight, own))
    if len({r[1] for r in found}) < 2:
        return {"constant": float(np.mean([r[1] for r in found])) if found else 0.0}

    def trained(part: list) -> tuple[str, str]:
        return train_dictionaries([r[3] for r in part if r[1]], [r[3] for r in part if not r[1]])

    x, y, weight = [], [], []
    for fold in range(FOLDS):
        unseen = found[fold::FOLDS]
        distance = CompressionDistance(trained([r for i, r in enumerate(found) if i % FOLDS != fold]))
        if unseen:
            x += [distance.features(texts) for _, texts in text_parts(unseen)]
            y += [r[1] for r in unseen]
            weight += [r[2] for r in unseen]
    return {"dictionaries": trained(found), "curve": _logistic(np.vstack(x), np.array(y), np.array(weight))}


def toxicity(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """Probability from 0 to 1 that each whole text is toxic; null and empty texts get that of a text without signs."""
    if "constant" in model:
        return F.lit(model["constant"])
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast({"given": model["dictionaries"]})
    curve = model["curve"]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        distance = kept_by_worker(shared, CompressionDistance)

        def chance(part: pa.Array) -> np.ndarray:
            x = (distance.features(part) - curve["mean"]) / curve["spread"]
            return _sigmoid(np.column_stack([x, np.ones(len(x))]) @ curve["w"])

        return pa.array(by_slice(texts, chance))

    return score(F.col(text))

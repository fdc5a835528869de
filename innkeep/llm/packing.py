"""Packs tokenised documents into as few fixed-length training sequences as it can.

Only the histogram of piece lengths decides a packing, and it has at most one entry
per length.  The Spark driver therefore plans on counts: it opens sequences with the
longest pieces, fills each gap exactly with one, two or three pieces whose lengths
add up to it, and gives what stays open the longest piece that fits.  Each step says
how many sequences take how many pieces of a length, so a plan has a few thousand
rows for any number of documents.  Tasks then number the pieces of each length and
look their place up in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.words import kept_by_worker, slices, split_words
from innkeep.llm.workspace import Workspace
from innkeep.operators.admission import ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces of one length are numbered in this many parts, so a very common length is spread over tasks.
PARTS = 1024
_RANK_BITS = 42


# Such a tokenizer always parts a Latin letter from these marks, so a space between them changes no id.
# The letter U+0130 is left out: in lower case it ends with a combining mark, which stays with the next one.
_MARK_AFTER_LETTER = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([.,;:!?%$&*#])"
_BETWEEN = "0"  # a word that stands between others when many are encoded at once
_TOGETHER = 256


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so each distinct word
    is encoded once and its ids are reused wherever it stands.  The words are forgotten
    when there are over `limit` of them, which changes no result.
    """

    def __init__(self, definition: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model, self.limit = Tokenizer.from_str(definition), limit
        self.between = self.model.encode(_BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.number, self.ids, self.size = {}, np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        found = [x.ids for x in self.model.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum())), size

    def _encoded_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words without `_BETWEEN`, many to a text."""
        texts = [f" {_BETWEEN} ".join([*words[i : i + _TOGETHER], ""]) for i in range(0, len(words), _TOGETHER)]
        ids, _ = self._encoded(texts)
        ends = np.flatnonzero(ids == self.between[0])
        if len(ends) != len(words):
            return self._encoded(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.number]
        if len(self.between) == 1:
            alone = [w for w in new if _BETWEEN in w]
            new = [w for w in new if _BETWEEN not in w]
            parts = [(new, self._encoded_together), (alone, self._encoded)]
        else:
            parts = [(new, self._encoded)]
        for some, encode in parts:
            if some:
                ids, size = encode(some)
                self.number.update(zip(some, range(len(self.size), len(self.size) + len(some))))
                self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by `end_id`, and where each text begins."""
        if len(self.number) > self.limit:
            self._forget()
        words = split_words(pc.replace_substring_regex(texts, _MARK_AFTER_LETTER, r"\1 \2"))
        distinct = words.distinct.to_pylist()
        self._learn(distinct)
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[words.code]
        size = self.size[number]
        counts = np.bincount(words.row, weights=size, minlength=words.rows).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(counts + 1)])
        # Token k of all words lands k places on, plus one for the closing id of each earlier text.
        first = np.cumsum(self.size) - self.size
        source = np.repeat(first[number] - (np.cumsum(size) - size), size)
        source += np.arange(len(source))
        ids = np.full(begins[-1], end_id, dtype=np.uint32)
        inner = np.ones(len(ids), dtype=bool)
        inner[begins[1:] - 1] = False
        ids[inner] = self.ids[source]
        return ids, begins


def tokenised_pieces(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of each document: its length and the checksum of its ids.

    A document is its token ids and then `end_id`; a null or empty text is `end_id`
    alone.  Only documents longer than `capacity` are cut.  The checksum is the CRC-32
    of the ids as little-endian unsigned 32-bit numbers.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast({"given": definition})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(shared, WordTokenizer)
        for batch in batches:
            for part in slices(batch):
                ids, begins = encode(part.column("text"), end_id)
                rows = []
                for doc_id, first, last in zip(part.column("doc_id").to_pylist(), begins, begins[1:]):
                    for piece, start in enumerate(range(first, last, capacity)):
                        end = min(start + capacity, last)
                        rows.append((doc_id, piece, start - first, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


class _Gaps:
    """Counts of unplaced pieces by length, and the combinations that fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self.pairs = None

    def take(self, length: int, pieces: int) -> None:
        self.left[length] -= pieces
        if not self.left[length]:
            self.pairs = None  # sums that used this length may be gone

    def pair_sums(self) -> np.ndarray:
        """Whether some two lengths still in stock add up to each sum."""
        if self.pairs is None:
            there = np.fft.rfft((self.left > 0).astype(float), 2 * len(self.left))
            self.pairs = np.fft.irfft(there * there, 2 * len(self.left))[: len(self.left)] > 0.5
        return self.pairs

    def pair(self, gap: int, besides: int = 0) -> tuple[int, ...]:
        """Two lengths that add up to the gap, those with the most pieces first; `besides` is taken already."""
        if gap < 2:
            return ()
        left = self.left
        if besides:
            left = left.copy()
            left[besides] -= 1
        a = np.arange(1, gap // 2 + 1)
        uses = np.minimum(left[a], left[gap - a])
        if gap % 2 == 0:
            uses[-1] = left[gap // 2] // 2
        best = int(np.argmax(uses))
        return (int(a[best]), int(gap - a[best])) if uses[best] > 0 else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths in stock that fill the gap exactly, or nothing."""
        if self.left[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        third = np.arange(gap - 2, 0, -1)
        for c in third[(self.left[third] > 0) & self.pair_sums()[gap - third]]:
            if found := self.pair(gap - int(c), besides=int(c)):
                return (int(c), *found)
        return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places `counts` pieces of each length; rows of (length, first piece, copies, first sequence, offset).

    Pieces of a length are numbered from 0.  From `first piece` on, each sequence from
    `first sequence` on takes `copies` of them, laid one after another from `offset`.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    gaps, used, plan, sequences = _Gaps(left), np.zeros(capacity + 1, dtype=np.int64), [], 0

    def place(length: int, copies: int, sequence: int, n: int, offset: int) -> None:
        plan.append((length, int(used[length]), copies, sequence, offset))
        used[length] += n * copies
        gaps.take(length, n * copies)

    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            copies = int(min(capacity // longest, left[longest]))
            n = int(left[longest] // copies)
            place(longest, copies, sequences, n, 0)
            open_runs = [(sequences, n, copies * longest)]
            sequences += n
            while open_runs:
                first, n, filled = open_runs.pop()
                gap = capacity - filled
                if not gap:
                    continue
                found = gaps.exact(gap)
                if not found:  # the longest piece that fits
                    fits = np.flatnonzero(left[1 : gap + 1])
                    if not len(fits):
                        continue
                    found = (int(fits[-1]) + 1,)
                need = {x: found.count(x) for x in found}
                served = min(n, *(int(left[x]) // k for x, k in need.items()))
                if served < n:
                    open_runs.append((first + served, n - served, filled))
                for length, copies in need.items():
                    place(length, copies, first, served, filled)
                    filled += length * copies
                open_runs.append((first, served, filled))
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    `definition` is the JSON text of a tokenizer that drops white space.  Repeated rows
    and null ids are packed like any others, other columns are ignored, and an empty
    table gives an empty result.  Sequences are numbered from 0 and filled from offset 0
    without gaps.
    """
    work = Workspace(docs.sparkSession)
    pieces = work.keep(
        tokenised_pieces(docs, definition, capacity, end_id)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")),
        "pieces",
    )
    sizes = work.keep(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "sizes")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    keys = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(inside) - 1)
        .join(before, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank"))
    )

    def lay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            step = plan[np.searchsorted(keys, (length << _RANK_BITS) + rank, side="right") - 1]
            nth = rank - step[:, 1]
            out = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            out += [pa.array(step[:, 3] + nth // step[:, 2]), pa.array(step[:, 4] + nth % step[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(out, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(lay, PIECES + ", sequence_id long, offset long")

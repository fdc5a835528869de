"""Arrow batches of texts as flat word arrays, for functions that run inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  Work per word is done once for each distinct word of a
slice and spread over its occurrences with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text held at a time by one task; a single longer text is still handled whole.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    distinct: pa.Array   # distinct words
    code: np.ndarray     # for each occurrence, its place in `distinct`
    row: np.ndarray      # for each occurrence, the row it belongs to
    rows: int


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about `limit` bytes."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def by_slice(texts: pa.Array, score: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """A number for each text, with only a few texts' words held at a time."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    return np.concatenate([score(part.column("text")) for part in slices(batch)] or [np.zeros(0)])


def split_words(texts: pa.Array) -> Words:
    """Words of each text; a null text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat = parts.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    filled = pc.not_equal(pc.binary_length(flat), 0)
    coded = flat.filter(filled).dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    return Words(coded.dictionary, code, row[filled.to_numpy(zero_copy_only=False)], len(texts))


def kept_by_worker(shared, make: Callable):
    """The object `make(given)`, built once in each Python worker and kept between its tasks.

    `shared` is a broadcast of {"given": value}.  A worker holds on to its copy, so what
    the object has learnt about words serves the next task too.
    """
    if "made" not in shared.value:
        shared.value["made"] = make(shared.value["given"])
    return shared.value["made"]


class PerWord:
    """Remembers a number for each word seen by a task, so that it is computed once.

    `compute` takes a list of new words and returns their numbers.  The memory is
    emptied when it holds `limit` words, which costs time but changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 100_000):
        self.compute, self.limit, self.seen = compute, limit, {}

    def __call__(self, distinct: pa.Array) -> list:
        words = distinct.to_pylist()
        if len(self.seen) > self.limit:
            self.seen = {}
        new = [w for w in words if w not in self.seen]
        self.seen.update(zip(new, self.compute(new)))
        return [self.seen[w] for w in words]

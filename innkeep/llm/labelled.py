"""Bounded samples of labelled documents for fitting classifiers on the Spark driver."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that no classifier may learn from."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def returns_memory(fit: Callable) -> Callable:
    """Hands freed memory back to the system when `fit` ends.

    The C library would keep it, next to the JVM's, for as long as the session lasts.
    """

    @functools.wraps(fit)
    def run(*args, **kwargs):
        try:
            return fit(*args, **kwargs)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries may not
            if trim:
                trim(0)

    return run


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> list[tuple[str, int, float]]:
    """(text, label, weight) of at most `most[value]` documents for each label value.

    Documents are drawn by a hash of their id, so reruns agree.  A weight says how many
    labelled documents a drawn one stands for.  Null labels and labels of absent
    documents are ignored; of repeated rows of one id the least text counts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label is not null").distinct()
    total = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = None
    for value, n in most.items():
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        chosen = some if chosen is None else chosen.unionByName(some)
    # `chosen` has at most sum(most.values()) ids.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    )
    return [(r["text"] or "", r["label"], max(1.0, total[r["label"]] / most[r["label"]])) for r in rows]


def text_parts(rows: list[tuple], documents: int = 200) -> Iterator[tuple[int, pa.Array]]:
    """The texts of a sample in runs of a few documents, with the place of the first: little is held at a time."""
    for start in range(0, len(rows), documents):
        yield start, pa.array([r[0] for r in rows[start : start + documents]], pa.string())

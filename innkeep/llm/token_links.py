"""Links between the tokens that two tokenizers make of the same text.

Where a token of A and a token of B end at the same byte, both sequences are cut.  Between
two cuts lies a group, and each A token of a group is linked with each B token of it.

Cuts are found for a whole batch at once.  One NumPy state vector holds an A and a B pointer
for every document; each step moves the pointer that is behind, or both where the tokens end
together, and emits the cuts and the blocks of links they close.  Finished documents leave the
vector.  A long document is worked on in several places at once, so it costs few steps.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.words import kept_by_worker, slices
from innkeep.llm.workspace import Workspace
from innkeep.operators.admission import ship_package

CHUNK_BYTES = 2 << 20   # text whose links are numbered together
STRIDE = 2048           # bytes after which a document is also worked on from another place
# How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_BESIDE_SPACE = r"^ | $| [\t-\r \x{85}\p{Z}]|[\t-\r \x{85}\p{Z}] "


class Tokens(NamedTuple):
    """Token ids of several texts in a row."""

    ids: np.ndarray
    begin: np.ndarray   # where each text begins in `ids`, and the end
    last: np.ndarray    # byte behind each token, counted from the start of all texts


class Groups(NamedTuple):
    """Blocks of links: A tokens from a0 to a1 with B tokens from b0 to b1."""

    a0: np.ndarray
    a1: np.ndarray
    b0: np.ndarray
    b1: np.ndarray


class TokenizerPair:
    """Both tokenizers, and the bytes of their tokens.

    `ranks` is the content of a rank file: a token in base64 and its id on each line.
    `pieces` is the content of a sentencepiece model.
    """

    def __init__(self, definitions: tuple[bytes, bytes]):
        import sentencepiece
        import tiktoken

        ranks, model = definitions
        entries = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=entries, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.b.id_to_piece(list(range(self.b.vocab_size())))
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)
        ]
        self.size_a = np.zeros(max(entries.values()) + 1, dtype=np.int64)
        self.size_a[list(entries.values())] = [len(token) for token in entries]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        # Words can be encoded one by one if no piece has a space behind another character.
        self.by_word = not any("\u2581" in p.lstrip("\u2581") for p in pieces)

    def __call__(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokens of each text behind a space; none where the tokens do not spell the text."""
        units, row = self._units(pc.fill_null(texts, ""))
        coded = units.dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False)
        distinct = coded.dictionary.to_pylist()
        b = self.b.encode(distinct, num_threads=1) if distinct else []
        spelt = [b"".join([self.bytes_b[i] for i in ids]) == b" " + unit.encode() for unit, ids in zip(distinct, b)]
        a = [self.a.encode_ordinary(" " + unit) for unit in distinct]
        whole = np.ones(len(texts), dtype=bool)
        whole[row[~np.array(spelt, dtype=bool)[code]]] = False
        code, row = code[whole[row]], row[whole[row]]
        return _tokens(a, self.size_a, code, row, len(texts)), _tokens(b, self.size_b, code, row, len(texts))

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """What can be encoded apart, and the text each unit belongs to: words between single spaces, or a whole text."""
        row = np.arange(len(texts))
        filled = np.asarray(pc.not_equal(texts, ""))
        split = filled & self.by_word & ~np.asarray(pc.match_substring_regex(texts, _SPACE_BESIDE_SPACE))
        words = pc.split_pattern(texts.filter(pa.array(split)), " ")
        units = pa.concat_arrays([words.flatten(), texts.filter(pa.array(filled & ~split))])
        row = np.concatenate([np.repeat(row[split], pc.list_value_length(words).to_numpy()), row[filled & ~split]])
        order = np.argsort(row, kind="stable")
        return units.take(pa.array(order)), row[order]


def _tokens(ids: list[list[int]], size: np.ndarray, code: np.ndarray, row: np.ndarray, texts: int) -> Tokens:
    """The ids of unit `code[k]` for each k, which belongs to text `row[k]`."""
    length = np.fromiter(map(len, ids), np.int64, len(ids))
    first = np.cumsum(length) - length
    of_unit = length[code]
    source = np.repeat(first[code] - (np.cumsum(of_unit) - of_unit), of_unit)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, length.sum())[source + np.arange(len(source))]
    begin = np.cumsum(np.bincount(row, weights=of_unit, minlength=texts).astype(np.int64))
    return Tokens(flat, np.concatenate([[0], begin]), np.cumsum(size[flat]))


def aligned_groups(a: Tokens, b: Tokens, stride: int = STRIDE) -> Groups:
    """The groups of all texts, in the order of the texts.

    A lane starts at the first token of a text, and one more after every `stride` bytes.
    It looks for the first cut from there on, and emits the groups up to the first cut at
    or behind the start of the next lane, which that lane finds for itself.
    """
    texts = np.flatnonzero(np.diff(a.begin))
    start = np.concatenate([[0], a.last])[a.begin[texts]]
    stop = a.last[a.begin[texts + 1] - 1]
    lanes = -(-(stop - start) // stride)
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    first = np.repeat(start, lanes) + nth * stride
    until = np.minimum(first + stride, np.repeat(stop, lanes))
    # State: pointers to the current tokens, where the open group began, and whether that is known.
    i, j = np.searchsorted(a.last, first, side="right"), np.searchsorted(b.last, first, side="right")
    inside = nth > 0
    i[inside], j[inside] = np.searchsorted(a.last, first[inside]), np.searchsorted(b.last, first[inside])
    a0, b0, known = i.copy(), j.copy(), ~inside
    found = []
    while len(i):
        end_a, end_b = a.last[i], b.last[j]
        cut = end_a == end_b
        i += end_a <= end_b
        j += end_b <= end_a
        if cut.any():
            closed = cut & known
            found.append((a0[closed], i[closed], b0[closed], j[closed]))
            a0[cut], b0[cut] = i[cut], j[cut]
            known |= cut
            going = ~(cut & (end_a >= until))
            if not going.all():
                i, j, a0, b0, known, until = (x[going] for x in (i, j, a0, b0, known, until))
    if not found:
        return Groups(*[np.zeros(0, np.int64)] * 4)
    columns = [np.concatenate(x) for x in zip(*found)]
    order = np.argsort(columns[0])
    return Groups(*[x[order] for x in columns])


def group_digests(a: Tokens, b: Tokens, groups: Groups) -> list[str]:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; an empty string for a text without tokens."""
    size_a, size_b = groups.a1 - groups.a0, groups.b1 - groups.b0
    ids = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    ids[np.arange(len(a.ids)) + np.repeat(groups.b0, size_a)] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(groups.a1, size_b)] = b.ids
    begin = a.begin + b.begin
    mark = np.full(len(ids), ord(","), dtype=np.uint8)
    mark[groups.a1 + groups.b0 - 1] = ord("|")
    mark[groups.a1 + groups.b1 - 1] = ord(";")
    mark[begin[1:][np.diff(begin) > 0] - 1] = 0
    known = np.arange(ids.max(initial=0) + 1)
    digits = known.astype("S")                      # zero bytes behind the last digit
    written = np.empty((len(ids), digits.itemsize + 1), dtype=np.uint8)
    written[:, :-1] = digits.view(np.uint8).reshape(len(known), -1)[ids]
    written[:, -1] = mark
    used = written > 0
    edge = np.concatenate([[0], np.cumsum(np.count_nonzero(used, axis=1))])[begin]
    flat = written[used].tobytes()
    return [hashlib.sha256(flat[i:j]).hexdigest() if j > i else "" for i, j in zip(edge.tolist(), edge[1:].tolist())]


_LINKED = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary()),
    ("place", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64()),
])
_LINKED_SQL = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
    "place int, a int, b int, docs long"
)
_RESULT_SQL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _batch(**columns) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _LINKED], schema=_LINKED
    )


def linked_chunk(chunk: int, doc_id: pa.Array, a: Tokens, b: Tokens) -> Iterator[pa.RecordBatch]:
    """One row per document, and one per id pair that is linked in the chunk.

    `links` holds, for each distinct pair of a document, its `place` among the chunk's pairs
    and how often it is linked there.  `docs` is the number of the chunk's documents with the pair.
    """
    groups = aligned_groups(a, b)
    text = np.searchsorted(a.begin, groups.a0, side="right") - 1
    size_b = groups.b1 - groups.b0
    links = (groups.a1 - groups.a0) * size_b
    group = np.repeat(np.arange(len(links)), links)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    ids_a, ids_b = a.ids[groups.a0[group] + nth // size_b[group]], b.ids[groups.b0[group] + nth % size_b[group]]
    place, pairs = pd.factorize(ids_a << 32 | ids_b)
    code, of_text = pd.factorize(text[group] * len(pairs) + place)   # distinct pairs of each text, in the order of the texts
    held = np.stack([of_text % max(len(pairs), 1), np.bincount(code, minlength=len(of_text))], axis=1).astype("<u4")
    texts = len(doc_id)
    edge = np.searchsorted(of_text, np.arange(texts + 1) * len(pairs)) if len(pairs) else np.zeros(texts + 1, dtype=np.int64)
    yield _batch(
        chunk=np.full(texts, chunk), doc_id=doc_id, n_a=np.diff(a.begin), n_b=np.diff(b.begin),
        n_groups=np.bincount(text, minlength=texts), n_links=np.bincount(text, weights=links, minlength=texts).astype(np.int64),
        groups_sha256=group_digests(a, b, groups), links=[held[i:j].tobytes() for i, j in zip(edge, edge[1:])],
    )
    yield _batch(
        chunk=np.full(len(pairs), chunk), place=np.arange(len(pairs)), a=pairs >> 32, b=pairs & 0xFFFFFFFF,
        docs=np.bincount(held[:, 0], minlength=len(pairs)),
    )


def _weigh(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds to each document of a chunk what the corpus-wide counts say about its links."""
    counts, best = np.zeros(pairs.num_rows, dtype=np.int64), np.zeros(pairs.num_rows, dtype=np.int64)
    place = pairs.column("place").to_numpy()
    counts[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    sums = []
    for links in docs.column("links"):
        held = np.frombuffer(links.as_buffer(), dtype="<u4").reshape(-1, 2).astype(np.int64)
        sums.append((held[:, 1] @ best[held[:, 0]], held[:, 1] @ counts[held[:, 0]]))
    n_best, count_sum = (pa.array([int(s[k]) for s in sums], pa.int64()) for k in (0, 1))
    columns = {name: docs.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table({**columns, "n_best": n_best, "count_sum": count_sum, "groups_sha256": docs.column("groups_sha256")})


def token_links(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers are linked in each document, and how usual its links are.

    A encodes a space and the text, B the text, before which it puts a space itself; strings of
    special tokens are ordinary text.  A null or empty text, and one whose tokens do not spell
    it, have no tokens, zeros and an empty groups_sha256.  Repeated rows and null ids count like
    any others; columns other than doc_id and text are ignored.

    The count of an id pair is the number of documents in which it is linked.  count_sum adds
    the counts of a document's links; n_best says for how many of them no pair with the same A
    id has a higher count.
    """
    ship_package()
    work = Workspace(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({"given": (ranks, pieces)})

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, chunk = kept_by_worker(shared, TokenizerPair), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, limit=CHUNK_BYTES):
                yield from linked_chunk(chunk, part.column("doc_id"), *encode(part.column("text")))
                chunk += 1

    rows = work.keep(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(link, _LINKED_SQL), "links"
    )
    pairs = rows.where("place is not null").select("chunk", "place", "a", "b", "docs")
    totals = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy("a"))  # at most one row per id of B
    counts = work.keep(totals.withColumn("best", (F.col("count") == highest).cast("long")), "counts")
    counted = pairs.join(counts, ["a", "b"]).select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    linked = rows.where("place is null").select("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    return linked.groupBy("chunk").cogroup(counted.groupBy("of_chunk")).applyInArrow(_weigh, _RESULT_SQL)

"""The trie of shared conversation beginnings, and the tokens that sharing saves.

A node is a distinct sequence of first turns.  Conversations are sorted by the digests of
their turns and cut into shards of even size, so a beginning that a third of all
conversations share is spread over many shards.  Each shard writes its part of the trie as
balanced parentheses: a node opens where its first conversation begins and closes behind its
last.  A range-min tree over blocks of the excess finds the closing parentheses, which
delimit the subtrees; ranks count the leaf pairs "()" inside them, and cumulative arrays give
their savings.  Only nodes on the first or last path of a shard can go on in another one.
Their figures are partial sums, which an aggregate adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.mixing import word_count
from innkeep.llm.workspace import Workspace
from innkeep.operators.admission import ship_package

TURNS_PER_SHARD = 300_000
DIGEST = 16  # bytes that stand for one turn
NO_ENDS = hashlib.sha256().hexdigest()
_IDS_PER_PIECE = 500

_NODES = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("ends", pa.list_(pa.string())),
])
_NODES_SQL = (
    "key binary, parent_key binary, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends array<string>"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Parentheses:
    """A balanced sequence of +1 (open) and -1 (close) with a range-min tree over blocks of its excess."""

    BLOCK = 32

    def __init__(self, steps: np.ndarray):
        self.excess = np.cumsum(steps, dtype=np.int32)
        blocks = -(-len(steps) // self.BLOCK)
        self.size = 1 << max(blocks - 1, 0).bit_length()
        # Behind the end the excess is so low that every search stops there.
        self.blocks = np.full((self.size, self.BLOCK), -2, dtype=np.int32)
        self.blocks.reshape(-1)[: len(steps)] = self.excess
        self.low = np.empty(2 * self.size, dtype=np.int32)
        self.low[self.size :] = self.blocks.min(axis=1)
        level = self.size
        while level > 1:
            self.low[level // 2 : level] = self.low[level : 2 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def close_of(self, opens: np.ndarray, part: int = 1 << 16) -> np.ndarray:
        """The place of the parenthesis that closes each of `opens`."""
        return np.concatenate([self._close_of(opens[i : i + part]) for i in range(0, len(opens), part)] or [opens])

    def _close_of(self, opens: np.ndarray) -> np.ndarray:
        want = self.excess[opens] - 1
        block, inside = np.divmod(opens, self.BLOCK)
        fits = (self.blocks[block] <= want[:, None]) & (np.arange(self.BLOCK) > inside[:, None])
        found = block * self.BLOCK + fits.argmax(axis=1)
        far = np.flatnonzero(~fits.any(axis=1))
        if len(far):
            block = self._next_block(block[far], want[far])
            found[far] = block * self.BLOCK + (self.blocks[block] <= want[far, None]).argmax(axis=1)
        return found

    def _next_block(self, block: np.ndarray, want: np.ndarray) -> np.ndarray:
        """The first later block whose least excess is at most `want`."""
        node, climbing = block + self.size, np.arange(len(block))
        while len(climbing):
            at = node[climbing]
            right = (at % 2 == 0) & (self.low[at ^ 1] <= want[climbing])
            node[climbing] = np.where(right, at + 1, at // 2)
            climbing = climbing[~right]
        while True:
            inner = np.flatnonzero(node < self.size)
            if not len(inner):
                return node - self.size
            left = 2 * node[inner]
            node[inner] = left + (self.low[left] > want[inner])


def _elements(path: bytes) -> np.ndarray:
    return np.frombuffer(path, dtype=np.uint64).reshape(-1, 2)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b)) // DIGEST
    differ = np.flatnonzero((_elements(a)[:n] != _elements(b)[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the nodes from the root down to `depth` on a path."""
    seen = hashlib.blake2b(digest_size=DIGEST)
    keys = [seen.digest()]
    for start in range(0, depth * DIGEST, DIGEST):
        seen.update(path[start : start + DIGEST])
        keys.append(seen.digest())
    return keys


class _Rows(NamedTuple):
    """Sorted conversations of a shard as flat arrays."""

    conv_id: np.ndarray
    path: pa.Array
    length: np.ndarray   # turns of each conversation
    begin: np.ndarray    # where its turns begin in `digest` and `words`
    digest: np.ndarray
    words: np.ndarray


def _rows(table: pa.Table) -> _Rows:
    table = table.take(pc.sort_indices(table, sort_keys=[("path", "ascending"), ("conv_id", "ascending")]))
    path = pa.concat_arrays(table.column("path").cast(pa.large_binary()).chunks)
    edges = np.frombuffer(path.buffers()[1], dtype=np.int64)[path.offset : path.offset + len(path) + 1]
    digest = np.frombuffer(path.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]].view(np.uint64).reshape(-1, 2)
    words = pa.concat_arrays([c.flatten() for c in table.column("words").chunks]).to_numpy(zero_copy_only=False)
    begin = (edges - edges[0]) // DIGEST
    return _Rows(table.column("conv_id").to_numpy(), path, np.diff(begin), begin[:-1], digest, words)


def _shared_with_previous(rows: _Rows) -> np.ndarray:
    """Turns that each conversation shares with the one before it; -1 for the first, which opens the root too."""
    most = np.minimum(rows.length, np.concatenate([[0], rows.length[:-1]]))
    row = np.repeat(np.arange(len(most)), most)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(most) - most, most)
    differs = np.flatnonzero((rows.digest[rows.begin[row] + turn] != rows.digest[rows.begin[row - 1] + turn]).any(axis=1))
    first = differs[np.diff(row[differs], prepend=-1) > 0]
    shared = most.copy()
    shared[row[first]] = turn[first]
    shared[0] = -1
    return shared


def shard_nodes(table: pa.Table, shard: int, before: bytes | None, after: bytes | None) -> pa.Table:
    """The nodes of one shard; `before` and `after` are the nearest paths in the neighbouring shards."""
    rows = _rows(table)
    n = len(rows.conv_id)
    shared = _shared_with_previous(rows)
    first, last = rows.path[0].as_py(), rows.path[-1].as_py()
    carried = -1 if before is None else shared_turns(before, first)
    onward = -1 if after is None else shared_turns(last, after)

    opened = rows.length - shared
    row = np.repeat(np.arange(n), opened)
    count = len(row)
    node = np.arange(count)
    depth = shared[row] + 1 + node - np.repeat(np.cumsum(opened) - opened, opened)
    closed_before = np.cumsum(np.concatenate([[0], rows.length[:-1] - shared[1:]]))
    opens = node + closed_before[row]
    steps = np.full(2 * count, -1, dtype=np.int8)
    steps[opens] = 1
    closes = Parentheses(steps).close_of(opens)
    end = node + (closes - opens + 1) // 2                      # first node behind the subtree
    row_end = np.append(row, n)[end]

    leaf_pairs = np.concatenate([[False], (steps[:-1] == 1) & (steps[1:] == -1)])
    if onward == rows.length[-1]:
        leaf_pairs[np.flatnonzero(leaf_pairs)[-1]] = False      # a later shard decides whether this node is a leaf
    leaf_rank = np.cumsum(leaf_pairs)
    word = np.where(depth > 0, np.append(rows.words, 0)[rows.begin[row] + depth - 1], 0)
    new = ~((row == 0) & (depth <= carried))                    # not counted by an earlier shard
    saved = np.concatenate([[0], np.cumsum((row_end - row - new) * word)])
    bounds = np.stack([row, row_end], axis=1).reshape(-1)
    least = np.minimum.reduceat(np.append(rows.conv_id, np.iinfo(np.int64).max), bounds)[::2]

    by_depth = np.sort(depth * (count + 1) + node)              # nodes of one depth stand together, in preorder
    children = np.sort((depth * (count + 1) + node)[new])
    below = (depth + 1) * (count + 1)
    n_children = np.searchsorted(children, below + end) - np.searchsorted(children, below + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * (count + 1) + node) - 1] % (count + 1)
    parent[0] = 0

    partial = ((row == 0) & (depth <= carried)) | ((row_end == n) & (depth <= onward))
    keys = np.full(count, None, dtype=object)
    for path, deepest, on_path in ((first, carried, row == 0), (last, onward, row_end == n)):
        mine = np.flatnonzero(on_path & (depth <= deepest))
        of_depth = prefix_keys(path, deepest) if len(mine) else []
        for v in mine:
            keys[v] = of_depth[depth[v]]
    parent_keys = keys[parent]
    parent_keys[0] = None

    ends_sha256, ends = np.full(count, NO_ENDS, dtype=object), np.full(count, None, dtype=object)
    ends_sha256[partial] = None
    deepest = np.flatnonzero(depth == rows.length[row])
    for v, a, b in zip(deepest.tolist(), row[deepest].tolist(), np.append(row, n)[deepest + 1].tolist()):
        ids = [str(c) for c in rows.conv_id[a:b].tolist()]
        if partial[v]:
            ends[v] = [",".join(ids[i : i + _IDS_PER_PIECE]) for i in range(0, len(ids), _IDS_PER_PIECE)]
        else:
            ends_sha256[v] = hashlib.sha256(",".join(ids).encode()).hexdigest()

    no_parent = (node == 0) | partial[parent]
    columns = [
        keys, parent_keys, np.full(count, shard), least, depth, pa.array(least[parent], mask=no_parent), row_end - row, n_children,
        leaf_rank[closes] - leaf_rank[opens], saved[end] - saved[node], ends_sha256, ends,
    ]
    return pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): the digests of a conversation's turns in a row, and the words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    step = F.struct("turn", digest.alias("digest"), word_count(text).alias("words"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    ordered = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words")
    )


def _joined_ends(pieces: DataFrame) -> DataFrame:
    """Digest of all conversation ids that end at a node, whose pieces lie in several shards."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, None
        for batch in batches:
            done = []
            for k, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if k == key:
                    seen.update(b"," + text.encode())
                    continue
                if key is not None:
                    done.append((key, seen.hexdigest()))
                key, seen = k, hashlib.sha256(text.encode())
            yield _digests(done)
        if key is not None:
            yield _digests([(key, seen.hexdigest())])

    rows = pieces.select("key", "shard", F.posexplode("ends").alias("piece", "ids"))
    ordered = rows.repartition("key").sortWithinPartitions("key", "shard", "piece")
    return ordered.select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has no turn, down.

    `turns` has conv_id, turn, role and text; other columns are ignored.  `conversations`
    (conv_id) may name conversations that have no turn.  Turns are ordered by `turn`, null
    first; turns of equal number, such as repeated rows, all count, in the order of their
    digests.  A null role or text is empty.  Rows without a conv_id belong to no conversation
    and are left out.  Without any conversation the result is empty.

    conv_id is the least conversation that begins with the sequence and n_convs their number.
    n_children, n_leaves and saved_tokens describe the subtree: saved_tokens counts the words
    of its nodes' last turns once for each conversation but one.  ends_sha256 is the SHA-256 of
    the ids of the conversations that end here, in ascending order and joined by commas.

    The digests of one conversation, 16 bytes a turn, must fit in a row.
    """
    ship_package()
    spark = turns.sparkSession
    work = Workspace(spark)
    paths = work.keep(conversation_paths(turns, conversations), "paths")
    total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // turns_per_shard))
    ranged = paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    ranged = work.keep(ranged, "shards")
    order = Window.orderBy("shard")  # one row per shard
    edges = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")
    )

    def build(rows: pa.Table, edge: pa.Table) -> pa.Table:
        return shard_nodes(rows, *(edge.column(c)[0].as_py() for c in ("shard", "before", "after")))

    nodes = work.keep(ranged.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(build, _NODES_SQL), "nodes")
    work.drop("paths", "shards")
    partial = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = partial.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums
    )
    spine = merged.join(_joined_ends(partial.where("ends is not null")), "key", "left")
    spine = work.keep(spine.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))), "spine")
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.where("key is null")
    below_spine = whole.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key")
    on_spine = spine.join(parents, "parent_key", "left")
    return (
        whole.where("parent_key is null").select(*_RESULT)
        .unionByName(below_spine.select(*_RESULT)).unionByName(on_spine.select(*_RESULT))
    )

"""Near-duplicate documents by SuperMinHash signatures.

A document's set holds the hashes of its distinct runs of words.  SuperMinHash gives every
element a random permutation of the signature's slots and a rank that grows along it; a
slot keeps the least rank that reaches it.  Once every slot is below the next rank, no
later step can change the signature, so most documents need two or three steps.

Documents that agree in a band of the signature are candidates.  Documents with equal sets
count once.  Each candidate is first compared with the one it shares most bands with; the
links found join documents to components.  After that only candidates in different
components are still compared.  Bands that few documents share list their pairs.  Documents
of wider bands meet in tiles, where one matrix product counts what all sets of two tiles
have in common, and only the components joined are returned, never the pairs.  Every link
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import slices, split_words
from innkeep.llm.workspace import Workspace
from innkeep.operators.admission import ship_package
from innkeep.operators.components import component_labels

BANDS, ROWS = 32, 5  # at a similarity of 0.8 they miss one pair in 300,000
SHINGLE, PERCENT = 5, 80
_RANK = 48  # bits of a value below its step
_SLOTS = BANDS * ROWS
LISTED = 8  # members of a band that lists its pairs
TILE_ROWS, TILE_ELEMENTS = 512, 500_000  # sets in a tile, and their elements together
_COLUMNS = 2048  # elements in one matrix product
_PER_LONG = 16  # a sketch keeps four bits of each slot, so many of them to a 64-bit number


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct runs of `width` words in each text, sorted; A-Z count as a-z.

    A text with fewer words has one run of them all, a text without words none.
    """
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()], dtype=np.uint64)
    each = distinct[words.code] if len(words.code) else np.zeros(0, np.uint64)
    n = np.bincount(words.row, minlength=words.rows)
    first = np.cumsum(n) - n
    size = np.minimum(n, width)[words.row]  # words in a run of this text
    place = np.arange(len(each)) - first[words.row]
    starts = np.flatnonzero(place + size <= n[words.row])
    found = np.zeros(len(starts), np.uint64)
    for k in range(width):
        inside = k < size[starts]
        found[inside] = mix(found[inside] + each[starts[inside] + k] + np.uint64(0x9E3779B97F4A7C15))
    row = words.row[starts]
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def signatures(row: np.ndarray, element: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """SuperMinHash: one row of `slots` values per set; sets without elements keep the largest value."""
    sign = np.full((rows, slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    swaps: list[np.ndarray] = []
    for step in range(slots):
        draw = mix(element + np.uint64((step + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        # Step `step` of each element's shuffle: swap this place with a random later one.
        to = step + ((draw >> np.uint64(40)) % np.uint64(slots - step)).astype(np.int64)
        slot = to.copy()
        for earlier in range(step - 1, -1, -1):
            slot = np.where(slot == swaps[earlier], earlier, slot)
        rank = (np.uint64(step) << np.uint64(_RANK)) | (mix(draw) >> np.uint64(64 - _RANK))
        np.minimum.at(sign.reshape(-1), row * slots + slot, rank)
        swaps.append(to)
        active = (sign.max(axis=1) >> np.uint64(_RANK)) > step
        keep = active[row]
        if not keep.any():
            break
        if not keep.all():
            row, element, swaps = row[keep], element[keep], [x[keep] for x in swaps]
    return sign


def _prints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, node, bands, sketch): node names the set, bands has a key for each band."""
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, element = shingle_sets(part.column("text"), width)
                rows = part.num_rows
                sign = signatures(row, element, rows, _SLOTS)
                nibbles = (mix(sign) & np.uint64(15)).reshape(rows, -1, _PER_LONG) << (np.arange(_PER_LONG, dtype=np.uint64) * np.uint64(4))
                sign = sign.reshape(rows, BANDS, ROWS)
                keys = np.zeros((rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    keys = mix(keys + sign[:, :, k] + np.uint64(0x9E3779B97F4A7C15))
                n = np.bincount(row, minlength=rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(_names(row, element, rows).view(np.int64)), _lists(keys), _lists(nibbles.sum(axis=2))],
                    names=["doc_id", "n_shingles", "node", "bands", "sketch"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long, bands array<long>, sketch array<long>")


def _lists(values: np.ndarray) -> pa.Array:
    rows, each = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * each + 1, each, dtype=np.int32), np.ascontiguousarray(values).reshape(-1).view(np.int64))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sketches agree in as many slots as sets of that similarity do.

    Slots agree as often as the sets are similar, and by chance one time in 16.  Five standard
    deviations are allowed below that, so one similar pair in three million is lost.
    """
    agree = percent / 100 + (1 - percent / 100) / 16
    most = int(_SLOTS * (1 - agree) + 5 * (_SLOTS * agree * (1 - agree)) ** 0.5)
    differ = F.lit(0)
    for i in range(_SLOTS // _PER_LONG):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(x)
    return differ <= most


def _names(row: np.ndarray, element: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit name for each set."""
    total = np.zeros(rows, np.uint64)
    np.add.at(total, row, mix(element ^ np.uint64(0xA0761D6478BD642F)))
    return mix(total)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(node, elements): each set as sorted 64-bit hashes."""
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                row, element = shingle_sets(part.column("text"), width)
                edges = np.searchsorted(row, np.arange(part.num_rows + 1))
                sets = [element[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                names = _names(row, element, part.num_rows).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(sets, pa.binary())], names=["node", "elements"])

    return docs.mapInArrow(run, "node long, elements binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (src, dst) whose sets share at least `percent` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("node").alias("src"), F.col("elements").alias("a"))
    other = sets.select(F.col("node").alias("dst"), F.col("elements").alias("b"))
    return pairs.join(one, "src").join(other, "dst").select("src", "dst", "a", "b").mapInArrow(run, "src long, dst long")


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, node, n, label, least, size) of the buckets that hold more than one component."""
    placed = members.join(labels, "node", "left").select("key", "node", "n", F.coalesce("label", "node").alias("label"))
    several = placed.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("size"))
    return placed.join(several.where("least <> most").drop("most"), "key")


def _tiles(grouped: DataFrame) -> DataFrame:
    """(group, node, label, tile, own): tiles of bounded size; `own` names the component that has a tile for itself."""
    load = F.greatest(F.count(F.lit(1)) / TILE_ROWS, F.sum("n") / TILE_ELEMENTS)
    held = grouped.groupBy("group", "label").agg(load.alias("load"))
    large = F.col("load") > 0.25
    shared = held.groupBy("group").agg(F.sum(F.when(~large, F.col("load"))).alias("shared"))
    alone = F.xxhash64("group", "label", F.pmod(F.xxhash64("node"), F.ceil("load")))
    mixed = F.xxhash64("group", F.pmod(F.xxhash64("label"), F.ceil("shared")))
    return grouped.join(held, ["group", "label"]).join(shared, "group").select(
        "group", "node", "label", F.when(large, alone).otherwise(mixed).alias("tile"), F.when(large, F.col("label")).alias("own")
    )


def shared_elements(row: np.ndarray, element: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many elements each set of `one` shares with each of `two`; both list row numbers."""
    _, code, times = np.unique(element, return_inverse=True, return_counts=True)
    common = times > 1
    keep = common[code]
    row, code = row[keep], (np.cumsum(common) - 1)[code[keep]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    found = np.zeros((len(one), len(two)))
    for start in range(0, int(common.sum()), _COLUMNS):
        a, b = np.searchsorted(code, [start, start + _COLUMNS])
        holds = np.zeros((max(one.max(), two.max()) + 1, _COLUMNS), np.float32)
        holds[row[a:b], code[a:b] - start] = 1
        found += holds[one] @ holds[two].T
    return found


def joined_labels(near: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels and the least label that each reaches, where near[i, j] links one[i] with two[j]."""
    names, code = np.unique(np.concatenate([one, two]), return_inverse=True)
    one, two = code[: len(one)], code[len(one):]
    least = np.arange(len(names))
    while True:
        before = least.copy()
        np.minimum.at(least, one, np.where(near, least[two][None, :], len(names)).min(axis=1))
        np.minimum.at(least, two, np.where(near, least[one][:, None], len(names)).min(axis=0))
        least = least[least]
        if (least == before).all():
            moved = least < np.arange(len(names))
            return names[moved], names[least[moved]]


def _joined_in_tiles(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): components of one group that links join, for members (group, node, label, n).

    Any two tiles of a group meet in one task, unless both hold the same component only.
    """
    placed = _tiles(grouped)
    tiles = placed.select("group", "tile", "own").distinct()
    other = tiles.select("group", F.col("tile").alias("two"), F.col("own").alias("own_two"))
    pairs = tiles.withColumnRenamed("tile", "one").join(other, "group").where(
        (F.col("one") <= F.col("two")) & ~F.coalesce(F.col("own") == F.col("own_two"), F.lit(False))
    )
    side = lambda name, second: F.struct(F.col(name).alias("tile"), F.lit(second).alias("second"))
    sides = F.when(F.col("one") == F.col("two"), F.array(side("one", False))).otherwise(F.array(side("one", False), side("two", True)))
    sent = pairs.select("one", "two", F.explode(sides).alias("side")).select("one", "two", "side.*")
    members = placed.select("tile", "node", "label").join(sets, "node")

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()]
        size = np.array([len(x) for x in sets])
        second, label = table.column("second").to_numpy(), table.column("label").to_numpy()
        one = np.flatnonzero(~second)
        two = np.flatnonzero(second) if second.any() else one
        shared = shared_elements(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), one, two)
        near = 100 * shared >= percent * (size[one][:, None] + size[two][None, :] - shared)
        src, dst = joined_labels(near, label[one], label[two])
        return pa.table({"src": src, "dst": dst})

    met = sent.join(members, "tile").select("one", "two", "second", "label", "elements")
    return met.groupBy("one", "two").applyInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Documents are linked if they share at least `percent` of the union of their sets, and
    component_id is the least doc_id that links reach.  A document without words is alone.
    Null ids count as the smallest and are kept.  Repeated rows fall into one component.
    """
    work = Workspace(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = work.keep(_prints(docs, width), "prints")
    filled = prints.where("n_shingles > 0")
    # Copies of one set meet here as a partial aggregate, so only one of them goes on.
    reps = work.keep(
        filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.min("bands").alias("bands"), F.min("sketch").alias("sketch")), "reps"
    )
    keyed = reps.select("node", "n", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    members = work.keep(keyed.join(buckets, "key"), "members")
    most = F.max_by("head", F.struct("n_bands", "head"))
    nearest = members.where("node <> head").groupBy("node", "head").agg(F.count(F.lit(1)).alias("n_bands")).groupBy("node").agg(most.alias("dst"))
    tested = work.keep(nearest.select(F.col("node").alias("src"), "dst"), "nearest")

    wanted = members.select("node").distinct().join(reps.select("node", "doc_id"), "node").select("doc_id").distinct()
    same_id = docs["doc_id"].eqNullSafe(wanted["doc_id"])
    sets = work.keep(_sets(docs.join(wanted, same_id, "left_semi"), width).groupBy("node").agg(F.min("elements").alias("elements")), "sets")
    links = work.keep(_confirmed(tested, sets, percent), "links")
    labels = component_labels(links)

    # In each bucket, one document of every component meets one of the least component, as long as that joins many.
    turn, found = 0, True
    while found:
        turn += 1
        apart = work.keep(_apart(members, labels), f"apart{turn}")
        one = apart.groupBy("key", "label").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("src"))
        hub = one.groupBy("key").agg(F.min(F.struct("label", "src")).alias("hub"))
        pairs = one.join(hub, "key").where(F.col("label") != F.col("hub.label")).select("src", F.col("hub.src").alias("dst")).distinct()
        joined = work.keep(_confirmed(pairs, sets, percent), f"joined{turn}")
        found = joined.count() * 1000 > apart.count()
        if found:
            links = links.unionByName(joined)
            labels = component_labels(links)
            work.drop(f"apart{turn}")

    # Wide buckets join their components to groups, whose members meet in tiles.
    wide = apart.where(F.col("size") > LISTED)
    chained = component_labels(wide.select(F.col("label").alias("src"), F.col("least").alias("dst")).distinct())
    apart = apart.join(chained.select(F.col("node").alias("label"), F.col("label").alias("group")), "label", "left")
    grouped = apart.where(F.col("size") > LISTED).select("group", "node", "label", "n").distinct()
    met = work.keep(_joined_in_tiles(grouped, sets, percent), "met")

    # The other candidates are listed, unless both have met in a tile.
    in_tiles = grouped.select("node", F.lit(True).alias("tiled"))
    few = apart.where(F.col("size") <= LISTED).join(in_tiles, "node", "left").join(reps.select("node", "sketch"), "node")
    few = few.withColumn("group", F.when(F.col("tiled"), F.col("group")))
    columns = ("label", "n", "sketch", "group")
    one = few.select("key", F.col("node").alias("src"), *[F.col(c).alias(f"{c}_src") for c in columns])
    two = few.select("key", F.col("node").alias("dst"), *[F.col(c).alias(f"{c}_dst") for c in columns])
    close = F.least("n_src", "n_dst") * 100 >= F.greatest("n_src", "n_dst") * percent
    close = close & (F.col("label_src") < F.col("label_dst")) & F.coalesce(F.col("group_src") != F.col("group_dst"), F.lit(True))
    left = one.join(two, "key").where(close & may_be_similar("sketch_src", "sketch_dst", percent)).select("src", "dst").distinct()
    more = work.keep(_confirmed(left, sets, percent), "more")
    work.drop("sets", "members", f"apart{turn}")
    labels = component_labels(links.unionByName(joined).unionByName(met).unionByName(more))

    named = labels.join(reps.select("node", "doc_id"), "node")
    least = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    of_node = named.join(least, "label").select("node", "component_id")
    single = reps.select("node", F.col("doc_id").alias("own"))
    component = single.join(of_node, "node", "left").select("node", F.coalesce("component_id", "own").alias("component_id"))
    found = prints.drop("bands").join(component, "node", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    )

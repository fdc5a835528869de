"""Near-duplicate vectors by cosine, in tiles of 8-bit products.

Vectors of one label are dealt into tiles of bounded size, and each pair of tiles is one
small task.  There, vectors are rounded to 8 bits.  The rounding error of each is known, so
the product of two rounded vectors bounds their true cosine.  Only pairs whose bound
reaches the threshold are computed again in double precision.  A tile pair returns, for
each linked vector, how many links it has there and the least vector it reaches, never
the pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.workspace import Workspace
from innkeep.operators.admission import ship_package
from innkeep.operators.components import component_labels

TILE = 512  # vectors of a tile, on average


def similar(unit: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of pairs of unit vectors with a cosine of at least `threshold`, without the diagonal."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    rounded = np.rint(unit / step).astype(np.int8)
    error = np.linalg.norm(unit - rounded * step, axis=1)
    # Sums of 8-bit products are exact in single precision up to 2**24.
    exact = np.float32 if unit.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (rounded.astype(exact) @ rounded.astype(exact).T) * step * step.T
    bound = product + error[:, None] + error[None, :] * (1 + error[:, None]) + 1e-6
    linked = np.zeros(bound.shape, dtype=bool)
    a, b = np.nonzero(np.triu(bound >= threshold, 1))
    for start in range(0, len(a), 1 << 16):
        i, j = a[start : start + (1 << 16)], b[start : start + (1 << 16)]
        linked[i, j] = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
    return linked | linked.T


def least_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links reach."""
    least = np.arange(len(linked))
    while True:
        near = np.where(linked, least[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(least, near)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def linked_vectors(vectors: DataFrame, threshold: float = 0.98, tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Vectors link within one label if their cosine is at least `threshold`.  Null labels, null or
    zero vectors and vectors with null or non-finite numbers link with nothing.  Rows that
    repeat a vec_id count as vectors of their own in n_links.
    """
    ship_package()
    work = Workspace(vectors.sparkSession)
    wide = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & ~F.exists(wide, bad) & F.exists(wide, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", wide.alias("v"), usable.alias("usable"))
    # A negative zero equals zero, so equal vectors have equal keys.
    same = F.struct("label", F.transform("v", lambda x: x + F.lit(0.0)).alias("v"))
    keyed = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64(same)))
    reps = work.keep(
        keyed.where("usable").groupBy("node").agg(
            F.min("vec_id").alias("vec_id"), F.min("label").alias("label"), F.min("v").alias("v"), F.count(F.lit(1)).alias("n")
        ).withColumn("dims", F.size("v")), "vectors",
    )
    tiles = reps.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    dealt = reps.join(tiles, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("node", F.lit(1)), F.col("tiles")))
    sent = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "label", "dims", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "node", "n", "v"
    )

    def compare(group: pa.Table) -> pa.Table:
        order = np.argsort(group.column("node").to_numpy())
        node, n, part = (group.column(c).to_numpy()[order] for c in ("node", "n", "tile"))
        unit = group.column("v").combine_chunks().flatten().to_numpy().reshape(len(node), -1)[order]
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        linked = similar(unit, threshold)
        if part.min() != part.max():  # pairs within a tile are compared in the tile's own task
            linked &= part[:, None] != part[None, :]
        any_link = linked.any(axis=1)
        return pa.table({"node": node[any_link], "links": (linked @ n)[any_link], "root": node[least_reached(linked)][any_link]})

    found = work.keep(sent.groupBy("label", "dims", "a", "b").applyInArrow(compare, "node long, links long, root long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(found.where("node <> root").select(F.col("node").alias("src"), F.col("root").alias("dst")).distinct())
    joined = reps.select("node", "vec_id", "n").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = joined.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    named = joined.join(least, "label").join(counts, "node", "left").select(
        "node", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return keyed.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").isNull() | (F.col("vec_id") == F.col("component_id")))

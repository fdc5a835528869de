"""Connected components by iterative minimum-label propagation.

Used on small link graphs only (rows whose code repeats, reversed ranges, and
admission groups that share a key across partitions); the caller keeps
every other row out of the graph.  Each iteration is one pair of joins and a
grouped minimum; lineage is cut by writing each round's labels to the checkpoint folder, so
a lost executor recomputes from the last round, not from the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.rows import materialise
from innkeep.session import ensure_checkpoint_dir, store_root


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) for every node on an edge; label = least node id of its component.

    Each round takes the least label among a node's neighbours, then jumps to
    the label of its label, which roughly halves the remaining distance.  Labels
    only ever decrease, so the rounds end, when no label moves.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark, store_root(spark) + "/_checkpoints")
    if edges.isEmpty():
        return spark.createDataFrame([], edges.select(F.col(src).alias("node"), F.col(src).alias("label")).schema)
    both = (
        edges.select(F.col(src).alias("node"), F.col(dst).alias("nbr"))
        .unionByName(edges.select(F.col(dst).alias("node"), F.col(src).alias("nbr")))
        .where(F.col("node") != F.col("nbr"))
        .distinct()
    )
    both = materialise(both)
    labels = materialise(both.groupBy("node").agg(F.least(F.min("nbr"), F.min("node")).alias("label")))
    while True:
        offered = (
            both.join(labels.select(F.col("node").alias("nbr"), F.col("label").alias("offer")), "nbr")
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        jumped = stepped.alias("a").join(
            stepped.select(F.col("node").alias("via"), F.col("label").alias("via_label")),
            F.col("a.label") == F.col("via"), "left",
        ).select("node", F.least("label", F.coalesce("via_label", "label")).alias("label"), "old")
        jumped = materialise(jumped)
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return jumped.select("node", "label")
        labels = jumped.select("node", "label")

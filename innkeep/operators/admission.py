"""Ordered admission: judge requests in arrival order against those accepted before.

A request is accepted when no earlier *accepted* request blocks it, so a
rejected request never blocks a later one.  That is a sequential fold, but it
only has to be sequential among requests that can affect each other.  Callers
cut a feed into independent groups (for example a room's requests split at the
dates where no stay spans the gap, or hotel-days linked by shared staff), and
`ordered_fold` streams each partition's groups through one stateful judge with
`mapInPandas`.  Groups that
share a key across partitions (one booking code in two rooms) are merged with
`linked_groups` first, so the fold is exact.

Memory: a judge holds the keys of the rows it accepted, not the requests; the
requests stream through in sorted Arrow batches.  Groups are bounded by the
calendar (a room's island of overlapping stays, a table's sittings of one
day), and the number of partitions grows with the feed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.operators.components import component_labels
from innkeep.operators.rows import materialise

VERDICT_SCHEMA = "seq long, accepted boolean, reason string"


def linked_groups(rows: DataFrame, node: str, links: Sequence[Sequence[str]], out: str = "group") -> DataFrame:
    """Adds `out`: the least `node` among nodes linked (transitively) by shared link values."""
    edges = None
    for link in links:
        link = list(link)
        pairs = rows.select(node, *link).distinct()
        spread = pairs.groupBy(*link).agg(F.min(node).alias("_m"), F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") > 1
        )
        e = pairs.join(spread, link, "inner").where(F.col(node) != F.col("_m")).select(
            F.col(node).alias("src"), F.col("_m").alias("dst")
        )
        edges = e if edges is None else edges.unionByName(e)
    labels = component_labels(materialise(edges.distinct())).withColumnRenamed("node", node)
    return rows.join(labels, node, "left").withColumn(out, F.coalesce(F.col("label"), F.col(node))).drop("label")


def ship_package() -> None:
    """Send innkeep's code with the Python functions it runs in tasks.

    Executors then need no installed copy of the package; the fold functions and
    the helpers they call are pickled by value.
    """
    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)


def fold_partitions(spark, rows_hint: int, rows_per_partition: int = 1_000_000) -> int:
    """Partitions for a fold: at least the session's shuffle width, more for big feeds."""
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(width, -(-rows_hint // rows_per_partition))


def ordered_fold(rows: DataFrame, group: str, judge_factory: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                 partitions: int, order: Sequence[str] = ("seq",), schema: str = VERDICT_SCHEMA) -> DataFrame:
    """Judges rows in seq order; rows of one group always meet in one partition.

    Rows are hash-partitioned on `group` and sorted by `order` inside each
    partition, then one judge per partition streams through the Arrow batches
    in that order, keeping only its state of accepted keys between batches.
    Several independent groups share a partition; their keys never meet, so
    sharing one judge is exact.  Sorting spills to disk like any Spark sort.
    """
    ship_package()

    def run(batches):
        judge = judge_factory()
        for pdf in batches:
            if len(pdf):
                yield judge(pdf)

    return rows.repartition(partitions, group).sortWithinPartitions(*order).mapInPandas(run, schema)


def judged_by_place(rows: DataFrame, place: Sequence[str], judge_factory: Callable[[], object], facts: Sequence[str],
                    request: Sequence[str] = ("seq", "stored")) -> DataFrame:
    """Rows with `accepted` and `reason`, judged in seq order within each place; stored rows only leave their mark.

    All rows of a place must be in one partition.  They are sorted there, so a new judge starts with each place and
    memory holds the accepted rows of one place.  Copies of a request, which agree on the columns `request`, follow
    each other then, and only the first one counts.  `judge.refuse(late, *facts)` returns a reason or None, and
    `judge.add(*facts)` takes in an accepted row.  Other columns pass through as they are, but for helper
    columns, whose names start with `_`.
    """
    ship_package()
    kept = [f for f in rows.schema.fields if f.name != "stored" and not f.name.startswith("_")]
    names = [f.name for f in kept]
    order = list(dict.fromkeys([*place, "seq", *request]))

    def run(batches):
        here, judge, last = None, None, None
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in {*order, *facts, "stored", "_pre", "_late"}}
            values = lambda names: zip(*[columns[name] for name in names])
            reasons, new = [], []
            for at, this, stored, pre, late, row in zip(
                values(place), values(request), columns["stored"], columns["_pre"], columns["_late"], values(facts)
            ):
                if at != here:
                    here, judge, last = at, judge_factory(), None
                copy, last = this == last, this
                reason = None if stored or copy else pre or judge.refuse(late, *row)
                if reason is None and not copy:
                    judge.add(*row)
                reasons.append(reason)
                new.append(not stored and not copy)
            out = [batch.column(name) for name in names] + [pa.array([r is None for r in reasons], pa.bool_()), pa.array(reasons, pa.string())]
            yield pa.RecordBatch.from_arrays(out, names=[*names, "accepted", "reason"]).filter(pa.array(new, pa.bool_()))

    schema = T.StructType([*kept, T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())])
    return rows.sortWithinPartitions(*order).mapInArrow(run, schema)

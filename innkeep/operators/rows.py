"""Row-level building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialise(df: DataFrame) -> DataFrame:
    """Write an intermediate as a Parquet table in the checkpoint folder and read it back.

    Used where a plan reads the same intermediate several times: it is computed
    once, in one job, and its lineage is cut, so a lost executor recomputes from
    the written table rather than from the raw feed.  The folder is the shared
    one named by spark.checkpoint.dir.
    """
    import uuid

    from innkeep.session import ensure_checkpoint_dir, store_root

    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark, store_root(spark) + "/_checkpoints").rstrip("/")
    path = f"{folder}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def once_per_seq(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per request: redelivered copies are identical, so any copy will do.

    An aggregate with a map-side partial step, so even a request redelivered
    millions of times collapses before the shuffle.  With `columns`, only those
    columns (and seq) are kept and the aggregate groups on all of them, which
    plans as a hash aggregate; copies agree on every column, so the result is
    still one row per seq.
    """
    if columns is None:
        return feed.dropDuplicates(["seq"])
    keep = ["seq"] + [c for c in columns if c != "seq"]
    return feed.select(*keep).distinct()


def lowest_seq_per(df: DataFrame, key: Sequence[str | Column], key_names: Sequence[str]) -> DataFrame:
    """For each key value, the row with the lowest seq.

    A min over a struct led by `seq` is a single aggregate with a partial step,
    so a key shared by many requests does not land whole in one task.  Copies of
    one seq are identical, so the result does not depend on prior de-duplication.
    """
    cols = [c for c in df.columns]
    keyed = df.select(*[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(key, key_names)], *cols)
    packed = F.struct(*[F.col(c) for c in ["seq"] + [c for c in cols if c != "seq"]])
    return keyed.groupBy(*key_names).agg(F.min(packed).alias("_first")).select(*key_names, "_first.*")

"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from innkeep.session import ensure_checkpoint_dir, store_root


class Workspace:
    """Named Parquet tables of one run.

    A table is written once and read back, so its lineage ends there and a lost
    executor recomputes from the file.  `drop` removes tables that later steps no
    longer read; it only ever touches the folder this object created.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        shared = ensure_checkpoint_dir(spark, store_root(spark) + "/_checkpoints").rstrip("/")
        self.root = f"{shared}/text-{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores in front as it takes to be no column of `df`."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name

"""Writing tables as immutable snapshots.

A job never overwrites a path that its own plan reads.  Every write goes to a new
folder `<root>/<run id>`, laid out like a folder of raw tables, so `load` reads what a job
wrote.  Rerunning a job on the same input writes identical content: beside the old folder,
or in its place when the job is handed the same store again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.session import new_run_id, store_root


class SnapshotStore:
    """Snapshots of one run, under `root/<run id>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()
        self._written: set[str] = set()

    @property
    def folder(self) -> str:
        """The folder to hand to `load`."""
        return f"{self.root}/{self.run_id}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> DataFrame:
        """Write `df` as this run's snapshot of `table` and return it read back.

        Only a snapshot that this store wrote itself is replaced.
        """
        writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = writer_df.write.option("compression", "zstd").mode("overwrite" if table in self._written else "errorifexists")
        self._written.add(table)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table)).select(*df.columns)

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

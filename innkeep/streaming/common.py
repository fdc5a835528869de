"""Stream sources, per-batch tables and the run loop shared by the streaming jobs.

Feeds are read with Structured Streaming's file source.  Results are kept in
tables that grow by one folder per micro-batch attempt.  An attempt counts only
once its commit row is written, which happens after all of its tables are: a
query that stops anywhere inside a micro-batch leaves folders that no reader
takes, and the replay starts from the same history as the first attempt.
Restarting a query with the same root resumes after the last committed
micro-batch.  Query checkpoints lie under that root too, because micro-batch
numbers start again with a new checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from innkeep.schema import SCHEMAS
from innkeep.session import new_run_id, store_root


def feed_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of one table in `folder`.

    `folder` holds `<table>.parquet` (one file) or a sub-folder of that name
    with many files; new files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if _is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class StreamRoot:
    """Folders of one streaming job: its tables and query checkpoints under one root.

    `trigger` is passed to `DataStreamWriter.trigger`.  The default works off the input that is there and returns;
    with `{"processingTime": "1 minute"}` the query keeps running until it is stopped.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, trigger: dict | None = None):
        self.spark = spark
        self.root = (root or f"{store_root(spark)}/streams/{new_run_id()}").rstrip("/")
        self.trigger = trigger or {"availableNow": True}

    def tables(self, query: str, schemas: dict[str, StructType]) -> "BatchTables":
        return BatchTables(self.spark, f"{self.root}/{query}", schemas)

    @property
    def ends(self) -> bool:
        """Whether queries end with the input that is there."""
        return bool(self.trigger.get("availableNow") or self.trigger.get("once"))

    def start(self, writer, query: str) -> StreamingQuery:
        return writer.option("checkpointLocation", f"{self.root}/_checkpoints/{query}").trigger(**self.trigger).start()

    def run(self, writer, query: str) -> None:
        """Starts a query and waits until it ends."""
        self.start(writer, query).awaitTermination()


COMMITS = StructType([StructField("batch_id", LongType()), StructField("attempt", StringType())])


class BatchTables:
    """The tables that one streaming query writes, all of them or none per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.path = path
        self.schemas = schemas
        for name, schema in {**schemas, "commits": COMMITS}.items():
            if not _is_folder(spark, f"{path}/{name}"):
                spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{name}/part=none")

    def committed(self, batch_id: int) -> bool:
        """Whether this micro-batch is stored; its replay then has nothing to do."""
        return not self._commits().where(F.col("batch_id") == batch_id).isEmpty()

    def write(self, batch_id: int, frames: dict[str, DataFrame]) -> None:
        """Stores the rows of a micro-batch.  `frames` may build on `read`: they don't see their own rows."""
        attempt = f"a{uuid.uuid4().hex}"
        for name, df in frames.items():
            self._store(df.select(*self.schemas[name].fieldNames()), name, attempt)
        self._store(self.spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1), "commits", attempt)

    def read(self, name: str) -> DataFrame:
        """The rows of all committed micro-batches.  Only their folder names pass through the Spark driver."""
        parts = ["none", *[r.attempt for r in self._commits().collect()]]
        reader = self.spark.read.schema(self.schemas[name]).option("recursiveFileLookup", "true")
        return reader.parquet(*[f"{self.path}/{name}/part={part}" for part in parts])

    def latest(self, name: str, key: list[str], version: str = "batch_id") -> DataFrame:
        """The row with the highest `version` per key."""
        columns = self.schemas[name].fieldNames()
        newest = F.max_by(F.struct(*columns), F.col(version)).alias("_row")
        return self.read(name).groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(newest).select("_row.*")

    def _store(self, df: DataFrame, name: str, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}/part={attempt}")

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).option("recursiveFileLookup", "true").parquet(f"{self.path}/commits")

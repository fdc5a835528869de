"""Loading raw tables into typed snapshots.

Every table is read with its declared schema (a file whose columns or types
differ fails the job), fixed-width code columns lose their trailing blanks,
feeds keep one row per seq, and the dining snapshot gains `sitting_s`, the
sitting time in seconds since midnight (NULL when unreadable).  Snapshots are
written sorted within partitions by their natural key, so a rerun on the same
input writes the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.text import code, sitting_seconds
from innkeep.operators.rows import once_per_seq
from innkeep.schema import FEEDS, ROW_KEYS, SCHEMAS, TABLES, code_columns
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load


def parse_sitting_times(dining: DataFrame) -> DataFrame:
    rows = once_per_seq(dining).withColumn("sitting_s", sitting_seconds("sitting_time"))
    return rows.select("seq", "sitting_time", "sitting_s", F.col("sitting_s").isNotNull().alias("readable"))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Codes without trailing blanks; one row per seq in feeds; dining gains sitting_s."""
    out = df.select(*[
        code(c).alias(c) if c in code_columns(table) else F.col(c) for c in SCHEMAS[table].fieldNames()
    ])
    if table in FEEDS:
        out = once_per_seq(out)
    if table == "dining":
        out = out.withColumn("sitting_s", sitting_seconds("sitting_time"))
    return out


def _sort_key(table: str) -> list[str]:
    return ["seq"] if table in FEEDS else list(ROW_KEYS[table])


def ingest(t: Tables, store: SnapshotStore) -> DataFrame:
    """Writes one snapshot per table; returns rows read and written per table."""
    spark = store.spark
    counts = []
    for table in TABLES:
        raw = t[table]
        snapshot = store.write(conform(raw, table), table, sort_within=_sort_key(table))
        counts.append((table, raw.count(), snapshot.count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


# -------------------------------------------------------------------- jobs

def parse_sitting_time_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_sitting_times(load(spark, base)["dining"])


def ingest_raw_tables_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return ingest(load(spark, base, strict=True), store or SnapshotStore(spark))

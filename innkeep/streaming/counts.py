"""Hourly booking request counts as a streaming aggregation.

* Unbounded: Spark's state de-duplicates requests by seq and keeps a running
  count per hotel and request hour, in update mode; a late request is added to
  its own hour however late it comes.
* Watermarked: hours close two hours after the latest request time seen, and
  requests arriving after their hour closed are dropped; closed hours are
  appended to a file sink, which commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.operators.rows import materialise
from innkeep.streaming.common import StreamRoot, feed_stream

COUNT_SCHEMA = T.StructType([
    T.StructField("hotel_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("requests", T.LongType()), T.StructField("guests", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def request_hour(ts: str) -> Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def stream_hourly_request_counts(spark: SparkSession, folder: str, root: StreamRoot,
                                 files_per_trigger: int | None = None) -> DataFrame:
    stored = root.tables("hourly_counts", {"counts": COUNT_SCHEMA})
    hourly = (
        feed_stream(spark, folder, "booking", files_per_trigger)
        .dropDuplicates(["seq"])
        .groupBy("hotel_id", request_hour("requested_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("guests").cast("bigint").alias("guests"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = materialise(batch)  # read in full also on a replay, for the state behind it
        if not stored.committed(batch_id):
            stored.write(batch_id, {"counts": rows.withColumn("batch_id", F.lit(batch_id).cast("long"))})

    root.run(hourly.writeStream.outputMode("update").foreachBatch(upsert), "hourly_counts")
    return stored.latest("counts", ["hotel_id", "hour"]).select("hotel_id", "hour", "requests", "guests")


def stream_hourly_request_counts_watermarked(spark: SparkSession, folder: str, root: StreamRoot,
                                             lateness: str = "2 hours",
                                             files_per_trigger: int | None = None) -> DataFrame:
    hourly = (
        feed_stream(spark, folder, "booking", files_per_trigger)
        .withWatermark("requested_at", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("hotel_id", F.window("requested_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("guests").cast("bigint").alias("guests"))
        .select("hotel_id", F.col("w.start").alias("hour"), "requests", "guests")
    )
    path = f"{root.root}/hourly_closed"
    root.run(hourly.writeStream.outputMode("append").format("parquet").option("path", path), "hourly_closed")
    return spark.read.schema(hourly.schema).parquet(path)


def stream_hourly_request_counts_job(spark: SparkSession, base: str, root: str | None = None,
                                     files_per_trigger: int | None = None) -> DataFrame:
    return stream_hourly_request_counts(spark, base, StreamRoot(spark, root), files_per_trigger)


def stream_hourly_request_counts_watermarked_job(spark: SparkSession, base: str, root: str | None = None,
                                                 files_per_trigger: int | None = None) -> DataFrame:
    return stream_hourly_request_counts_watermarked(spark, base, StreamRoot(spark, root),
                                                    files_per_trigger=files_per_trigger)

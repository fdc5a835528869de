"""Room double-booking alerts raised as booking requests stream in.

No watermark: every request seen so far is kept, as each new request must be
checked against the whole history.  A micro-batch alerts its new requests that
clash with any stored or new request, and stored requests that clash with a
new one; a request is alerted once, however many partners arrive later.  Clash
tests are semi-joins on the room plus a calendar bucket, so no pair list is
built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.text import code
from innkeep.operators.intervals import DAY_BUCKET, overlaps
from innkeep.operators.rows import materialise, once_per_seq
from innkeep.sources.tables import Tables, load
from innkeep.streaming.common import StreamRoot, feed_stream

ROW_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("booking_code", T.StringType()),
    T.StructField("hotel_id", T.LongType()), T.StructField("room_no", T.IntegerType()),
    T.StructField("check_in", T.DateType()), T.StructField("check_out", T.DateType()),
])


def _bucket(c: Column, width: int) -> Column:
    return F.floor(F.unix_date(c) / F.lit(width)).cast("long")


def _bucketed(df: DataFrame, prefix: str, width: int = DAY_BUCKET) -> DataFrame:
    lo = F.least("check_in", "check_out")
    hi = F.greatest("check_in", "check_out")
    return df.select(
        *[F.col(c).alias(f"{prefix}{c}") for c in df.columns],
        code("booking_code").alias(f"{prefix}code"),
        F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width))).alias(f"{prefix}bucket"),
    )


def clashing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of `left` that clash with some row of `right` (same room, other code, overlap)."""
    a, b = _bucketed(left, "a_"), _bucketed(right, "b_")
    cond = [
        F.col("a_hotel_id") == F.col("b_hotel_id"), F.col("a_room_no") == F.col("b_room_no"),
        F.col("a_bucket") == F.col("b_bucket"), F.col("a_seq") != F.col("b_seq"),
        F.col("a_code") != F.col("b_code"),
        overlaps(F.col("a_check_in"), F.col("a_check_out"), F.col("b_check_in"), F.col("b_check_out")),
    ]
    hits = a.join(b, cond, "left_semi").select(*[F.col(f"a_{c}").alias(c) for c in left.columns])
    return hits.dropDuplicates(["seq"])


def stream_room_conflict_alerts(static: Tables, root: StreamRoot, folder: str,
                                files_per_trigger: int | None = None) -> DataFrame:
    spark = static.spark
    stored = root.tables("room_alerts", {"seen": ROW_SCHEMA, "alerts": ROW_SCHEMA})

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        if stored.committed(batch_id):
            return
        rows = once_per_seq(batch).where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
        before = stored.read("seen")
        new = materialise(rows.select(*ROW_SCHEMA.fieldNames()).join(before.select("seq"), "seq", "left_anti"))
        if new.isEmpty():
            return
        of_new = clashing(new, before).unionByName(clashing(new, new)).dropDuplicates(["seq"])
        raised = materialise(of_new.unionByName(clashing(before, new)))
        fresh = raised.join(stored.read("alerts").select("seq"), "seq", "left_anti")
        stored.write(batch_id, {"seen": new, "alerts": fresh})

    stream = feed_stream(spark, folder, "booking", files_per_trigger)
    root.run(stream.writeStream.foreachBatch(alert_batch), "room_alerts")
    return stored.read("alerts")


def stream_room_conflict_alerts_job(spark: SparkSession, base: str, root: str | None = None,
                                    files_per_trigger: int | None = None) -> DataFrame:
    return stream_room_conflict_alerts(load(spark, base), StreamRoot(spark, root), base, files_per_trigger)

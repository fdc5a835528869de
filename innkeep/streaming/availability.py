"""Free rooms per hotel and night, kept current while bookings and cancellations stream in.

The first query admits bookings.  The second reads the bookings it accepts together with the
front desk's notes, and adds what each micro-batch says about a booking code to one table.  A
cancellation may thus come before its booking, or be taken back later: the latest note counts,
whenever it arrived.  Neither query holds the stays in memory between micro-batches.
Accepted stays of a room never share a night, so their number is the number of rooms taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.text import code
from innkeep.plans.rebooking import OUTCOMES
from innkeep.schema import SCHEMAS
from innkeep.sources.tables import Tables, load
from innkeep.streaming.common import BatchTables, StreamRoot, feed_stream
from innkeep.streaming.streamed_admission import start_admission

# The nights that a booking code was given, and the latest note on it; either may be missing in a micro-batch.
NIGHTS = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("hotel_id", T.LongType()), T.StructField("check_in", T.DateType()),
    T.StructField("check_out", T.DateType()), T.StructField("note_seq", T.LongType()), T.StructField("cancelled", T.BooleanType()),
])


def stay_news(accepted: DataFrame, events: DataFrame) -> DataFrame:
    """The stream of accepted stays and of notes on them."""
    bookings = accepted.select(code("booking_code").alias("code"), "hotel_id", "check_in", "check_out")
    notes = events.where(F.col("event").isin(*OUTCOMES)).select(
        code("booking_code").alias("code"), F.col("seq").alias("note_seq"), (F.col("event") == "cancelled").alias("cancelled")
    )
    return bookings.unionByName(notes, allowMissingColumns=True)


def by_code(news: DataFrame) -> DataFrame:
    """One row per booking code: its stay (copies of a booking agree) and its latest note."""
    stay = [F.max(c).alias(c) for c in ("hotel_id", "check_in", "check_out")]
    return news.groupBy("code").agg(*stay, F.max(F.struct("note_seq", "cancelled")).alias("note")).select("code", "hotel_id", "check_in", "check_out", "note.*")


def rooms_free(nights: BatchTables, rooms: DataFrame) -> DataFrame:
    """Rooms taken and free per hotel and night as of the last micro-batch; may be read while the stream runs."""
    total = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    stays = by_code(nights.read("nights")).where("hotel_id is not null").select(
        "hotel_id", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"), (~F.coalesce("cancelled", F.lit(False))).alias("taken")
    )
    known = stays.groupBy("hotel_id", "night").agg(F.count_if("taken").alias("rooms_occupied")).join(total, "hotel_id")
    return known.select("hotel_id", "night", "rooms_occupied", (F.col("rooms") - F.col("rooms_occupied")).alias("rooms_free"))


def stream_rooms_free(static: Tables, root: StreamRoot, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Runs both queries until they end, or are stopped if the root's trigger keeps them running."""
    spark = static.spark
    nights = root.tables("rooms_free", {"nights": NIGHTS})

    def add_nights(batch: DataFrame, batch_id: int) -> None:
        if not nights.committed(batch_id):
            nights.write(batch_id, {"nights": batch})

    admission, admitted = start_admission(static, "booking", root, folder, files_per_trigger=files_per_trigger)
    try:
        if root.ends:
            admission.awaitTermination()
        source = spark.readStream.schema(SCHEMAS["booking"]).option("recursiveFileLookup", "true")
        news = stay_news(source.parquet(f"{admitted.path}/accepted"), feed_stream(spark, folder, "stay_event", files_per_trigger))
        counting = root.start(news.writeStream.foreachBatch(add_nights), "rooms_free")
        try:
            admission.awaitTermination()
            counting.awaitTermination()
        finally:
            counting.stop()
    finally:
        admission.stop()
    return rooms_free(nights, static["room"])


# -------------------------------------------------------------------- jobs

def stream_rooms_free_job(spark: SparkSession, base: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    return stream_rooms_free(load(spark, base), StreamRoot(spark, root), base, files_per_trigger)

"""Admission as streams: each micro-batch is judged against everything accepted so far.

The micro-batch function drops requests already judged (redelivered copies), runs
the batch admission of `plans.admission` with the accepted rows as initial state,
and stores verdicts, accepted rows and rejected rows together: after a stop inside
a micro-batch either all of them are there or none.  When micro-batches arrive in seq order the verdicts equal the batch
admission over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innkeep.functions.text import code
from innkeep.operators.rows import materialise
from innkeep.plans import admission as A
from innkeep.schema import SCHEMAS
from innkeep.sources.tables import Tables, load
from innkeep.streaming.common import BatchTables, StreamRoot, feed_stream

VERDICT_FIELDS = [T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
                  T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
                  T.StructField("batch_id", T.LongType())]

# Per feed: the columns kept of accepted rows, for judging later ones.
STATE_COLUMNS = {
    "booking": A.BOOKING_STATE, "parking": A.PARKING_STATE, "dining": A.DINING_STATE,
    "reception_shift": A.RECEPTION_STATE, "cleaning_shift": A.CLEANING_STATE,
}
DERIVED = {"code": T.StringType(), "eid": T.StringType(), "stay_in": T.DateType(), "stay_out": T.DateType(), "sitting_s": T.IntegerType()}


def _state_schema(feed: str) -> T.StructType:
    types = {**DERIVED, **{f.name: f.dataType for f in SCHEMAS[feed].fields}}
    return T.StructType([T.StructField(c, types[c], True) for c in STATE_COLUMNS[feed]])


def _admit(feed: str, static: Tables, new: DataFrame, stored: DataFrame, stays: DataFrame | None) -> A.Verdicts:
    if feed == "booking":
        return A.admit_booking_rows(static.with_tables(booking=new), stored=stored)
    if feed == "parking":
        return A.admit_parking_rows(new, stays, stored=stored)
    if feed == "dining":
        return A.admit_dining_rows(new, stays, stored=stored)
    if feed == "reception_shift":
        return A.admit_reception_rows(static.with_tables(reception_shift=new), stored=stored)
    return A.admit_cleaning_rows(static.with_tables(cleaning_shift=new), stored=stored)


def stream_admission(static: Tables, feed: str, root: StreamRoot, source_folder: str,
                     stays: DataFrame | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Runs the admission stream of one feed until it ends; returns its verdicts."""
    query, stored = start_admission(static, feed, root, source_folder, stays, files_per_trigger)
    query.awaitTermination()
    return stored.read("verdicts").select("seq", F.col("key").alias(A.FEED_KEY_COLUMN[feed]), "accepted", "reason")


def start_admission(static: Tables, feed: str, root: StreamRoot, source_folder: str, stays: DataFrame | None = None,
                    files_per_trigger: int | None = None) -> tuple[StreamingQuery, BatchTables]:
    """Starts the admission stream of one feed; returns the query and the tables it writes."""
    spark = static.spark
    key_col = A.FEED_KEY_COLUMN[feed]
    stored = root.tables(f"{feed}_admission", {
        "verdicts": T.StructType(VERDICT_FIELDS),
        "state": _state_schema(feed),
        "accepted": SCHEMAS[feed],
        "rejected": T.StructType(SCHEMAS[feed].fields + [T.StructField("reason", T.StringType())]),
    })

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        if stored.committed(batch_id):
            return
        # Copies within the micro-batch are dropped by the admission, where the requests of a place meet anyway.
        new = materialise(batch.join(stored.read("verdicts").select("seq"), "seq", "left_anti"))
        if new.isEmpty():
            return
        judged = _admit(feed, static, new, stored.read("state"), stays).written().judged
        stored.write(batch_id, {
            "verdicts": judged.withColumn("key", F.col(key_col)).withColumn("batch_id", F.lit(batch_id).cast("long")),
            "state": judged.where("accepted"),
            "accepted": judged.where("accepted"),
            "rejected": judged.where("not accepted"),
        })

    stream = feed_stream(spark, source_folder, feed, files_per_trigger)
    return root.start(stream.writeStream.foreachBatch(judge_batch), f"{feed}_admission"), stored


def batch_stays(static: Tables, store) -> DataFrame:
    """Stays accepted by the batch booking admission, written once and read back."""
    run = A.AdmissionRun(static, store)
    return A.stays_of(run.accepted("booking").withColumn("code", code("booking_code")))


# -------------------------------------------------------------------- jobs

def stream_booking_admission_job(spark: SparkSession, base: str, root: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    static = load(spark, base)
    return stream_admission(static, "booking", StreamRoot(spark, root), base, files_per_trigger=files_per_trigger)


def stream_extras_admission_job(spark: SparkSession, base: str, root: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    from innkeep.sources.snapshots import SnapshotStore

    static = load(spark, base)
    streams = StreamRoot(spark, root)
    stays = batch_stays(static, SnapshotStore(spark, root=f"{streams.root}/stays"))
    parts = []
    for feed in ("parking", "dining"):
        out = stream_admission(static, feed, streams, base, stays=stays, files_per_trigger=files_per_trigger)
        parts.append(out.select(F.lit(feed).alias("table_name"), "seq", "booking_code", "accepted", "reason"))
    return parts[0].unionByName(parts[1])


def stream_shift_admission_job(spark: SparkSession, base: str, root: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    static = load(spark, base)
    streams = StreamRoot(spark, root)
    parts = []
    for feed in ("reception_shift", "cleaning_shift"):
        out = stream_admission(static, feed, streams, base, files_per_trigger=files_per_trigger)
        parts.append(out.select(F.lit(feed).alias("table_name"), "seq", "employee_id", "accepted", "reason"))
    return parts[0].unionByName(parts[1])

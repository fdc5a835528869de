"""Balances kept current as feeds stream in.

* Booking balances: bookings, parking and dining arrive as one unioned stream.
  Redelivered copies are dropped by Spark's streaming de-duplication, keyed by
  feed and seq, so a micro-batch holds only requests not seen before and never
  compares itself with the stored history.  Each micro-batch stores its new
  rows and re-prices only the stays whose booking codes it touched, from
  every stored row of those codes, and appends the new amounts to a versioned
  balance table.  A parking or dining row that arrives before its booking is
  priced when the booking arrives.
* Payroll balances: the two shift streams are de-duplicated by Spark's
  streaming state and aggregated per holder and role in update mode; the
  current aggregates are added to the stored salaries when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.money import money
from innkeep.functions.text import code
from innkeep.operators.rows import materialise
from innkeep.plans.billing import booking_total_columns, booking_totals
from innkeep.plans.payroll import PAID_HOURS, ROLE_OF_FEED
from innkeep.schema import MONEY, SCHEMAS
from innkeep.sources.tables import Tables, load
from innkeep.streaming.common import StreamRoot, feed_stream

CHARGE_FEEDS = ("booking", "parking", "dining")
BALANCE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("booking_code", T.StringType()), T.StructField("room_charge", MONEY),
    T.StructField("parking_charge", MONEY), T.StructField("dining_charge", MONEY),
    T.StructField("total", MONEY), T.StructField("priced", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def charge_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The three charge feeds as one stream, tagged with their feed name."""
    out = None
    for feed in CHARGE_FEEDS:
        s = feed_stream(spark, folder, feed, files_per_trigger).withColumn("feed", F.lit(feed))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def stream_booking_balances(static: Tables, root: StreamRoot, folder: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    spark = static.spark
    stored = root.tables("booking_balances", {**{feed: SCHEMAS[feed] for feed in CHARGE_FEEDS}, "balances": BALANCE_SCHEMA})

    def price_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialise(batch)  # Spark keeps the state behind a micro-batch only if all of it is read
        if stored.committed(batch_id):
            return
        touched = materialise(batch.select(code("booking_code").alias("code")).distinct())
        if touched.isEmpty():
            return
        new = {f: batch.where(F.col("feed") == f).select(*SCHEMAS[f].fieldNames()) for f in CHARGE_FEEDS}
        current = {
            f: stored.read(f).unionByName(new[f]).join(touched, code("booking_code") == F.col("code"), "left_semi")
            for f in CHARGE_FEEDS
        }
        priced = booking_total_columns(booking_totals(static.with_tables(**current))).withColumn(
            "code", code("booking_code")
        )
        out = touched.join(priced, "code", "left").select(
            "code", "seq", "booking_code", "room_charge", "parking_charge", "dining_charge", "total",
            F.col("seq").isNotNull().alias("priced"), F.lit(batch_id).cast("long").alias("batch_id"),
        )
        stored.write(batch_id, {**new, "balances": out})

    requests = charge_stream(spark, folder, files_per_trigger).dropDuplicates(["feed", "seq"])
    root.run(requests.writeStream.foreachBatch(price_batch), "booking_balances")
    return stored.latest("balances", ["code"]).where(F.col("priced")).select(
        "seq", "booking_code", "room_charge", "parking_charge", "dining_charge", "total"
    )


AGG_SCHEMA = T.StructType([
    T.StructField("eid", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("earned", MONEY), T.StructField("batch_id", T.LongType()),
])


def shift_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    out = None
    for feed, role in ROLE_OF_FEED.items():
        s = feed_stream(spark, folder, feed, files_per_trigger).select(
            F.lit(feed).alias("feed"), "seq", code("employee_id").alias("eid"), F.lit(role).alias("role"),
            (F.col("hourly_rate").cast(MONEY) * F.lit(PAID_HOURS[feed])).alias("pay"),
        )
        out = s if out is None else out.unionByName(s)
    return out


def stream_payroll_balances(static: Tables, root: StreamRoot, folder: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    spark = static.spark
    stored = root.tables("payroll", {"aggregates": AGG_SCHEMA})
    per_holder = (
        shift_stream(spark, folder, files_per_trigger)
        .dropDuplicates(["feed", "seq"])
        .where(F.col("pay").isNotNull())
        .groupBy("eid", "role")
        .agg(F.count(F.lit(1)).alias("n"), money(F.sum("pay")).alias("earned"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = materialise(batch)  # read in full also on a replay, for the state behind it
        if not stored.committed(batch_id):
            stored.write(batch_id, {"aggregates": rows.withColumn("batch_id", F.lit(batch_id).cast("long"))})

    root.run(per_holder.writeStream.outputMode("update").foreachBatch(upsert), "payroll")
    current = stored.latest("aggregates", ["eid", "role"])
    staff = static["staff_role"].where(F.col("role").isin(*ROLE_OF_FEED.values())).withColumn(
        "eid", code("employee_id")
    )
    return staff.join(current, ["eid", "role"], "left").select(
        "employee_id", "role", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
        money(F.col("salary") + F.coalesce("earned", F.lit(0))).alias("salary"),
    )


# -------------------------------------------------------------------- jobs

def stream_booking_balances_job(spark: SparkSession, base: str, root: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    return stream_booking_balances(load(spark, base), StreamRoot(spark, root), base, files_per_trigger)


def stream_payroll_balances_job(spark: SparkSession, base: str, root: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    return stream_payroll_balances(load(spark, base), StreamRoot(spark, root), base, files_per_trigger)

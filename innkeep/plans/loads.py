"""Whole and incremental loads built on admission and billing.

* `nightly_load_and_bill` admits all five feeds in arrival order, then prices
  every accepted stay with its accepted parking and dining and stores the booking
  table.
* `payroll_accrual` brings staff balances up to date from accepted shifts.
* `hotel_daily_occupancy` counts rooms and guests per hotel and night.
* `append_admitted_rows` merges a batch of booking requests into a store of
  accepted bookings idempotently.
* `incremental_balance_accrual` adds a batch of new rows to stored balances
  without recomputing history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import money
from innkeep.functions.text import code
from innkeep.operators.rows import materialise, once_per_seq
from innkeep.plans.admission import AdmissionRun, admit_booking_rows
from innkeep.plans.billing import accepted_stays, booking_total_columns, booking_totals, first_requests
from innkeep.plans.payroll import PAID_HOURS
from innkeep.schema import MONEY
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load

STORE_COLUMNS = ["seq", "booking_code", "hotel_id", "room_no", "check_in", "check_out"]


def bill_accepted(run: AdmissionRun) -> DataFrame:
    """Prices accepted stays with their accepted extras (booking codes are unique among them)."""
    accepted = run.t.with_tables(
        booking=run.accepted("booking"), parking=run.accepted("parking"), dining=run.accepted("dining")
    )
    return booking_total_columns(booking_totals(accepted, stays=accepted_stays(accepted))).select(
        "seq", "booking_code", "hotel_id", "room_no", "check_in", "check_out", "guests", "guest_id", "total"
    )


def nightly_load_and_bill(t: Tables, store: SnapshotStore) -> DataFrame:
    run = AdmissionRun(t, store)
    for feed in ("booking", "parking", "dining", "reception_shift", "cleaning_shift"):
        run.verdicts(feed)
    return store.write(bill_accepted(run), "booking_billed", sort_within=["seq"])


def accrued_payroll(run: AdmissionRun) -> DataFrame:
    """Every staff_role row with its balance after the accepted shifts are paid."""
    staff = run.t["staff_role"].withColumn("eid", code("employee_id"))
    earned = None
    for feed, role in (("reception_shift", "receptionist"), ("cleaning_shift", "cleaner")):
        pay = (
            run.accepted(feed).groupBy(code("employee_id").alias("eid"))
            .agg(F.sum(F.col("hourly_rate").cast(MONEY) * PAID_HOURS[feed]).alias("earned"))
            .withColumn("role", F.lit(role))
        )
        earned = pay if earned is None else earned.unionByName(pay)
    joined = staff.join(earned, ["eid", "role"], "left")
    return joined.withColumn("salary", money(F.col("salary") + F.coalesce("earned", F.lit(0)))).select(*run.t["staff_role"].columns)


def payroll_accrual(t: Tables, store: SnapshotStore) -> DataFrame:
    run = AdmissionRun(t, store)
    staff = store.write(accrued_payroll(run), "staff_role")
    return staff.select("employee_id", "role", "salary")


def daily_occupancy(accepted_bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    nights = accepted_bookings.select(
        "hotel_id", "room_no", "guests",
        F.explode(F.sequence(F.col("check_in"), F.date_sub(F.col("check_out"), 1))).alias("night"),
    )
    per_night = nights.groupBy("hotel_id", "night").agg(
        F.countDistinct("room_no").alias("rooms_occupied"), F.sum("guests").cast("bigint").alias("guests")
    )
    totals = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms_total"))
    return per_night.join(totals, "hotel_id", "left").select(
        "hotel_id", "night", "rooms_occupied", "guests", "rooms_total",
        (F.col("rooms_occupied") / F.col("rooms_total")).cast("double").alias("occupancy"),
    )


def hotel_daily_occupancy(t: Tables, store: SnapshotStore) -> DataFrame:
    run = AdmissionRun(t, store)
    return daily_occupancy(run.accepted("booking"), t["room"])


def default_cutoff(feed: DataFrame, fraction: float = 0.75) -> int:
    """A seq splitting the feed into an earlier store and a later batch."""
    return int(feed.approxQuantile("seq", [fraction], 0.001)[0])


def append_admitted(t: Tables, stored: DataFrame, batch: DataFrame, store: SnapshotStore,
                    name: str = "booking_store") -> DataFrame:
    """Admits `batch` against the accepted bookings in `stored`; writes and returns the merged store.

    Requests whose seq is already stored are skipped, so a rerun adds nothing twice.
    The merged store is written as a new snapshot; the one read is never overwritten.
    """
    stored_rows = stored.withColumn("code", code("booking_code"))
    fresh = materialise(batch.join(stored.select("seq"), "seq", "left_anti"))
    result = admit_booking_rows(t.with_tables(booking=fresh), stored=stored_rows)
    accepted = result.accepted().select(*STORE_COLUMNS)
    merged = stored.select(*STORE_COLUMNS).unionByName(accepted)
    return store.write(merged, name, sort_within=["seq"])


def append_admitted_rows(t: Tables, store: SnapshotStore, cutoff: int | None = None) -> DataFrame:
    booking = t["booking"]
    c = default_cutoff(booking) if cutoff is None else cutoff
    first = admit_booking_rows(t.with_tables(booking=booking.where(F.col("seq") <= c)))
    stored = store.write(first.accepted().select(*STORE_COLUMNS), "booking_store_initial", sort_within=["seq"])
    return append_admitted(t, stored, booking.where(F.col("seq") > c), store)


def incremental_balances(t: Tables, store: SnapshotStore, cutoff: int | None = None) -> DataFrame:
    """Stored balances at the cutoff, plus the charges of every later row.

    The stored balances are the totals as they stood when each feed held only
    rows up to the cutoff.  Later parking and dining rows add their own charge to
    their stay; a stay whose first request comes after the cutoff is priced in
    full with all its extras, including those that arrived before it.
    """
    c = default_cutoff(t["booking"]) if cutoff is None else cutoff
    upto = {f: t[f].where(F.col("seq") <= c) for f in ("booking", "parking", "dining")}
    stored = store.write(
        booking_totals(t.with_tables(**upto)).select("seq", "code", "booking_code", "nights", "total"),
        "balances_initial",
    )
    seen_codes = upto["booking"].select(code("booking_code").alias("code")).distinct()
    new_first = first_requests(t["booking"].where(F.col("seq") > c)).join(seen_codes, "code", "left_anti")
    new_stays = booking_totals(t.with_tables(booking=new_first.drop("code"))).select(
        "seq", "code", "booking_code", "nights", "total"
    )
    parking = once_per_seq(t["parking"].where(F.col("seq") > c)).where(F.col("daily_rate").isNotNull())
    dining = once_per_seq(t["dining"].where(F.col("seq") > c)).where(F.col("cover_price").isNotNull())
    park_delta = parking.groupBy(code("booking_code").alias("code")).agg(
        F.sum(F.col("daily_rate").cast(MONEY)).alias("rate_sum")
    )
    dine_delta = dining.groupBy(code("booking_code").alias("code")).agg(
        F.sum(F.col("cover_price").cast(MONEY) * F.col("seats")).alias("dining_sum")
    )
    updated = (
        stored.join(park_delta, "code", "left").join(dine_delta, "code", "left")
        .select(
            "seq", "code", "booking_code", "nights",
            money(F.col("total") + F.coalesce(F.col("rate_sum") * F.col("nights"), F.lit(0))
                  + F.coalesce(F.col("dining_sum"), F.lit(0))).alias("total"),
        )
    )
    balances = updated.unionByName(new_stays)
    return store.write(balances, "balances", sort_within=["seq"]).select("seq", "booking_code", "total")


# -------------------------------------------------------------------- jobs

def _store(spark: SparkSession, store: SnapshotStore | None) -> SnapshotStore:
    return store or SnapshotStore(spark)


def nightly_load_and_bill_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return nightly_load_and_bill(load(spark, base), _store(spark, store))


def payroll_accrual_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return payroll_accrual(load(spark, base), _store(spark, store))


def hotel_daily_occupancy_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return hotel_daily_occupancy(load(spark, base), _store(spark, store))


def append_admitted_rows_job(spark: SparkSession, base: str, store: SnapshotStore | None = None,
                             cutoff: int | None = None) -> DataFrame:
    return append_admitted_rows(load(spark, base), _store(spark, store), cutoff)


def incremental_balance_accrual_job(spark: SparkSession, base: str, store: SnapshotStore | None = None,
                                    cutoff: int | None = None) -> DataFrame:
    return incremental_balances(load(spark, base), _store(spark, store), cutoff)

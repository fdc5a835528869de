"""What becomes of stays after admission, and what can be done for guests who were turned away.

* Outcomes: the last thing the front desk noted about a stay.
* Offers: another free room of the hotel, as of the moment of the refusal.
* Second chances: rooms freed by cancellations go to requests that were refused for them.
* Rebooking: whether a refused guest booked another stay soon after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.text import code
from innkeep.operators.rows import materialise
from innkeep.plans.admission import AdmissionRun, admit_booking_rows
from innkeep.schema import SCHEMAS
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load

OUTCOMES = ("cancelled", "no_show", "checked_out")
WEEK = 7
# Taken off the seq of stays that count before all requests.
_BEFORE_ALL = 1 << 62


# --------------------------------------------------------------- outcomes

def stay_outcomes(events: DataFrame) -> DataFrame:
    """(code, outcome, outcome_day): the last event of each booking code; other words than OUTCOMES are ignored."""
    last = F.max(F.struct("seq", "event", "day")).alias("last")
    known = events.where(F.col("event").isin(*OUTCOMES)).groupBy(code("booking_code").alias("code")).agg(last)
    return known.select("code", F.col("last.event").alias("outcome"), F.col("last.day").alias("outcome_day"))


def outcomes_by_hotel_month(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Cancellations, no-shows and early departures of accepted bookings per hotel and month of arrival."""
    stays = bookings.withColumn("code", code("booking_code")).join(stay_outcomes(events), "code", "left")
    early = (F.col("outcome") == "checked_out") & (F.col("outcome_day") < F.col("check_out"))
    unused = F.datediff("check_out", F.greatest("outcome_day", "check_in"))
    counted = {"cancelled": "cancelled", "no_shows": "no_show", "checked_out": "checked_out"}
    found = stays.groupBy("hotel_id", F.trunc("check_in", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), *[F.count_if(F.col("outcome") == o).alias(name) for name, o in counted.items()],
        F.count_if(early).alias("left_early"), F.coalesce(F.sum(F.when(early, unused)), F.lit(0)).cast("long").alias("unused_nights"),
    )
    return found.select(
        "hotel_id", "month", "stays", *counted, (F.col("cancelled") / F.col("stays")).alias("cancellation_rate"),
        (F.col("no_shows") / F.col("stays")).alias("no_show_rate"), "left_early", "unused_nights",
    )


# ----------------------------------------------------------------- offers

def _weeks(start: str, end: str) -> Column:
    week = lambda c: F.floor(F.unix_date(c) / WEEK).cast("int")
    return F.explode(F.sequence(week(start), week(end))).alias("week")


def room_offers(refused: DataFrame, bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """The cheapest room of the hotel that was free for each refused request, and how many were free.

    A room is free when it has enough beds and no booking accepted earlier shares a day with
    the requested dates.  Requests and bookings meet by hotel and week.  Accepted stays of a
    room never overlap, so a request meets at most a few per room.
    """
    asked = refused.select("seq", "hotel_id", "check_in", "check_out", _weeks("check_in", "check_out"))
    taken = bookings.select(
        "hotel_id", "room_no", F.col("seq").alias("by"), F.col("check_in").alias("from"), F.col("check_out").alias("until"), _weeks("check_in", "check_out")
    )
    meets = (F.col("from") <= F.col("check_out")) & (F.col("check_in") <= F.col("until")) & (F.col("by") < F.col("seq"))
    blocked = asked.join(taken, ["hotel_id", "week"]).where(meets).groupBy("seq").agg(F.collect_set("room_no").alias("blocked"))
    # One row per hotel; its rooms in the order in which they are offered.
    offered = rooms.groupBy("hotel_id").agg(F.array_sort(F.collect_set(F.struct("nightly_rate", "room_no", "beds"))).alias("rooms"))
    found = refused.join(blocked, "seq", "left").join(offered, "hotel_id", "left")
    free = F.filter("rooms", lambda r: (r["beds"] >= F.col("guests")) & ~F.array_contains(F.coalesce("blocked", F.array().cast("array<int>")), r["room_no"]))
    found = found.withColumn("free", free)
    return found.select(
        "seq", "booking_code", "hotel_id", F.size("free").cast("long").alias("free_rooms"),
        F.get("free", F.lit(0))["room_no"].alias("offer_room_no"), F.get("free", F.lit(0))["nightly_rate"].alias("offer_rate"),
    )


# --------------------------------------------------------- second chances

def regrant(t: Tables, bookings: DataFrame, refused: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judges refused requests again once cancelled stays are gone.

    All remaining stays come before the requests, whatever their seq.  Returns the verdicts
    (seq, accepted, reason) and the remaining stays.
    """
    cancelled = stay_outcomes(t["stay_event"]).where("outcome = 'cancelled'")
    remaining = materialise(bookings.join(cancelled, code("booking_code") == cancelled["code"], "left_anti"))
    before = remaining.withColumn("code", code("booking_code")).withColumn("seq", F.col("seq") - F.lit(_BEFORE_ALL))
    requests = t.with_tables(booking=refused.select(*SCHEMAS["booking"].fieldNames()))
    return admit_booking_rows(requests, stored=before).verdicts, remaining


# -------------------------------------------------------------- rebooking

def rebooked_requests(judged: DataFrame, within_days: int = 30) -> DataFrame:
    """Refused requests with `rebooked`: whether the guest has an accepted request made later, within the days given.

    `judged` has guest_id, requested_at, accepted and reason.  Only the next accepted request
    matters.  It is looked for among the guest's requests of one day first, then on the next
    day with one, so a guest who makes a tenth of all requests is spread over the calendar.
    """
    second = 1_000_000
    rows = judged.select(
        code("guest_id").alias("guest"), "accepted", "reason", F.unix_micros("requested_at").alias("at")
    ).withColumn("day", F.floor(F.col("at") / (86_400 * second)))
    accepted_at = F.when(F.col("accepted"), F.col("at"))
    later_that_day = Window.partitionBy("guest", "day").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    later_days = Window.partitionBy("guest").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = rows.groupBy("guest", "day").agg(F.min(accepted_at).alias("first")).withColumn("next_day", F.min("first").over(later_days))
    found = rows.withColumn("next", F.min(accepted_at).over(later_that_day)).where(~F.col("accepted"))
    found = found.join(days.select("guest", "day", "next_day"), ["guest", "day"])
    wait = F.coalesce("next", "next_day") - F.col("at")
    return found.select("guest", "reason", F.coalesce(wait <= within_days * 86_400 * second, F.lit(False)).alias("rebooked"))


def rebooking_by_reason(judged: DataFrame, within_days: int = 30) -> DataFrame:
    """Refused requests and guests per reason, and how many of them booked another stay in time."""
    per_guest = rebooked_requests(judged, within_days).groupBy("reason", "guest").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("rebooked").alias("rebooked")
    )
    return per_guest.groupBy("reason").agg(
        F.sum("requests").alias("rejected_requests"), F.sum("rebooked").alias("rebooked_requests"),
        F.count(F.lit(1)).alias("rejected_guests"), F.count_if(F.col("rebooked") > 0).alias("rebooked_guests"),
    )


# -------------------------------------------------------------------- jobs

def _admitted(spark: SparkSession, base: str, store: SnapshotStore | None) -> tuple[Tables, AdmissionRun]:
    t = load(spark, base)
    run = AdmissionRun(t, store or SnapshotStore(spark))
    run.judged("booking")
    return t, run


def stay_outcomes_by_hotel_month_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    t, run = _admitted(spark, base, store)
    return outcomes_by_hotel_month(run.accepted("booking"), t["stay_event"])


def room_change_offers_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    t, run = _admitted(spark, base, store)
    refused = run.store.read("booking_rejected").where("reason = 'room_taken'")
    return room_offers(refused, run.accepted("booking"), t["room"])


def regrant_after_cancellation_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Also writes the booking table without cancelled stays and with the granted requests."""
    t, run = _admitted(spark, base, store)
    refused = run.store.read("booking_rejected").where("reason in ('duplicate_key', 'room_taken')").drop("reason")
    verdicts, remaining = regrant(t, run.accepted("booking"), refused)
    verdicts = run.store.write(verdicts, "booking_regrant_verdicts")
    granted = refused.join(verdicts.where("accepted"), "seq", "left_semi")
    run.store.write(remaining.unionByName(granted), "booking_regranted")
    return refused.select("seq", "booking_code", "hotel_id", "room_no").join(verdicts, "seq").withColumnRenamed("accepted", "granted")


def rebooking_after_rejection_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    _, run = _admitted(spark, base, store)
    # The written tables hold each request once with its outcome, so the feed need not be joined with the verdicts.
    columns = ["guest_id", "requested_at", "accepted", "reason"]
    accepted = run.accepted("booking").withColumns({"accepted": F.lit(True), "reason": F.lit(None).cast("string")})
    refused = run.store.read("booking_rejected").withColumn("accepted", F.lit(False))
    return rebooking_by_reason(accepted.select(*columns).unionByName(refused.select(*columns)))

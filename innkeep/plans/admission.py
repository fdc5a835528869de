"""Admission of the five request feeds in arrival order.

Each request gets the first failing reason in its feed's order, or is accepted.
Reasons are of two kinds:

* row rules (capacity, nulls, ranges, references, rates) depend only on the
  request and the reference tables, and are evaluated as columns;
* state rules (duplicate keys, a room, spot or table already taken, double
  shifts, the cleaning cap) depend on the requests accepted before.

Both are settled in one pass.  Requests meet per place (a room, a parking spot, a table and day,
a hotel and day) in order of arrival, and the judge of a place returns the first reason.  Only a
few rules reach across places: a booking code used for two rooms, or a person with shifts in two
hotels.  Places that share such a value are found first and judged together.

`stored` rows (already accepted, for incremental and streaming loads) take part as
initial state and produce no verdict.  Only those that share a key, or a
place and a week, with a new request can matter, so the others are left out first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.text import code, sitting_seconds
from innkeep.operators.admission import judged_by_place, linked_groups
from innkeep.operators.intervals import buckets, islands, with_buckets
from innkeep.operators.rows import materialise
from innkeep.schema import CLEANING_CAP, SCHEMAS, SLOTS, TABLE_GAP_S
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load


class DisjointRanges:
    """Accepted closed day ranges that never overlap, kept sorted by start."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def hits(self, start: int, end: int) -> bool:
        i = bisect_right(self.starts, end) - 1
        return i >= 0 and self.ends[i] >= start

    def add(self, start: int, end: int) -> None:
        i = bisect_right(self.starts, start)
        self.starts.insert(i, start)
        self.ends.insert(i, end)


def _first_reason(pairs: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in pairs:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


@dataclass
class Verdicts:
    """Admission result: the requests once per seq, with helper columns, `accepted` and `reason`.

    Every action on it judges the requests again; `written` judges them once for several readers.
    """

    judged: DataFrame
    derived: dict[str, Column]  # helper columns that follow from the request's own, so they are not written

    def written(self) -> Verdicts:
        return Verdicts(materialise(self.judged.drop(*self.derived)).withColumns(self.derived), self.derived)

    @property
    def verdicts(self) -> DataFrame:
        return self.judged.select("seq", "accepted", "reason")

    def accepted(self) -> DataFrame:
        return self.judged.where("accepted").drop("accepted", "reason")


def stored_in_reach(stored: DataFrame | None, requests: DataFrame, columns: list[str], links: list[list[str]],
                    places: list[str] | None = None, start: str = "", end: str = "") -> DataFrame | None:
    """The stored rows that new requests can meet, written once; none if nothing is stored.

    They share the values of at least one of `links` with a request, or its place and a week
    between `start` and `end`.
    """
    if stored is None or stored.isEmpty():
        return None
    stored = stored.select(*columns)
    near = [stored.join(requests.select(*link).distinct(), link, "left_semi") for link in links]
    if places:
        # One row per place with the weeks asked for, so a stored row is moved once, not once per week that it spans.
        weeks = with_buckets(requests.where(F.col(start) < F.col(end)), start, end).groupBy(*places).agg(F.collect_set("_bucket").alias("_weeks"))
        near.append(stored.join(weeks, places).where(F.arrays_overlap(buckets(start, end), "_weeks")))
    return materialise(_collect([df.select(*columns) for df in near]).dropDuplicates(["seq"]))


def _collect(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _in_place(rows: DataFrame, place: list[str], lookup: DataFrame | None = None) -> DataFrame:
    """All requests of a place in one partition.  Copies agree on the place, so they meet there.

    `lookup` adds columns by place on the way.  It is hashed, so the requests are sorted only once, for their judge.
    """
    rows = rows.repartition(*place)
    return rows if lookup is None else rows.join(lookup.hint("shuffle_hash"), place, "left")


def _tied(rows: DataFrame, place: list[str], link: list[str], span: Sequence[str], dated: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """(seq, stored, group): requests to judge together because their places share a value of `link`.

    With `span`, only ranges that overlap are tied, so a few shared values do not tie all places into one group;
    `dated` adds these columns.
    """
    apart = [c for c in place if c not in link]
    ends = [end(c).alias(f"_{name}_{c}") for c in apart for name, end in (("first", F.min), ("last", F.max))]
    differ = " or ".join(f"_first_{c} < _last_{c}" for c in apart)
    shared = materialise(rows.groupBy(*link).agg(*ends).where(differ).select(*link))
    if shared.isEmpty():
        return None
    places = materialise(rows.join(shared, link, "left_semi").select(*place).distinct())
    near = dated(rows.join(places, place, "left_semi")).select("seq", "stored", *dict.fromkeys([*place, *link, *span]))
    if span:
        near = islands(materialise(near.where(F.col(span[0]) < F.col(span[1]))), place, *span)
    node = F.concat_ws("|", *[F.col(c).cast("string") for c in [*place, *(["island"] if span else [])]])
    near = materialise(near.withColumn("node", node))
    groups = linked_groups(near.join(shared, link, "left_semi").select("node", *link), "node", [link])
    return materialise(near.join(groups.select("node", "group").distinct(), "node").select("seq", "stored", "group").distinct())


def _admit(feed: DataFrame, derived: dict[str, Column], stored: DataFrame | None, place: list[str], link: list[str],
           prepare: Callable[[DataFrame], DataFrame], judge: Callable[[], object], facts: list[str], span: Sequence[str] = (),
           dated: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Verdicts:
    """Judges a feed place by place.

    `prepare` adds the row rules: `_pre` is a reason that comes before all others, `_late` one that comes after
    duplicate keys.  `derived` are the helper columns of the feed.
    """
    rows = feed.withColumn("stored", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("stored", F.lit(True)), allowMissingColumns=True)
    request = [*place, "seq", "stored"]
    tied = _tied(rows, place, link, span, dated) if link else None
    alone = rows if tied is None else rows.join(tied, ["seq", "stored"], "left_anti")
    judged = judged_by_place(prepare(alone), place, judge, facts, request)
    if tied is not None:
        together = prepare(rows.join(tied, ["seq", "stored"])).repartition("group")
        judged = judged.unionByName(judged_by_place(together, ["group"], judge, facts, request).drop("group"))
    return Verdicts(judged, derived)


# ------------------------------------------------------------------ bookings

class BookingJudge:
    """Accepted room keys, codes and per-room stay ranges seen so far."""

    def __init__(self):
        self.keys, self.codes, self.rooms = set(), set(), {}

    def refuse(self, late: str | None, c: str, hotel: int, room: int, start: int, end: int) -> str | None:
        if (hotel, room, start, end) in self.keys or c in self.codes:
            return "duplicate_key"
        if late:
            return late
        ranges = self.rooms.get((hotel, room))
        return "room_taken" if ranges and ranges.hits(start, end) else None

    def add(self, c: str, hotel: int, room: int, start: int, end: int) -> None:
        self.keys.add((hotel, room, start, end))
        self.codes.add(c)
        self.rooms.setdefault((hotel, room), DisjointRanges()).add(start, end)


BOOKING_STATE = ["seq", "code", "hotel_id", "room_no", "check_in", "check_out"]


def admit_booking_rows(t: Tables, stored: DataFrame | None = None) -> Verdicts:
    """Judges booking requests; `stored` holds accepted bookings they are judged against."""
    place = ["hotel_id", "room_no"]
    derived, gid = {"code": code("booking_code")}, code("guest_id").alias("gid")
    feed = t["booking"].withColumns(derived)
    # The few ids that are no guest's are looked up, so the requests need not be sorted by guest.
    strangers = materialise(feed.select(gid).distinct().join(t["guest"].select(gid), "gid", "left_anti"))
    promotions = F.broadcast(t["promotion"].select("promo_date", F.lit(True).alias("_promo_ok")).distinct())
    rooms = t["room"].select(*place, "beds")

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("gid", gid).join(strangers.withColumn("_stranger", F.lit(True)), "gid", "left").join(promotions, "promo_date", "left")
        no_promotion = F.col("promo_date").isNotNull() & F.col("_promo_ok").isNull()
        rows = rows.withColumn("_unknown", F.col("gid").isNull() | F.col("_stranger").isNotNull() | no_promotion)
        rows = _in_place(rows.drop("gid", "_stranger", "_promo_ok"), place, rooms)
        pre = _first_reason([
            (F.col("guests") > F.col("beds"), "capacity"),
            (F.col("check_out").isNull() | F.col("guests").isNull(), "not_null"),
            ((F.col("check_out") <= F.col("check_in")) | (F.col("guests") <= 0), "check"),
        ])
        unknown = F.col("beds").isNull() | F.col("_unknown")
        return rows.withColumns({
            "_pre": pre, "_late": F.when(unknown, F.lit("foreign_key")), "_in": F.unix_date("check_in"), "_out": F.unix_date("check_out"),
        }).drop("beds")

    stored = stored_in_reach(stored, feed, BOOKING_STATE, [["code"]], place, "check_in", "check_out")
    return _admit(feed, derived, stored, place, ["code"], prepare, BookingJudge, ["code", *place, "_in", "_out"], ["check_in", "check_out"])


# ------------------------------------------------------------------- parking

class ParkingJudge:
    def __init__(self):
        self.keys, self.spots = set(), {}

    def refuse(self, late: str | None, c: str, hotel: int, spot: int, start: int, end: int) -> str | None:
        if (spot, c) in self.keys:
            return "duplicate_key"
        if late:
            return late
        ranges = self.spots.get((hotel, spot))
        return "spot_taken" if ranges and ranges.hits(start, end) else None

    def add(self, c: str, hotel: int, spot: int, start: int, end: int) -> None:
        self.keys.add((spot, c))
        self.spots.setdefault((hotel, spot), DisjointRanges()).add(start, end)


PARKING_STATE = ["seq", "code", "hotel_id", "spot", "stay_in", "stay_out"]


def stays_of(accepted_bookings: DataFrame) -> DataFrame:
    return accepted_bookings.select(
        "code", F.col("check_in").alias("stay_in"), F.col("check_out").alias("stay_out")
    )


def admit_parking_rows(parking: DataFrame, stays: DataFrame, stored: DataFrame | None = None) -> Verdicts:
    place = ["hotel_id", "spot"]
    derived = {"code": code("booking_code")}
    feed = parking.withColumns(derived)

    def dated(rows: DataFrame, stays: DataFrame = stays) -> DataFrame:
        rows = rows.join(stays.select("code", F.col("stay_in").alias("_from"), F.col("stay_out").alias("_until")), "code", "left")
        own = [F.col(c) if c in rows.columns else F.lit(None).cast("date") for c in ("stay_in", "stay_out")]  # stored rows bring theirs
        return rows.withColumns({"stay_in": F.coalesce(own[0], "_from"), "stay_out": F.coalesce(own[1], "_until")}).drop("_from", "_until")

    def few_dated(rows: DataFrame) -> DataFrame:
        rows = materialise(rows)
        return dated(rows, stays.join(rows.select("code"), "code", "left_semi"))

    def prepare(rows: DataFrame) -> DataFrame:
        return _in_place(dated(rows), place).withColumns({
            "_pre": _first_reason([((F.col("spot") <= 0) | (F.col("daily_rate") < 0), "check")]),
            "_late": _first_reason([(F.col("stay_in").isNull(), "foreign_key"), (F.col("daily_rate").isNull(), "null_rate")]),
            "_in": F.unix_date("stay_in"), "_out": F.unix_date("stay_out"),
        })

    if stored is not None:
        stored = stored_in_reach(stored, feed.join(stays, "code"), PARKING_STATE, [["spot", "code"]], place, "stay_in", "stay_out")
    return _admit(feed, derived, stored, place, ["spot", "code"], prepare, ParkingJudge, ["code", *place, "_in", "_out"], ["stay_in", "stay_out"], few_dated)


# -------------------------------------------------------------------- dining

class DiningJudge:
    def __init__(self, gap: int = TABLE_GAP_S):
        self.gap, self.times = gap, []

    def refuse(self, late: str | None, s: int) -> str | None:
        i = bisect_left(self.times, s)
        if i < len(self.times) and self.times[i] == s:
            return "duplicate_key"
        if late:
            return late
        near = (i < len(self.times) and self.times[i] - s <= self.gap) or (i > 0 and s - self.times[i - 1] <= self.gap)
        return "table_taken" if near else None

    def add(self, s: int) -> None:
        self.times.insert(bisect_left(self.times, s), s)


DINING_STATE = ["seq", "hotel_id", "day", "table_no", "sitting_s"]


def admit_dining_rows(dining: DataFrame, stays: DataFrame, stored: DataFrame | None = None,
                      gap: int = TABLE_GAP_S) -> Verdicts:
    place = ["hotel_id", "day", "table_no"]
    derived = {"sitting_s": sitting_seconds("sitting_time")}
    feed = dining.withColumns(derived)

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("code", code("booking_code")).join(stays.select("code", F.lit(True).alias("_stay_ok")), "code", "left")
        rows = _in_place(rows.drop("code"), place)
        return rows.withColumns({
            "_pre": _first_reason([
                (F.col("sitting_s").isNull(), "bad_time"),
                ((F.col("seats") <= 0) | (F.col("cover_price") < 0), "check"),
            ]),
            "_late": _first_reason([(F.col("_stay_ok").isNull(), "foreign_key"), (F.col("cover_price").isNull(), "null_rate")]),
        }).drop("_stay_ok")

    stored = stored_in_reach(stored, feed, DINING_STATE, [place])
    return _admit(feed, derived, stored, place, [], prepare, lambda: DiningJudge(gap), ["sitting_s"])


# -------------------------------------------------------------------- shifts

class ReceptionJudge:
    def __init__(self):
        self.taken, self.held = set(), {}

    def refuse(self, late: str | None, hotel: int, day: int, slot: str, eid: str) -> str | None:
        if (hotel, day, slot) in self.taken:
            return "duplicate_key"
        if late == "foreign_key":
            return late
        return "double_shift" if self.held.get((eid, day), slot) != slot else late

    def add(self, hotel: int, day: int, slot: str, eid: str) -> None:
        self.taken.add((hotel, day, slot))
        self.held.setdefault((eid, day), slot)


class CleaningJudge:
    def __init__(self, cap: int = CLEANING_CAP):
        self.cap, self.taken, self.load_of = cap, set(), {}

    def refuse(self, late: str | None, hotel: int, day: int, room: int, eid: str) -> str | None:
        if (hotel, day, room) in self.taken:
            return "duplicate_key"
        if late:
            return late
        return "overload" if self.load_of.get((eid, day), 0) >= self.cap else None

    def add(self, hotel: int, day: int, room: int, eid: str) -> None:
        self.taken.add((hotel, day, room))
        self.load_of[(eid, day)] = self.load_of.get((eid, day), 0) + 1


RECEPTION_STATE = ["seq", "hotel_id", "day", "slot", "eid"]
CLEANING_STATE = ["seq", "hotel_id", "day", "room_no", "eid"]


def _holder_checks(rows: DataFrame, staff: DataFrame, role: str) -> DataFrame:
    """Adds `_fk_staff`: whether the holder or the substitute has no such role."""
    ids = staff.where(F.col("role") == role).select(code("employee_id").alias("_id")).distinct()
    rows = rows.join(ids.select(F.col("_id").alias("eid"), F.lit(True).alias("_eid_ok")), "eid", "left")
    rows = rows.withColumn("sid", code("substitute_id")).join(ids.select(F.col("_id").alias("sid"), F.lit(True).alias("_sid_ok")), "sid", "left")
    unknown = F.col("_eid_ok").isNull() | (F.col("sid").isNotNull() & F.col("_sid_ok").isNull())
    return rows.withColumn("_fk_staff", unknown).drop("_eid_ok", "_sid_ok", "sid")


def admit_reception_rows(t: Tables, stored: DataFrame | None = None) -> Verdicts:
    place = ["hotel_id", "day"]
    derived = {"eid": code("employee_id")}
    feed = t["reception_shift"].withColumns(derived)

    def prepare(rows: DataFrame) -> DataFrame:
        return _in_place(_holder_checks(rows, t["staff_role"], "receptionist"), place).withColumns({
            "_pre": _first_reason([(~F.col("slot").isin(*SLOTS), "bad_slot"), (F.col("hourly_rate") < 0, "check")]),
            "_late": _first_reason([(F.col("_fk_staff"), "foreign_key"), (F.col("hourly_rate").isNull(), "null_rate")]),
            "_day": F.unix_date("day"),
        }).drop("_fk_staff")

    stored = stored_in_reach(stored, feed, RECEPTION_STATE, [["hotel_id", "day", "slot"], ["eid", "day"]])
    return _admit(feed, derived, stored, place, ["eid", "day"], prepare, ReceptionJudge, ["hotel_id", "_day", "slot", "eid"])


def admit_cleaning_rows(t: Tables, stored: DataFrame | None = None, cap: int = CLEANING_CAP) -> Verdicts:
    place = ["hotel_id", "day"]
    derived = {"eid": code("employee_id")}
    feed = t["cleaning_shift"].withColumns(derived)
    rooms = t["room"].select("hotel_id", "room_no", F.lit(True).alias("_room_ok")).distinct()

    def prepare(rows: DataFrame) -> DataFrame:
        rows = _holder_checks(rows, t["staff_role"], "cleaner").join(rooms, ["hotel_id", "room_no"], "left")
        return _in_place(rows, place).withColumns({
            "_pre": _first_reason([(F.col("hourly_rate").isNull(), "not_null"), (F.col("hourly_rate") < 0, "check")]),
            "_late": _first_reason([(F.col("_room_ok").isNull() | F.col("_fk_staff"), "foreign_key")]),
            "_day": F.unix_date("day"),
        }).drop("_fk_staff", "_room_ok")

    stored = stored_in_reach(stored, feed, CLEANING_STATE, [["hotel_id", "day", "room_no"], ["eid", "day"]])
    return _admit(feed, derived, stored, place, ["eid", "day"], prepare, lambda: CleaningJudge(cap), ["hotel_id", "_day", "room_no", "eid"])


# ----------------------------------------------------------- whole admission

FEED_KEY_COLUMN = {
    "booking": "booking_code", "parking": "booking_code", "dining": "booking_code",
    "reception_shift": "employee_id", "cleaning_shift": "employee_id",
}


class AdmissionRun:
    """Admits feeds in dependency order and writes accepted and rejected rows.

    Bookings come first: parking and dining are judged against the stays that
    were accepted, read back from the written booking table so that later stages
    do not recompute the booking fold.
    """

    def __init__(self, t: Tables, store: SnapshotStore):
        self.t = t
        self.store = store
        self._done: dict[str, DataFrame] = {}

    def _write(self, feed: str, result: Verdicts) -> DataFrame:
        # The judged requests are written first, once per seq; each table is a selection from them.
        result = result.written()
        self.store.write(result.verdicts, f"{feed}_verdicts")
        rows = result.judged.select(*SCHEMAS[feed].fieldNames(), "accepted", "reason")
        self.store.write(rows.where("accepted").drop("accepted", "reason"), f"{feed}_accepted")
        self.store.write(rows.where("not accepted").drop("accepted"), f"{feed}_rejected")
        out = rows.select("seq", FEED_KEY_COLUMN[feed], "hotel_id", "accepted", "reason")
        self._done[feed] = out
        return out

    def judged(self, feed: str) -> DataFrame:
        """Verdicts with the request's hotel: seq, key column, hotel_id, accepted, reason."""
        if feed not in self._done:
            getattr(self, f"_run_{feed}")()
        return self._done[feed]

    def verdicts(self, feed: str) -> DataFrame:
        return self.judged(feed).select("seq", FEED_KEY_COLUMN[feed], "accepted", "reason")

    def accepted(self, feed: str) -> DataFrame:
        self.verdicts(feed)
        return self.store.read(f"{feed}_accepted")

    def stays(self) -> DataFrame:
        return stays_of(self.accepted("booking").withColumn("code", code("booking_code")))

    def _run_booking(self):
        self._write("booking", admit_booking_rows(self.t))

    def _run_parking(self):
        self._write("parking", admit_parking_rows(self.t["parking"], self.stays()))

    def _run_dining(self):
        self._write("dining", admit_dining_rows(self.t["dining"], self.stays()))

    def _run_reception_shift(self):
        self._write("reception_shift", admit_reception_rows(self.t))

    def _run_cleaning_shift(self):
        self._write("cleaning_shift", admit_cleaning_rows(self.t))


def rejection_summary(run: AdmissionRun) -> DataFrame:
    parts = []
    for feed in FEED_KEY_COLUMN:
        # One verdict per seq, so counting rows counts distinct requests.
        parts.append(
            run.judged(feed).groupBy("hotel_id", F.coalesce("reason", F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.lit(feed).alias("table_name"), "hotel_id", "reason", "requests")
        )
    return _collect(parts)


# -------------------------------------------------------------------- jobs

def _run(spark: SparkSession, base: str, store: SnapshotStore | None) -> AdmissionRun:
    return AdmissionRun(load(spark, base), store or SnapshotStore(spark))


def admit_bookings_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return _run(spark, base, store).verdicts("booking")


def admit_parking_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return _run(spark, base, store).verdicts("parking")


def admit_dining_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return _run(spark, base, store).verdicts("dining")


def admit_reception_shifts_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return _run(spark, base, store).verdicts("reception_shift")


def admit_cleaning_shifts_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return _run(spark, base, store).verdicts("cleaning_shift")


def admission_rejection_summary_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return rejection_summary(_run(spark, base, store))

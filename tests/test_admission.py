"""Admission in arrival order equals a plain sequential loop over the same rows."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute_admission as B
from innkeep.plans import admission as A
from innkeep.plans.audits import room_conflicts
from innkeep.schema import SCHEMAS
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import from_frames, load


def _pdf(base, name):
    return pq.read_table(os.path.join(base, name + ".parquet")).to_pandas()


@pytest.fixture(scope="module")
def small_run(spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, "sf0.001")
    run = A.AdmissionRun(load(spark, base), SnapshotStore(spark, root=str(tmp_path_factory.mktemp("adm"))))
    return base, run


def _verdicts(run, feed):
    return {r.seq: r.reason for r in run.verdicts(feed).collect()}


def test_bookings_match_sequential_loop(small_run):
    base, run = small_run
    expected, _ = B.admit_bookings(_pdf(base, "booking"), _pdf(base, "room"), _pdf(base, "guest"),
                                   _pdf(base, "promotion"))
    assert _verdicts(run, "booking") == expected


@pytest.mark.parametrize("feed", ["parking", "dining", "reception_shift", "cleaning_shift"])
def test_other_feeds_match_sequential_loop(small_run, feed):
    base, run = small_run
    _, accepted = B.admit_bookings(_pdf(base, "booking"), _pdf(base, "room"), _pdf(base, "guest"),
                                   _pdf(base, "promotion"))
    expected = {
        "parking": lambda: B.admit_parking(_pdf(base, "parking"), accepted),
        "dining": lambda: B.admit_dining(_pdf(base, "dining"), accepted),
        "reception_shift": lambda: B.admit_reception(_pdf(base, "reception_shift"), _pdf(base, "staff_role")),
        "cleaning_shift": lambda: B.admit_cleaning(_pdf(base, "cleaning_shift"), _pdf(base, "staff_role"),
                                                   _pdf(base, "room")),
    }[feed]()[0]
    assert _verdicts(run, feed) == expected


def test_accepted_rows_pass_the_room_audit(small_run, spark):
    _, run = small_run
    accepted = run.accepted("booking")
    t = from_frames(spark, {"booking": accepted})
    assert room_conflicts(t).count() == 0


# ---------------------------------------------------------------- edge cases
# The rows below are invented for the tests: one hotel, three rooms, one guest.

D = dt.date


def _tables(spark, bookings, parking=(), dining=()):
    rooms = [(1, 214, 5, Decimal("71.25"), 20), (1, 318, 6, Decimal("96.40"), 0), (1, 402, 2, Decimal("48.90"), 35)]
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    frames = {
        "room": spark.createDataFrame(rooms, SCHEMAS["room"]),
        "guest": spark.createDataFrame([("G1", "Ida", "Moss", None)], SCHEMAS["guest"]),
        "discount": spark.createDataFrame([], SCHEMAS["discount"]),
        "promotion": spark.createDataFrame([(D(2024, 9, 1), 5, "late summer")], SCHEMAS["promotion"]),
        "booking": spark.createDataFrame(
            [(seq, ts, c, 1, i, o, r, g, Decimal("0.00"), p, "G1") for seq, c, r, i, o, g, p in bookings],
            SCHEMAS["booking"],
        ),
        "parking": spark.createDataFrame(
            [(seq, ts, 1, spot, c, rate) for seq, spot, c, rate in parking], SCHEMAS["parking"]),
        "dining": spark.createDataFrame(
            [(seq, ts, 1, day, t, tab, 2, Decimal("20.00"), c) for seq, day, t, tab, c in dining], SCHEMAS["dining"]),
    }
    return from_frames(spark, frames)


def test_chain_keeps_first_and_third(spark):
    rows = [(1, "K1", 402, D(2024, 9, 1), D(2024, 9, 3), 2, None),
            (2, "K2", 402, D(2024, 9, 3), D(2024, 9, 5), 2, None),
            (3, "K3", 402, D(2024, 9, 5), D(2024, 9, 7), 2, None)]
    t = _tables(spark, rows)
    got = {r.seq: r.reason for r in A.admit_booking_rows(t).verdicts.collect()}
    assert got == {1: None, 2: "room_taken", 3: None}
    assert room_conflicts(t).count() == 3


def test_booking_reason_order(spark):
    rows = [(1, "K1", 214, D(2024, 9, 1), D(2024, 9, 4), 5, None),
            (2, "K2", 214, D(2024, 9, 1), D(2024, 9, 4), 6, None),   # more guests than beds
            (3, "K3", 214, D(2024, 9, 5), None, 1, None),             # no check-out
            (4, "K4", 214, D(2024, 9, 9), D(2024, 9, 9), 1, None),    # zero nights
            (5, "K5", 214, D(2024, 9, 1), D(2024, 9, 4), 1, None),    # same key as K1
            (6, "K1", 318, D(2024, 10, 1), D(2024, 10, 2), 1, None),  # same code as K1
            (7, "K7", 999, D(2024, 9, 1), D(2024, 9, 2), 1, None),    # unknown room
            (8, "K8", 214, D(2024, 9, 4), D(2024, 9, 6), 1, None),    # arrives on K1's departure day
            (9, "K9", 318, D(2024, 9, 1), D(2024, 9, 2), 1, D(2024, 9, 2))]  # promotion not in calendar
    got = {r.seq: r.reason for r in A.admit_booking_rows(_tables(spark, rows)).verdicts.collect()}
    assert got == {1: None, 2: "capacity", 3: "not_null", 4: "check", 5: "duplicate_key", 6: "duplicate_key",
                   7: "foreign_key", 8: "room_taken", 9: "foreign_key"}


def test_table_gap_of_exactly_three_hours_clashes(spark):
    bookings = [(1, "T1", 318, D(2025, 5, 12), D(2025, 5, 16), 4, None)]
    dining = [(50, D(2025, 5, 13), "19:10", 6, "T1"), (51, D(2025, 5, 13), "22:10", 6, "T1"),
              (52, D(2025, 5, 13), "22:11", 6, "T1"), (53, D(2025, 5, 14), "23:20", 9, "T1"),
              (54, D(2025, 5, 15), "0:40", 9, "T1"), (55, D(2025, 5, 14), "soon", 7, "T1"),
              (56, D(2025, 5, 13), "19:10:00", 6, "T1")]
    t = _tables(spark, bookings, dining=dining)
    stays = A.stays_of(A.admit_booking_rows(t).accepted())
    got = {r.seq: r.reason for r in A.admit_dining_rows(t["dining"], stays).verdicts.collect()}
    assert got == {50: None, 51: "table_taken", 52: None, 53: None, 54: None, 55: "bad_time", 56: "duplicate_key"}


def test_parking_inside_another_stay_is_taken(spark):
    bookings = [(1, "P1", 402, D(2025, 2, 3), D(2025, 2, 14), 1, None),
                (2, "P2", 214, D(2025, 2, 6), D(2025, 2, 9), 5, None)]
    parking = [(70, 21, "P1", Decimal("8.60")), (71, 21, "P2", Decimal("12.15")), (72, 22, "P2", None)]
    t = _tables(spark, bookings, parking=parking)
    stays = A.stays_of(A.admit_booking_rows(t).accepted())
    got = {r.seq: r.reason for r in A.admit_parking_rows(t["parking"], stays).verdicts.collect()}
    assert got == {70: None, 71: "spot_taken", 72: "null_rate"}


def test_a_code_used_for_two_rooms_ties_only_the_stays_that_overlap(spark):
    """Invented stays: code A is used in rooms 1 and 2; B overlaps one of these stays, C and D overlap none."""
    day = lambda n: dt.date(2024, 5, n)
    stays = [(0, "A", 1, 1, 4), (1, "B", 1, 3, 6), (2, "C", 1, 10, 12), (3, "A", 2, 20, 22), (4, "D", 3, 1, 9)]
    rows = spark.createDataFrame([(s, False, c, 7, r, day(a), day(b)) for s, c, r, a, b in stays],
                                 "seq long, stored boolean, code string, hotel_id long, room_no int, check_in date, check_out date")
    tied = A._tied(rows, ["hotel_id", "room_no"], ["code"], ["check_in", "check_out"], lambda r: r).collect()
    assert sorted(r.seq for r in tied) == [0, 1, 3] and len({r.group for r in tied}) == 1


def test_a_long_stored_stay_is_moved_once(spark, monkeypatch):
    """Invented stays: a stored one of 20 weeks, one in another month, and a request inside the first."""
    day = lambda month, n: dt.date(2024, month, n)
    schema = "seq long, code string, hotel_id long, room_no int, check_in date, check_out date"
    stored = spark.createDataFrame([(1, "A", 7, 1, day(1, 1), day(5, 20)), (2, "B", 7, 1, day(9, 1), day(9, 3))], schema)
    asked = spark.createDataFrame([(3, "C", 7, 1, day(3, 4), day(3, 6))], schema)
    plans = []
    keep = A.materialise
    monkeypatch.setattr(A, "materialise", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    near = A.stored_in_reach(stored, asked, A.BOOKING_STATE, [["code"]], ["hotel_id", "room_no"], "check_in", "check_out")
    assert [r.seq for r in near.collect()] == [1]
    assert plans[0].count("Generate explode") == 1  # the weeks of the requests, not those of the stored stays


def test_requests_are_sorted_once_and_copies_count_once(spark):
    """Invented bookings: K1 is delivered three times, K2 clashes with it."""
    k1, k2 = (1, "K1", 402, D(2024, 9, 1), D(2024, 9, 3), 2, None), (2, "K2", 402, D(2024, 9, 3), D(2024, 9, 5), 2, None)
    judged = A.admit_booking_rows(_tables(spark, [k1, k2, k1, k2, k1])).judged
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
    assert sorted((r.seq, r.reason) for r in judged.collect()) == [(1, None), (2, "room_taken")]

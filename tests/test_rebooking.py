"""Offers, second chances, rebooking, outcomes and the cleaning roster against plain loops."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute_admission as B
from innkeep.plans import rebooking as R
from innkeep.plans.admission import AdmissionRun
from innkeep.plans import roster as roster_plan
from innkeep.plans.roster import cleaning_roster, fill_cleaning_roster_job
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def frame(folder):
    return lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


@pytest.fixture(scope="module")
def judged(spark, folder, frame, tmp_path_factory):
    """Verdicts of all bookings, their rows once per seq, and the accepted ones."""
    run = AdmissionRun(load(spark, folder), SnapshotStore(spark, root=str(tmp_path_factory.mktemp("judged"))))
    verdicts = {r.seq: r.reason for r in run.verdicts("booking").collect()}
    rows = {r.seq: r for r in B._once(frame("booking")).itertuples()}
    return verdicts, rows, [rows[seq] for seq, reason in verdicts.items() if reason is None]


@pytest.fixture()
def store(spark, tmp_path):
    return SnapshotStore(spark, root=str(tmp_path))


def _outcomes(frame):
    events = B._once(frame("stay_event"))
    known = events[events.event.isin(["cancelled", "no_show", "checked_out"])]
    return {B._rt(r.booking_code): (r.event, r.day) for r in known.itertuples()}


def test_offers_name_the_cheapest_free_room(spark, folder, frame, judged, store):
    verdicts, rows, accepted = judged
    rooms, in_room = frame("room").drop_duplicates(), defaultdict(list)
    for a in accepted:
        in_room[a.hotel_id, a.room_no].append(a)
    expected = {}
    for seq, reason in verdicts.items():
        if reason != "room_taken":
            continue
        r = rows[seq]
        free = []
        for room in rooms[(rooms.hotel_id == r.hotel_id) & (rooms.beds >= r.guests)].itertuples():
            taken = any(a.seq < seq and a.check_in <= r.check_out and r.check_in <= a.check_out for a in in_room[r.hotel_id, room.room_no])
            if not taken:
                free.append((room.nightly_rate, room.room_no))
        rate, number = min(free, default=(None, None))
        expected[seq] = (len(free), number, rate)
    got = R.room_change_offers_job(spark, folder, store).collect()
    assert {r.seq: (r.free_rooms, r.offer_room_no, r.offer_rate) for r in got} == expected and len(got) == len(expected)


def test_freed_rooms_go_to_refused_requests(spark, folder, frame, judged, store):
    verdicts, rows, accepted = judged
    outcomes = _outcomes(frame)
    remaining = [a for a in accepted if outcomes.get(B._rt(a.booking_code), ("",))[0] != "cancelled"]
    refused = frame("booking")
    refused = refused[refused.seq.map(verdicts).isin(["duplicate_key", "room_taken"])]
    expected, stays = B.admit_bookings(refused, frame("room"), frame("guest"), frame("promotion"), remaining)
    got = R.regrant_after_cancellation_job(spark, folder, store).collect()
    assert {r.seq: r.reason for r in got} == expected and all(r.granted == (r.reason is None) for r in got)
    assert sorted(r.seq for r in store.read("booking_regranted").collect()) == sorted(s.seq for s in stays)


def test_rebooking_counts_guests_who_come_back(spark, folder, judged, store):
    verdicts, rows, accepted = judged
    times = defaultdict(list)
    for a in accepted:
        times[B._rt(a.guest_id)].append(a.requested_at)
    requests, guests = defaultdict(list), defaultdict(lambda: defaultdict(bool))
    for seq, reason in verdicts.items():
        if reason is not None:
            guest, at = B._rt(rows[seq].guest_id), rows[seq].requested_at
            back = any(pd.Timedelta(0) < t - at <= pd.Timedelta(days=30) for t in times[guest])
            requests[reason].append(back)
            guests[reason][guest] |= back
    expected = {k: (len(v), sum(v), len(guests[k]), sum(guests[k].values())) for k, v in requests.items()}
    assert {r.reason: tuple(r)[1:] for r in R.rebooking_after_rejection_job(spark, folder, store).collect()} == expected


def test_rebooking_reads_the_judged_requests_only(spark, folder, store):
    files = R.rebooking_after_rejection_job(spark, folder, store).inputFiles()
    assert files and all(store.run_id in f for f in files)


def test_outcomes_per_month(spark, folder, frame, judged, store):
    outcomes, expected = _outcomes(frame), defaultdict(Counter)
    for a in judged[2]:
        event, day = outcomes.get(B._rt(a.booking_code), (None, None))
        found = expected[a.hotel_id, a.check_in.replace(day=1)]
        found.update({"stays": 1, event: 1})
        if event == "checked_out" and day < a.check_out:
            found.update({"early": 1, "unused": (a.check_out - max(day, a.check_in)).days})
    got = {(r.hotel_id, r.month): tuple(r)[2:] for r in R.stay_outcomes_by_hotel_month_job(spark, folder, store).collect()}
    names = ("stays", "cancelled", "no_show", "checked_out")
    assert got == {
        k: (*(c[n] for n in names), c["cancelled"] / c["stays"], c["no_show"] / c["stays"], c["early"], c["unused"]) for k, c in expected.items()
    }


def _check_roster(roster, bookings, shifts, staff):
    """All vacated rooms are there once; nobody is overloaded; a room stays open only if all cleaners are full."""
    down = {(r.hotel_id, r.day, r.room_no) for r in shifts}
    assert sorted((r.hotel_id, r.day, r.room_no) for r in roster) == sorted({(b.hotel_id, b.check_out, b.room_no) for b in bookings} - down)
    cleaners = defaultdict(set)
    for s in staff:
        if s.role == "cleaner":
            cleaners[s.hotel_id].add(B._rt(s.employee_id))
    load = Counter((B._rt(s.employee_id), s.day) for s in shifts)
    load.update((r.employee_id, r.day) for r in roster if r.employee_id)
    given = {(r.employee_id, r.day) for r in roster if r.employee_id}
    assert all(load[key] <= 6 for key in given)
    for r in roster:
        if r.employee_id is None:
            assert all(load[c, r.day] >= 6 for c in cleaners[r.hotel_id])
        else:
            assert r.employee_id in cleaners[r.hotel_id]


def test_roster_of_a_folder(spark, folder, frame, judged, store):
    roster = fill_cleaning_roster_job(spark, folder, store).collect()
    shifts = store.read("cleaning_shift_accepted").toPandas()
    _check_roster(roster, judged[2], list(shifts.itertuples()), list(frame("staff_role").itertuples()))
    assert any(r.employee_id for r in roster)


def test_roster_shares_cleaners_between_hotels(spark):
    """Invented hotels 1 to 4: c3 and c4 link the first three, and each has more rooms than places on one day."""
    day, other = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    staff = [("c1 ", 1), ("c3", 1), ("c3 ", 2), ("c4", 2), ("c4", 3), ("c4", 3), ("c5", None)]
    staff = spark.createDataFrame([(e, "cleaner", h) for e, h in staff] + [("m", "manager", 4)], "employee_id string, role string, hotel_id long")
    rooms = [(h, day, n) for h in (1, 2, 3, 4) for n in range(8)] + [(h, other, 0) for h in (1, 2, 3)]
    bookings = spark.createDataFrame(rooms, "hotel_id long, check_out date, room_no int")
    shifts = spark.createDataFrame([(9, day, n, "c3") for n in range(4)] + [(1, day, 7, "c1")], "hotel_id long, day date, room_no int, employee_id string")
    roster = cleaning_roster(bookings, shifts, staff).collect()
    _check_roster(roster, bookings.collect(), shifts.collect(), staff.collect())
    assert sum(r.employee_id is not None for r in roster if r.day == day) == 5 + 2 + 6


def test_free_places_are_numbered_inside_the_row_of_their_day(spark):
    """Invented hotel with 50 cleaners: its 300 free places must not become rows that a join then has to hold."""
    day = dt.date(2024, 5, 1)
    rooms = spark.createDataFrame([(1, day, 7), (1, day, 3)], "hotel_id long, day date, room_no int")
    cleaners = spark.createDataFrame([(f"c{n:02}", 1) for n in range(50)], "eid string, hotel_id long")
    shifts = spark.createDataFrame([(1, day, 9, "c00")], "hotel_id long, day date, room_no int, employee_id string")
    given = roster_plan._by_number(rooms, cleaners, shifts, 6)
    assert sorted((r.room_no, r.eid) for r in given.collect()) == [(3, "c01"), (7, "c02")]
    assert "explode(sequence" not in given._jdf.queryExecution().optimizedPlan().toString()

"""Streams equal their batch counterparts over several micro-batches and a restart."""

import datetime as dt
import os
import threading
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from innkeep.plans import admission as A
from innkeep.plans.audits import room_conflicts
from innkeep.plans.billing import booking_total_columns, booking_totals
from innkeep.plans.payroll import cleaning_pay, reception_pay
from innkeep.schema import SCHEMAS
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import load
from innkeep.streaming import alerts, availability, balances, counts, streamed_admission
from innkeep.streaming.common import BatchTables, StreamRoot

FEEDS = ("booking", "parking", "dining", "reception_shift", "cleaning_shift", "stay_event")
STATIC = ("employee", "staff_role", "discount", "guest", "room", "promotion")


def _split_feeds(base: str, target: str, parts: int, only_first: int | None = None) -> None:
    """Copies the static tables and cuts each feed into `parts` files in seq order.

    Redelivered copies land in neighbouring files, so some copies cross micro-batches.
    With `only_first`, only that many files of each feed are written.
    """
    os.makedirs(target, exist_ok=True)
    for name in STATIC:
        dest = os.path.join(target, f"{name}.parquet")
        if not os.path.exists(dest):
            pq.write_table(pq.read_table(os.path.join(base, f"{name}.parquet")), dest)
    for feed in FEEDS:
        table = pq.read_table(os.path.join(base, f"{feed}.parquet")).sort_by("seq")
        folder = os.path.join(target, f"{feed}.parquet")
        os.makedirs(folder, exist_ok=True)
        step = -(-table.num_rows // parts)
        for i in range(parts if only_first is None else only_first):
            chunk = table.slice(max(0, i * step - 3), step + 3)
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(chunk, path)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_booking_admission_survives_a_restart(spark, small, tmp_path):
    source = str(tmp_path / "src")
    root = str(tmp_path / "streams")
    _split_feeds(small, source, 4, only_first=2)
    streamed_admission.stream_booking_admission_job(spark, source, root=root, files_per_trigger=1)
    _split_feeds(small, source, 4)
    got = streamed_admission.stream_booking_admission_job(spark, source, root=root, files_per_trigger=1)
    expected = A.AdmissionRun(load(spark, small), SnapshotStore(spark, root=str(tmp_path / "b"))).verdicts("booking")
    cols = ["seq", "booking_code", "accepted", "reason"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_copies_in_a_micro_batch_are_dropped_where_they_are_judged(spark, small, tmp_path, monkeypatch):
    plans = []
    keep = streamed_admission.materialise
    monkeypatch.setattr(
        streamed_admission, "materialise", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df)
    )
    got = streamed_admission.stream_booking_admission_job(spark, small, root=str(tmp_path / "s"))
    assert plans and not any("Aggregate" in plan for plan in plans)
    seqs = [r.seq for r in got.collect()]
    feed = pq.read_table(os.path.join(small, "booking.parquet")).column("seq").to_pylist()
    assert sorted(seqs) == sorted(set(feed)) and len(feed) > len(seqs)


def test_shift_admission_equals_batch(spark, small, tmp_path):
    source = str(tmp_path / "src")
    _split_feeds(small, source, 3)
    got = streamed_admission.stream_shift_admission_job(spark, source, root=str(tmp_path / "s"), files_per_trigger=1)
    run = A.AdmissionRun(load(spark, small), SnapshotStore(spark, root=str(tmp_path / "b")))
    cols = ["seq", "employee_id", "accepted", "reason"]
    for feed in ("reception_shift", "cleaning_shift"):
        part = got.where(got.table_name == feed)
        assert _rows(part, cols) == _rows(run.verdicts(feed), cols)


def test_extras_admission_equals_batch(spark, small, tmp_path):
    source = str(tmp_path / "src")
    _split_feeds(small, source, 3)
    got = streamed_admission.stream_extras_admission_job(spark, source, root=str(tmp_path / "s"), files_per_trigger=1)
    run = A.AdmissionRun(load(spark, small), SnapshotStore(spark, root=str(tmp_path / "b")))
    cols = ["seq", "booking_code", "accepted", "reason"]
    for feed in ("parking", "dining"):
        assert _rows(got.where(got.table_name == feed), cols) == _rows(run.verdicts(feed), cols)


def test_booking_balances_equal_batch_totals(spark, small, tmp_path):
    source = str(tmp_path / "src")
    _split_feeds(small, source, 3)
    got = balances.stream_booking_balances_job(spark, source, root=str(tmp_path / "s"), files_per_trigger=1)
    expected = booking_total_columns(booking_totals(load(spark, small)))
    cols = ["seq", "booking_code", "room_charge", "parking_charge", "dining_charge", "total"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_booking_balances_survive_a_restart(spark, small, tmp_path):
    source, root = str(tmp_path / "src"), str(tmp_path / "s")
    _split_feeds(small, source, 3, only_first=2)
    balances.stream_booking_balances_job(spark, source, root=root, files_per_trigger=1)
    _split_feeds(small, source, 3)
    got = balances.stream_booking_balances_job(spark, source, root=root, files_per_trigger=1)
    expected = booking_total_columns(booking_totals(load(spark, small)))
    cols = ["seq", "booking_code", "room_charge", "parking_charge", "dining_charge", "total"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_payroll_balances_equal_batch_pay(spark, small, tmp_path):
    source = str(tmp_path / "src")
    _split_feeds(small, source, 3)
    got = balances.stream_payroll_balances_job(spark, source, root=str(tmp_path / "s"), files_per_trigger=1)
    t = load(spark, small)
    expected = reception_pay(t).unionByName(cleaning_pay(t))
    cols = ["employee_id", "role", "count", "salary"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_alerts_equal_room_audit(spark, small, tmp_path):
    source = str(tmp_path / "src")
    _split_feeds(small, source, 3)
    got = alerts.stream_room_conflict_alerts_job(spark, source, root=str(tmp_path / "s"), files_per_trigger=1)
    assert _rows(got, ["seq"]) == _rows(room_conflicts(load(spark, small)), ["seq"])


def test_hourly_counts_count_each_request_once(spark, small, tmp_path):
    source = str(tmp_path / "src")
    _split_feeds(small, source, 3)
    got = counts.stream_hourly_request_counts_job(spark, source, root=str(tmp_path / "s"), files_per_trigger=1)
    n_seq = pq.read_table(os.path.join(small, "booking.parquet")).column("seq").unique()
    assert sum(r.requests for r in got.collect()) == len(n_seq)


def _rooms_free(spark, base, tmp_path):
    """Counts per hotel and night from a plain loop over the accepted bookings."""
    run = A.AdmissionRun(load(spark, base), SnapshotStore(spark, root=str(tmp_path / "batch")))
    last = {}
    for e in sorted(load(spark, base)["stay_event"].collect(), key=lambda e: e.seq):
        if e.event in ("cancelled", "no_show", "checked_out"):
            last[e.booking_code.rstrip(" ")] = e.event
    taken = {}
    for b in run.accepted("booking").collect():
        for n in range((b.check_out - b.check_in).days):
            held = taken.setdefault((b.hotel_id, b.check_in + dt.timedelta(days=n)), set())
            if last.get(b.booking_code.rstrip(" ")) != "cancelled":
                held.add(b.room_no)
    rooms = Counter(r.hotel_id for r in load(spark, base)["room"].collect())
    return sorted((h, n, len(held), rooms[h] - len(held)) for (h, n), held in taken.items())


def test_rooms_free_with_cancellations_before_their_bookings(spark, small, tmp_path):
    source, root = str(tmp_path / "src"), str(tmp_path / "s")
    _split_feeds(small, source, 3, only_first=1)
    os.makedirs(os.path.join(source, "stay_event.parquet"), exist_ok=True)
    pq.write_table(pq.read_table(os.path.join(small, "stay_event.parquet")), os.path.join(source, "stay_event.parquet", "all.parquet"))
    availability.stream_rooms_free_job(spark, source, root=root, files_per_trigger=1)
    _split_feeds(small, source, 3)
    got = availability.stream_rooms_free_job(spark, source, root=root, files_per_trigger=1)
    assert _rows(got, ["hotel_id", "night", "rooms_occupied", "rooms_free"]) == _rooms_free(spark, small, tmp_path)


def test_rooms_free_runs_until_stopped(spark, small, tmp_path):
    streams = StreamRoot(spark, str(tmp_path / "s"), trigger={"processingTime": "1 second"})
    nights, expected = streams.tables("rooms_free", {"nights": availability.NIGHTS}), _rooms_free(spark, small, tmp_path)
    running = threading.Thread(target=lambda: availability.stream_rooms_free(load(spark, small), streams, small))
    running.start()
    until = time.monotonic() + 300
    while time.monotonic() < until and running.is_alive():
        got = _rows(availability.rooms_free(nights, load(spark, small)["room"]), ["hotel_id", "night", "rooms_occupied", "rooms_free"])
        if got == expected:
            break
        time.sleep(1)
    assert running.is_alive()
    for query in spark.streams.active:
        query.stop()
    running.join(60)
    assert got == expected and not running.is_alive()


def test_rooms_free_holds_no_stays_between_micro_batches(spark, small, tmp_path):
    availability.stream_rooms_free_job(spark, small, root=str(tmp_path / "s"))
    kept = tmp_path / "s" / "_checkpoints" / "rooms_free"
    assert (kept / "commits").is_dir() and not (kept / "state").exists()


class Stopped(Exception):
    pass


def _stop_once_after_each_write(monkeypatch) -> set:
    """Makes a query stop right after it has written each of its tables for the first time."""
    stopped, store = set(), BatchTables._store

    def stopping(self, df, name, attempt):
        store(self, df, name, attempt)
        if (self.path, name) not in stopped:
            stopped.add((self.path, name))
            raise Stopped(name)

    monkeypatch.setattr(BatchTables, "_store", stopping)
    return stopped


def _restart_until_done(job, attempts: int):
    for _ in range(attempts):
        try:
            return job()
        except StreamingQueryException as e:
            assert "Stopped" in str(e)
    raise AssertionError("the stream never ended")


@pytest.mark.parametrize("job, tables", [
    (streamed_admission.stream_booking_admission_job, 5),
    (streamed_admission.stream_shift_admission_job, 10),
    (streamed_admission.stream_extras_admission_job, 10),
    (alerts.stream_room_conflict_alerts_job, 3),
    (balances.stream_booking_balances_job, 5),
    (balances.stream_payroll_balances_job, 2),
    (counts.stream_hourly_request_counts_job, 2),
    (availability.stream_rooms_free_job, 7),
])
def test_a_stop_inside_a_micro_batch_loses_and_repeats_nothing(spark, small, tmp_path, monkeypatch, job, tables):
    source, root = str(tmp_path / "src"), str(tmp_path / "s")
    _split_feeds(small, source, 2)
    expected = sorted(map(str, job(spark, source, root=str(tmp_path / "whole"), files_per_trigger=1).collect()))
    stopped = _stop_once_after_each_write(monkeypatch)
    got = _restart_until_done(lambda: job(spark, source, root=root, files_per_trigger=1), tables + 1)
    assert len(stopped) == tables
    assert sorted(map(str, got.collect())) == expected
    for feed in FEEDS:
        if os.path.isdir(f"{root}/{feed}_admission"):
            stored = StreamRoot(spark, root).tables(f"{feed}_admission", {
                "accepted": SCHEMAS[feed], "rejected": SCHEMAS[feed], "verdicts": T.StructType(streamed_admission.VERDICT_FIELDS)})
            verdicts = stored.read("verdicts")
            for name, kept in (("accepted", verdicts.accepted), ("rejected", ~verdicts.accepted)):
                assert _rows(stored.read(name), ["seq"]) == _rows(verdicts.where(kept), ["seq"])

"""Laws of the incremental and whole loads, checked on the smallest tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from innkeep.plans import admission as A
from innkeep.plans import loads
from innkeep.plans.billing import booking_total_columns, booking_totals
from innkeep.plans.payroll import cleaning_pay, reception_pay
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import load


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")



def _seqs(base, q):
    seqs = sorted(set(pq.read_table(os.path.join(base, "booking.parquet")).column("seq").to_pylist()))
    return seqs[int(len(seqs) * q)]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("q", [0.0, 0.5, 0.9])
def test_append_equals_whole_admission_and_rerun_adds_nothing(spark, base, tmp_path, q):
    t = load(spark, base)
    store = SnapshotStore(spark, root=str(tmp_path))
    cutoff = _seqs(base, q)
    merged = loads.append_admitted_rows(t, store, cutoff)
    whole = A.admit_booking_rows(t).accepted().select(*loads.STORE_COLUMNS)
    assert _rows(merged, loads.STORE_COLUMNS) == _rows(whole, loads.STORE_COLUMNS)
    again = loads.append_admitted(t, merged, t["booking"].where(F.col("seq") > cutoff), store, name="again")
    assert _rows(again, loads.STORE_COLUMNS) == _rows(merged, loads.STORE_COLUMNS)


def test_append_writes_judged_requests_only_to_the_store(spark, base, tmp_path, monkeypatch):
    written = []
    keep = A.materialise
    monkeypatch.setattr(A, "materialise", lambda df: written.append(df.columns) or keep(df))
    loads.append_admitted_rows(load(spark, base), SnapshotStore(spark, root=str(tmp_path)), _seqs(base, 0.5))
    assert written and not [columns for columns in written if "accepted" in columns]


@pytest.mark.parametrize("q", [0.0, 0.3, 0.8])
def test_incremental_balances_equal_full_totals(spark, base, tmp_path, q):
    t = load(spark, base)
    got = loads.incremental_balances(t, SnapshotStore(spark, root=str(tmp_path)), _seqs(base, q))
    expected = booking_total_columns(booking_totals(t))
    assert _rows(got, ["seq", "booking_code", "total"]) == _rows(expected, ["seq", "booking_code", "total"])


def test_nightly_load_prices_accepted_stays(spark, base, tmp_path):
    t = load(spark, base)
    store = SnapshotStore(spark, root=str(tmp_path))
    billed = loads.nightly_load_and_bill(t, store)
    run = A.AdmissionRun(t, SnapshotStore(spark, root=str(tmp_path / "second")))
    accepted = run.accepted("booking")
    assert _rows(billed, ["seq"]) == _rows(accepted, ["seq"])
    # Pricing with only the accepted extras never exceeds pricing with every extra.
    everything = booking_total_columns(booking_totals(t)).select("seq", F.col("total").alias("all_total"))
    over = billed.join(everything, "seq").where(F.col("total") > F.col("all_total"))
    assert over.count() == 0


def test_payroll_accrual_without_rejections_equals_pay(spark, base, tmp_path):
    t = load(spark, base)
    got = loads.payroll_accrual(t, SnapshotStore(spark, root=str(tmp_path)))
    staff = got.join(t["staff_role"].select("employee_id", "role", F.col("salary").alias("stored")),
                     ["employee_id", "role"])
    managers = staff.where(F.col("role") == "manager")
    assert managers.where(F.col("salary") != F.col("stored")).count() == 0
    # Accepted shifts are a subset of all shifts, so accrued pay never exceeds the pay from every shift.
    everything = reception_pay(t).unionByName(cleaning_pay(t)).select("employee_id", "role",
                                                                       F.col("salary").alias("all_pay"))
    assert got.join(everything, ["employee_id", "role"]).where(F.col("salary") > F.col("all_pay")).count() == 0


def test_daily_occupancy_matches_sql_over_accepted_rows(spark, base, tmp_path):
    t = load(spark, base)
    store = SnapshotStore(spark, root=str(tmp_path))
    run = A.AdmissionRun(t, store)
    got = loads.daily_occupancy(run.accepted("booking"), t["room"])
    folder = store.path("booking_accepted")
    expected = duck(base, f"""
        WITH a AS (SELECT * FROM read_parquet('{folder}/*.parquet')),
        n AS (SELECT hotel_id, room_no, guests, unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS night FROM a)
        SELECT n.hotel_id, CAST(night AS DATE) AS night, count(DISTINCT room_no) AS rooms_occupied,
               CAST(sum(guests) AS BIGINT) AS guests, r.rooms_total,
               count(DISTINCT room_no) / r.rooms_total AS occupancy
        FROM n JOIN (SELECT hotel_id, count(*) AS rooms_total FROM room GROUP BY 1) r USING (hotel_id)
        GROUP BY n.hotel_id, night, r.rooms_total""")
    assert_same_rows(got, expected)

"""Laws of the guest and revenue reports: random rows against a plain sort, and exact totals."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from innkeep.plans import reports
from innkeep.plans.billing import room_charges
from innkeep.plans.reports import guest_stay_gaps, room_revenue_per_available_night
from innkeep.schema import SCHEMAS
from innkeep.sources.tables import from_frames, load

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _random_stays(seed: int, n: int = 400):
    """Made-up stays for the test: three guests, one holding most stays, many on the same day."""
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        guest = rng.choice(["HOT", "HOT", "HOT", "HOT  ", "G2", "G3"])
        check_in = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(20))
        check_out = check_in + dt.timedelta(days=rng.randrange(-1, 6))
        rows.append((seq * 3 + rng.randrange(3), f"C{seq:05d}", check_in, check_out, guest))
    return rows


def _plain_gaps(rows):
    """The plain definition: sort each guest's forward-dated stays by (check-in, seq)."""
    out = {}
    by_guest = {}
    for seq, _code, check_in, check_out, guest in rows:
        if check_out > check_in:
            by_guest.setdefault(guest.rstrip(" "), []).append((check_in, seq, check_out))
    for stays in by_guest.values():
        stays.sort()
        previous = None
        for check_in, seq, check_out in stays:
            out[seq] = (previous, None if previous is None else (check_in - previous).days)
            previous = check_out
    return out


def test_stay_gaps_equal_a_plain_sort_on_random_rows(spark):
    for seed in range(3):
        rows = _random_stays(seed)
        t = from_frames(spark, {
            "room": spark.createDataFrame([(1, 101, 2, Decimal("50.00"), 0)], SCHEMAS["room"]),
            "booking": spark.createDataFrame(
                [(s, TS, c, 1, i, o, 101, 1, Decimal("0"), None, g) for s, c, i, o, g in rows], SCHEMAS["booking"]
            ),
        })
        got = {r.seq: (r.previous_check_out, r.gap_days) for r in guest_stay_gaps(t).collect()}
        assert got == _plain_gaps(rows)


def test_monthly_revenue_shares_add_up_to_the_room_charges(spark, data_root):
    for folder in ("sf0.001", "odd"):
        t = load(spark, os.path.join(data_root, folder))
        shares = room_revenue_per_available_night(t).agg(F.sum("room_revenue")).first()[0]
        # Both sides price the same stays: the first request per code, in a known room.
        charged = room_charges(t).agg(F.sum("room_charge")).first()[0]
        assert shares == charged


def test_lookups_filter_the_booking_scan(spark, data_root):
    """Only the bookings that are asked for leave the scan, and only their codes are priced."""
    t = load(spark, os.path.join(data_root, "sf0.001"))
    one = t["booking"].orderBy("seq").first()
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    by_room = reports.matching_codes(t, (F.col("hotel_id") == one.hotel_id) & (F.col("room_no") == one.room_no))
    assert f"EqualTo(hotel_id,{one.hotel_id})" in plan(by_room) and f"EqualTo(room_no,{one.room_no})" in plan(by_room)
    assert "StringStartsWith(guest_id," in plan(reports.matching_codes(t, reports.code_equals("guest_id", one.guest_id)))


def test_reports_are_in_order(spark, data_root):
    t = load(spark, os.path.join(data_root, "sf0.001"))
    busiest = t["booking"].groupBy(F.rtrim("guest_id").alias("g")).count().orderBy(F.desc("count")).first().g
    stays = [(r.check_in, r.booking_code) for r in reports.guest_history(t, busiest).collect()]
    assert stays == sorted(stays) and len(stays) > 10
    for found in (reports.staff_salaries(t), reports.parking_and_dining_guests(t)):
        names = [r.last_name for r in found.collect()]
        assert names == sorted(names) and len(names) > 10

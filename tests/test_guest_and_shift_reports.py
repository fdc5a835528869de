"""Stay gaps, revenue per room-night and shift clashes on a few made-up rows, against plain Python."""

import datetime as dt
from decimal import Decimal

from innkeep.plans.billing import room_charges
from innkeep.plans.payroll import staff_hours_by_hotel_month, substitute_coverage
from innkeep.plans.reports import (
    booking_lead_time_by_hotel_month, guest_cohort_retention, guest_stay_gaps, room_revenue_per_available_night,
)
from innkeep.schema import SCHEMAS
from innkeep.sources.tables import from_frames

D = dt.date
TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _stays(spark):
    # Made-up rooms, guests and stay requests for the test, with odd rows: two stays of one guest
    # on one check-in day, overlapping stays, a padded guest id, a redelivered copy, a repeated
    # booking code, a stay dated backwards and one without a guest.
    booking = [
        (1, "K1", 1, D(2024, 1, 30), D(2024, 2, 2), 101, "G1"),
        (2, "K2", 1, D(2024, 2, 10), D(2024, 2, 12), 102, "G1  "),
        (3, "K3", 1, D(2024, 2, 10), D(2024, 2, 11), 101, "G1"),
        (3, "K3", 1, D(2024, 2, 10), D(2024, 2, 11), 101, "G1"),
        (4, "K4", 1, D(2024, 2, 11), D(2024, 3, 2), 102, "G1"),
        (5, "K2", 1, D(2024, 5, 1), D(2024, 5, 3), 101, "G1"),
        (6, "K6", 1, D(2024, 4, 5), D(2024, 4, 1), 101, "G1"),
        (7, "K7", 1, D(2024, 3, 1), D(2024, 3, 4), 101, None),
        (8, "K8", 1, D(2024, 1, 31), D(2024, 2, 1), 102, "G2"),
    ]
    return from_frames(spark, {
        "room": spark.createDataFrame([(1, 101, 2, Decimal("33.33"), 0), (1, 102, 2, Decimal("100.00"), 0),
                                       (1, 103, 1, Decimal("10.00"), 0)], SCHEMAS["room"]),
        "guest": spark.createDataFrame([("G1", "Ada", "Lo", None), ("G2", "Bo", "Ri", None)], SCHEMAS["guest"]),
        "discount": spark.createDataFrame([], SCHEMAS["discount"]),
        "promotion": spark.createDataFrame([], SCHEMAS["promotion"]),
        "booking": spark.createDataFrame(
            [(s, TS, c, h, i, o, r, 1, Decimal("0"), None, g) for s, c, h, i, o, r, g in booking], SCHEMAS["booking"]
        ),
        "parking": spark.createDataFrame([], SCHEMAS["parking"]),
        "dining": spark.createDataFrame([], SCHEMAS["dining"]),
    })


def test_stay_gaps_follow_check_in_then_arrival(spark):
    got = {r.seq: (r.guest_id, r.previous_check_out, r.gap_days) for r in guest_stay_gaps(_stays(spark)).collect()}
    assert got == {
        1: ("G1", None, None),
        2: ("G1", D(2024, 2, 2), 8),
        3: ("G1", D(2024, 2, 12), -2),
        4: ("G1", D(2024, 2, 11), 0),
        8: ("G2", None, None),
    }


def test_cohort_counts_a_return_on_a_later_day_only(spark):
    rows = [tuple(r) for r in guest_cohort_retention(_stays(spark)).collect()]
    # G1 first checks in on 30 January and next on 10 February; G2 never returns.
    assert rows == [(D(2024, 1, 1), 2, 1, 1, 1)]


def test_lead_time_quantiles_interpolate(spark):
    got = {r.month: (r.bookings, round(r.mean_lead_days, 6), r.median_lead_days, round(r.p90_lead_days, 6),
                     r.requested_after_check_in)
           for r in booking_lead_time_by_hotel_month(_stays(spark)).collect()}
    # Every request was made on 1 January 2024.
    assert got == {
        D(2024, 1, 1): (2, 29.5, 29.5, 29.9, 0),
        D(2024, 2, 1): (3, round(121 / 3, 6), 40.0, 40.8, 0),
        D(2024, 3, 1): (1, 60.0, 60.0, 60.0, 0),
    }


def test_revenue_shares_are_whole_cents_and_add_up_to_each_charge(spark):
    t = _stays(spark)
    got = {(r.month, r.nights_sold, r.room_revenue, r.rooms, r.available_nights, r.revpar)
           for r in room_revenue_per_available_night(t).collect()}
    # K1: 3 nights at 33.33 = 99.99, two nights in January (floor(9999 * 2 / 3) = 6666 cents).
    # K4: 20 nights at 100.00, 19 in February and 1 in March.  K7: 3 nights at 33.33 in March.
    jan = Decimal("66.66") + Decimal("100.00")
    feb = Decimal("33.33") + Decimal("200.00") + Decimal("33.33") + Decimal("1900.00")
    mar = Decimal("100.00") + Decimal("99.99")
    assert got == {
        (D(2024, 1, 1), 3, jan, 3, 93, Decimal("1.79")),
        (D(2024, 2, 1), 23, feb, 3, 87, Decimal("24.90")),
        (D(2024, 3, 1), 4, mar, 3, 93, Decimal("2.15")),
    }
    charged = sum(r.room_charge for r in room_charges(t).collect())
    assert sum(g[2] for g in got) == charged


def _shifts(spark):
    # Made-up shift requests for the test: E1 holds two desk slots in two hotels on one day,
    # E2 a desk slot and a room on one day, E3 cleans two rooms (ordinary work), E4 one desk slot.
    reception = [
        (1, TS, 1, D(2024, 3, 1), "morning", Decimal("10.00"), "E1", None),
        (2, TS, 2, D(2024, 3, 1), "evening", Decimal("10.00"), "E1  ", "S1"),
        (2, TS, 2, D(2024, 3, 1), "evening", Decimal("10.00"), "E1  ", "S1"),
        (3, TS, 1, D(2024, 3, 1), "night", Decimal("10.00"), "E2", "   "),
        (4, TS, 1, D(2024, 3, 2), "morning", Decimal("10.00"), "E4", None),
        (5, TS, 1, D(2024, 3, 2), "night", Decimal("10.00"), None, None),
    ]
    cleaning = [
        (10, TS, 1, D(2024, 3, 1), 101, Decimal("8.00"), "E2", "S2"),
        (11, TS, 1, D(2024, 3, 1), 102, Decimal("8.00"), "E3", None),
        (12, TS, 1, D(2024, 3, 1), 103, Decimal("8.00"), "E3", None),
        (13, TS, 1, D(2024, 3, 2), 101, Decimal("8.00"), "E2", None),
    ]
    return {
        "reception_shift": spark.createDataFrame(reception, SCHEMAS["reception_shift"]),
        "cleaning_shift": spark.createDataFrame(cleaning, SCHEMAS["cleaning_shift"]),
    }


def test_shift_clashes_count_across_feeds_and_hotels(spark):
    got = {(r.feed, r.seq): (r.employee_id, r.reception_shifts, r.cleaning_shifts, r.has_substitute)
           for r in substitute_coverage(from_frames(spark, _shifts(spark))).collect()}
    assert got == {
        ("reception_shift", 1): ("E1", 2, 0, False),
        ("reception_shift", 2): ("E1", 2, 0, True),
        ("reception_shift", 3): ("E2", 1, 1, False),
        ("cleaning_shift", 10): ("E2", 1, 1, True),
    }


def test_staff_hours_set_against_nights_sold(spark):
    t = _stays(spark).with_tables(**_shifts(spark))
    got = {(r.hotel_id, r.role): (r.shifts, r.hours, r.holders, r.nights_sold, r.hours_per_night_sold)
           for r in staff_hours_by_hotel_month(t).collect()}
    # March in hotel 1 sells 4 room-nights; hotel 2 sells none.
    assert got == {
        (1, "receptionist"): (4, 24, 3, 4, 6.0),
        (2, "receptionist"): (1, 6, 1, None, None),
        (1, "cleaner"): (4, 4, 2, 4, 1.0),
    }

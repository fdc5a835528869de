"""Pricing on a few made-up stays: discounts never stack and float32 parity."""

import datetime as dt
from decimal import Decimal

from innkeep.functions.text import sitting_seconds
from innkeep.plans.billing import booking_totals, room_charges
from innkeep.plans.reports import period_guests
from innkeep.schema import SCHEMAS
from innkeep.sources.tables import from_frames

D = dt.date
TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark):
    # Rooms, guests and requests invented for this test.
    return from_frames(spark, {
        "room": spark.createDataFrame([(4, 212, 2, Decimal("88.00"), 40), (4, 507, 5, Decimal("133.20"), 90),
                                       (4, 610, 2, Decimal("37.50"), 0)], SCHEMAS["room"]),
        "guest": spark.createDataFrame([("G7", "Ida", "Moss", None), ("G9", "Per", "Lind", "TEN20")], SCHEMAS["guest"]),
        "discount": spark.createDataFrame([("TEN20", None, 20)], SCHEMAS["discount"]),
        "promotion": spark.createDataFrame([(D(2025, 3, 5), 12, "thaw"), (D(2025, 4, 11), 30, "blossom"),
                                            (D(2025, 5, 2), 5, "bridge day")], SCHEMAS["promotion"]),
        "booking": spark.createDataFrame([
            (1, TS, "R1", 4, D(2025, 3, 4), D(2025, 3, 7), 212, 2, Decimal("0"), D(2025, 3, 5), "G7"),
            (2, TS, "R2", 4, D(2025, 4, 10), D(2025, 4, 12), 507, 4, Decimal("0"), D(2025, 4, 11), "G9  "),
            (3, TS, "R2", 4, D(2025, 7, 1), D(2025, 7, 9), 212, 1, Decimal("0"), None, "G9"),
            (4, TS, "R3", 4, D(2025, 5, 2), D(2025, 5, 3), 610, 1, Decimal("0"), D(2025, 5, 2), "G7"),
            (5, TS, "R4", 4, D(2025, 6, 1), D(2025, 6, 2), 212, 1, Decimal("0"), D(2025, 3, 5), "G9"),
        ], SCHEMAS["booking"]),
        "parking": spark.createDataFrame([(31, TS, 4, 12, "R1", Decimal("11.40")), (32, TS, 4, 15, "R2 ", Decimal("9.25")),
                                          (32, TS, 4, 15, "R2 ", Decimal("9.25"))], SCHEMAS["parking"]),
        "dining": spark.createDataFrame([(41, TS, 4, D(2025, 3, 6), "19:40", 8, 2, Decimal("19.30"), "R1")],
                                        SCHEMAS["dining"]),
    })


def test_worked_totals(spark):
    got = {r.booking_code: (r.room_charge, r.parking_charge, r.dining_charge, r.total)
           for r in booking_totals(_tables(spark)).collect()}
    zero = Decimal("0.00")
    assert got == {
        # 3 nights at 88.00 less 12 %; 3 x 11.40 for the spot; 2 x 19.30 for the meal
        "R1": (Decimal("232.32"), Decimal("34.20"), Decimal("38.60"), Decimal("305.12")),
        # 2 nights at 133.20 less 30 %, not the guest's own 20 %; the spot counts once: 2 x 9.25
        "R2": (Decimal("186.48"), Decimal("18.50"), zero, Decimal("204.98")),
        "R3": (Decimal("35.63"), zero, zero, Decimal("35.63")),
        # one night at 88.00 less the guest's own 20 %, which beats the promotion's 12 %
        "R4": (Decimal("70.40"), zero, zero, Decimal("70.40")),
    }


def test_float32_parity_changes_one_cent(spark):
    got = {r.booking_code: r.room_charge for r in room_charges(_tables(spark), rounding="float32").collect()}
    assert got == {"R1": Decimal("232.32"), "R2": Decimal("186.48"), "R3": Decimal("35.62"), "R4": Decimal("70.40")}


def test_period_with_no_stays_gives_one_row(spark):
    rows = period_guests(_tables(spark), "2019-01-01", "2019-01-31").collect()
    assert [(r.guests, r.bookings) for r in rows] == [(None, 0)]


def test_sitting_time_with_a_line_end_is_unreadable(spark):
    rows = spark.createDataFrame([("09:05",), ("09:05\n",)], "t string")
    assert [r.s for r in rows.select(sitting_seconds("t").alias("s")).collect()] == [32700, None]

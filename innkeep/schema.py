"""Declared schemas and key metadata of the lodging tables.

Reference tables (employee, staff_role, discount, guest, room, promotion) hold one
row per entity.  Request feeds (booking, parking, dining, reception_shift,
cleaning_shift) hold raw requests in arrival order: `seq` is the arrival order and
a redelivered request repeats its row exactly, `seq` included.  Change and event feeds
(booking_change, parking_change, dining_change, stay_event) arrive in the same way and number
their own rows; a null new value leaves the old one as it is.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
H = T.ShortType()
D = T.DateType()
TS = T.TimestampType()


def _dec(p: int) -> T.DecimalType:
    return T.DecimalType(p, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "employee": _struct(("employee_id", S), ("first_name", S), ("last_name", S)),
    "staff_role": _struct(
        ("employee_id", S), ("role", S), ("first_name", S), ("last_name", S),
        ("salary", _dec(8)), ("manager_id", S), ("hotel_id", L),
    ),
    "discount": _struct(("offer_code", S), ("description", S), ("percent", H)),
    "guest": _struct(("guest_id", S), ("first_name", S), ("last_name", S), ("offer_code", S)),
    "room": _struct(
        ("hotel_id", L), ("room_no", I), ("beds", H), ("nightly_rate", _dec(6)), ("deposit", H),
    ),
    "promotion": _struct(("promo_date", D), ("percent", H), ("title", S)),
    "booking": _struct(
        ("seq", L), ("requested_at", TS), ("booking_code", S), ("hotel_id", L),
        ("check_in", D), ("check_out", D), ("room_no", I), ("guests", H),
        ("total", _dec(7)), ("promo_date", D), ("guest_id", S),
    ),
    "parking": _struct(
        ("seq", L), ("requested_at", TS), ("hotel_id", L), ("spot", I),
        ("booking_code", S), ("daily_rate", _dec(4)),
    ),
    "dining": _struct(
        ("seq", L), ("requested_at", TS), ("hotel_id", L), ("day", D),
        ("sitting_time", S), ("table_no", I), ("seats", H), ("cover_price", _dec(5)),
        ("booking_code", S),
    ),
    "reception_shift": _struct(
        ("seq", L), ("requested_at", TS), ("hotel_id", L), ("day", D), ("slot", S),
        ("hourly_rate", _dec(4)), ("employee_id", S), ("substitute_id", S),
    ),
    "cleaning_shift": _struct(
        ("seq", L), ("requested_at", TS), ("hotel_id", L), ("day", D), ("room_no", I),
        ("hourly_rate", _dec(4)), ("employee_id", S), ("substitute_id", S),
    ),
    "booking_change": _struct(
        ("seq", L), ("requested_at", TS), ("booking_code", S), ("new_check_in", D), ("new_check_out", D), ("new_room_no", I),
    ),
    "parking_change": _struct(("seq", L), ("requested_at", TS), ("parking_seq", L), ("new_spot", I)),
    "dining_change": _struct(
        ("seq", L), ("requested_at", TS), ("dining_seq", L), ("new_day", D), ("new_sitting_time", S), ("new_table_no", I),
    ),
    "stay_event": _struct(("seq", L), ("requested_at", TS), ("booking_code", S), ("event", S), ("day", D)),
}

# How jobs write tables that differ from the declared ones: a parsed sitting time, and amounts of any size.
WRITTEN = {
    "booking": _struct(*[(f.name, T.DecimalType(18, 2) if f.name == "total" else f.dataType) for f in SCHEMAS["booking"]]),
    "dining": _struct(*[(f.name, f.dataType) for f in SCHEMAS["dining"]], ("sitting_s", I)),
    "staff_role": _struct(*[(f.name, T.DecimalType(18, 2) if f.name == "salary" else f.dataType) for f in SCHEMAS["staff_role"]]),
}

REFERENCE_TABLES = ("employee", "staff_role", "discount", "guest", "room", "promotion")
FEEDS = ("booking", "parking", "dining", "reception_shift", "cleaning_shift")
TABLES = REFERENCE_TABLES + FEEDS
# What became of requests after they were made.
CHANGE_FEEDS = ("booking_change", "parking_change", "dining_change", "stay_event")

# Fixed-width code columns: trailing blanks are not significant.
CODE_COLUMNS = ("employee_id", "guest_id", "offer_code", "manager_id", "booking_code", "substitute_id")

# Key columns that identify a reference-table row in violation reports.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "employee": ("employee_id",),
    "staff_role": ("employee_id", "role"),
    "discount": ("offer_code",),
    "guest": ("guest_id",),
    "room": ("hotel_id", "room_no"),
    "promotion": ("promo_date",),
}

# The four six-hour front-desk slots and the three staff roles.
SLOTS = ("morning", "afternoon", "evening", "night")
ROLES = ("manager", "receptionist", "cleaner")
SHIFT_HOURS = 6

# Longest gap, in seconds, at which two sittings at one table clash.
TABLE_GAP_S = 10_800
# Most rooms one cleaner may clean in a day.
CLEANING_CAP = 6

# Money is exact decimal; sums and derived amounts are widened to this type.
MONEY = T.DecimalType(18, 2)


def code_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name in CODE_COLUMNS]

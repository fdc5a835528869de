"""Plain sequential admission over pandas frames: the rules applied row by row.

Each request is compared with the list of requests accepted before it, with no
grouping or indexing beyond the table key, so it is slow and easy to check by
reading.  Tests compare the distributed admission with it.
"""

from __future__ import annotations

import pandas as pd

SLOTS = {"morning", "afternoon", "evening", "night"}


def _rt(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v).rstrip(" ")


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _once(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(subset=["seq"]).sort_values("seq").reset_index(drop=True)


def admit_bookings(booking, room, guest, promotion, before=()):
    """`before` are stays that count from the start."""
    beds = {(r.hotel_id, r.room_no): r.beds for r in room.itertuples()}
    guests = {_rt(g) for g in guest.guest_id}
    promos = set(promotion.promo_date)
    accepted, out = list(before), {}
    for r in _once(booking).itertuples():
        co, g = _none(r.check_out), _none(r.guests)
        b = beds.get((r.hotel_id, r.room_no))
        code = _rt(r.booking_code)
        if g is not None and b is not None and g > b:
            out[r.seq] = "capacity"; continue
        if co is None or g is None:
            out[r.seq] = "not_null"; continue
        if co <= r.check_in or g <= 0:
            out[r.seq] = "check"; continue
        if any((a.hotel_id, a.room_no, a.check_in, a.check_out) == (r.hotel_id, r.room_no, r.check_in, co)
               or _rt(a.booking_code) == code for a in accepted):
            out[r.seq] = "duplicate_key"; continue
        pd_ = _none(r.promo_date)
        if b is None or _rt(r.guest_id) not in guests or (pd_ is not None and pd_ not in promos):
            out[r.seq] = "foreign_key"; continue
        if any(a.hotel_id == r.hotel_id and a.room_no == r.room_no and a.check_in <= co and r.check_in <= a.check_out
               for a in accepted):
            out[r.seq] = "room_taken"; continue
        out[r.seq] = None
        accepted.append(r._replace(check_out=co))
    return out, accepted


def admit_parking(parking, accepted_bookings):
    stays = {_rt(a.booking_code): (a.check_in, a.check_out) for a in accepted_bookings}
    accepted, out = [], {}
    for r in _once(parking).itertuples():
        rate = _none(r.daily_rate)
        code = _rt(r.booking_code)
        if r.spot <= 0 or (rate is not None and rate < 0):
            out[r.seq] = "check"; continue
        if any(a.spot == r.spot and _rt(a.booking_code) == code for a in accepted):
            out[r.seq] = "duplicate_key"; continue
        if code not in stays:
            out[r.seq] = "foreign_key"; continue
        if rate is None:
            out[r.seq] = "null_rate"; continue
        i, o = stays[code]
        clash = False
        for a in accepted:
            ai, ao = stays[_rt(a.booking_code)]
            if a.hotel_id == r.hotel_id and a.spot == r.spot and _rt(a.booking_code) != code and ai <= o and i <= ao:
                clash = True
                break
        if clash:
            out[r.seq] = "spot_taken"; continue
        out[r.seq] = None
        accepted.append(r)
    return out, accepted


def sitting_seconds(text):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", t) or re.fullmatch(r"([0-9]{2}):([0-9]{2}):([0-9]{2})", t)
    if not m:
        return None
    parts = [int(x) for x in m.groups()] + [0]
    h, mi, s = parts[0], parts[1], parts[2]
    if h > 23 or mi > 59 or s > 59:
        return None
    return 3600 * h + 60 * mi + s


def admit_dining(dining, accepted_bookings):
    stays = {_rt(a.booking_code) for a in accepted_bookings}
    accepted, out = [], {}
    for r in _once(dining).itertuples():
        s = sitting_seconds(r.sitting_time)
        price = _none(r.cover_price)
        if s is None:
            out[r.seq] = "bad_time"; continue
        if r.seats <= 0 or (price is not None and price < 0):
            out[r.seq] = "check"; continue
        if any(a == (r.hotel_id, r.day, r.table_no, s) for a in accepted):
            out[r.seq] = "duplicate_key"; continue
        if _rt(r.booking_code) not in stays:
            out[r.seq] = "foreign_key"; continue
        if price is None:
            out[r.seq] = "null_rate"; continue
        if any(a[:3] == (r.hotel_id, r.day, r.table_no) and a[3] != s and abs(a[3] - s) <= 10800
               for a in accepted):
            out[r.seq] = "table_taken"; continue
        out[r.seq] = None
        accepted.append((r.hotel_id, r.day, r.table_no, s))
    return out, accepted


def admit_reception(shifts, staff):
    ids = {_rt(e) for e, role in zip(staff.employee_id, staff.role) if role == "receptionist"}
    accepted, out = [], {}
    for r in _once(shifts).itertuples():
        rate = _none(r.hourly_rate)
        sub = _rt(_none(r.substitute_id))
        if r.slot not in SLOTS:
            out[r.seq] = "bad_slot"; continue
        if rate is not None and rate < 0:
            out[r.seq] = "check"; continue
        if any((a.hotel_id, a.day, a.slot) == (r.hotel_id, r.day, r.slot) for a in accepted):
            out[r.seq] = "duplicate_key"; continue
        if _rt(r.employee_id) not in ids or (sub is not None and sub not in ids):
            out[r.seq] = "foreign_key"; continue
        if any(_rt(a.employee_id) == _rt(r.employee_id) and a.day == r.day and a.slot != r.slot for a in accepted):
            out[r.seq] = "double_shift"; continue
        if rate is None:
            out[r.seq] = "null_rate"; continue
        out[r.seq] = None
        accepted.append(r)
    return out, accepted


def admit_cleaning(shifts, staff, room, cap=6):
    ids = {_rt(e) for e, role in zip(staff.employee_id, staff.role) if role == "cleaner"}
    rooms = {(r.hotel_id, r.room_no) for r in room.itertuples()}
    accepted, out = [], {}
    for r in _once(shifts).itertuples():
        rate = _none(r.hourly_rate)
        sub = _rt(_none(r.substitute_id))
        if rate is None:
            out[r.seq] = "not_null"; continue
        if rate < 0:
            out[r.seq] = "check"; continue
        if any((a.hotel_id, a.day, a.room_no) == (r.hotel_id, r.day, r.room_no) for a in accepted):
            out[r.seq] = "duplicate_key"; continue
        if (r.hotel_id, r.room_no) not in rooms or _rt(r.employee_id) not in ids or (sub is not None and sub not in ids):
            out[r.seq] = "foreign_key"; continue
        if sum(1 for a in accepted if _rt(a.employee_id) == _rt(r.employee_id) and a.day == r.day) >= cap:
            out[r.seq] = "overload"; continue
        out[r.seq] = None
        accepted.append(r)
    return out, accepted

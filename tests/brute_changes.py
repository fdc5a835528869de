"""Plain loops over accepted rows: the rules for changes, cancellations and offers applied row by row.

Each row is compared with all others as they stand, without grouping or indexing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from brute_admission import _none, _once, _rt, sitting_seconds


@dataclass
class Stay:
    code: str
    hotel_id: int
    room_no: int
    check_in: date
    check_out: date
    seq: int


def stays(accepted) -> dict[str, Stay]:
    return {_rt(a.booking_code): Stay(_rt(a.booking_code), a.hotel_id, a.room_no, a.check_in, a.check_out, a.seq) for a in accepted}


def booking_changes(changes, held: dict[str, Stay], room) -> dict[int, tuple]:
    """Verdicts by seq; `held` is left as the accepted changes make it."""
    rooms = {(r.hotel_id, r.room_no) for r in room.itertuples()}
    out = {}
    for r in _once(changes).itertuples():
        s = held.get(_rt(r.booking_code))
        if s is None:
            out[r.seq] = ("unknown_booking", None, None, None)
            continue
        start, end, room_no = _none(r.new_check_in) or s.check_in, _none(r.new_check_out) or s.check_out, _none(r.new_room_no)
        room_no = s.room_no if room_no is None else int(room_no)
        others = [o for o in held.values() if o is not s and (o.hotel_id, o.room_no) == (s.hotel_id, room_no)]
        if end <= start:
            reason = "check"
        elif any((o.check_in, o.check_out) == (start, end) for o in others):
            reason = "duplicate_key"
        elif (s.hotel_id, room_no) not in rooms:
            reason = "foreign_key"
        elif any(o.check_in <= end and start <= o.check_out for o in others):
            reason = "room_taken"
        else:
            reason = None
            s.check_in, s.check_out, s.room_no = start, end, room_no
        out[r.seq] = (reason, s.check_in, s.check_out, s.room_no)
    return out


def parking_changes(changes, accepted, held: dict[str, Stay]) -> dict[int, str | None]:
    rows = {a.seq: [a.hotel_id, a.spot, _rt(a.booking_code)] for a in accepted}
    out = {}
    for r in _once(changes).itertuples():
        row, new = rows.get(r.parking_seq), _none(r.new_spot)
        if row is None:
            out[r.seq] = "unknown_request"
            continue
        hotel, spot, code = row[0], row[1] if new is None else int(new), row[2]
        others, mine = [o for o in rows.values() if o is not row and o[1] == spot], held[code]
        if spot <= 0:
            out[r.seq] = "check"
        elif any(o[2] == code for o in others):
            out[r.seq] = "duplicate_key"
        elif any(o[0] == hotel and held[o[2]].check_in <= mine.check_out and mine.check_in <= held[o[2]].check_out for o in others):
            out[r.seq] = "spot_taken"
        else:
            out[r.seq], row[1] = None, spot
    return out


def dining_changes(changes, accepted) -> dict[int, str | None]:
    rows = {a.seq: (a.hotel_id, a.day, a.table_no, sitting_seconds(a.sitting_time)) for a in accepted}
    out = {}
    for r in _once(changes).itertuples():
        row = rows.get(r.dining_seq)
        if row is None:
            out[r.seq] = "unknown_request"
            continue
        typed, table = _none(r.new_sitting_time), _none(r.new_table_no)
        if typed is not None and sitting_seconds(typed) is None:
            out[r.seq] = "bad_time"
            continue
        new = (row[0], _none(r.new_day) or row[1], row[2] if table is None else int(table), row[3] if typed is None else sitting_seconds(typed))
        gaps = [abs(o[3] - new[3]) for seq, o in rows.items() if seq != r.dining_seq and o[:3] == new[:3]]
        if 0 in gaps:
            out[r.seq] = "duplicate_key"
        elif any(g <= 10_800 for g in gaps):
            out[r.seq] = "table_taken"
        else:
            out[r.seq], rows[r.dining_seq] = None, new
    return out

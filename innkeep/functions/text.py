"""Column expressions for codes, names and typed sitting times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(c) -> Column:
    """A fixed-width code with its insignificant trailing blanks removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.rtrim(col)


# Readable sitting times after trimming: H:MM, HH:MM or HH:MM:SS, digits only.
_READABLE_TIME = r"^([0-9]{1,2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def sitting_seconds(c) -> Column:
    """Seconds since midnight of a typed sitting time, or NULL when unreadable.

    '9:05', '09:05' and '09:05:00' all read as 32,700; '24:75', 'tbd', '19h30'
    and the empty string are unreadable.  Runs as a JVM expression (no UDF):
    one pattern test, then the fields are split at ':'.  The expression stays
    small, because the optimizer copies it into every filter and join key that
    uses it.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.trim(col)
    readable = t.rlike(_READABLE_TIME)
    parts = F.split(t, ":")
    h = F.when(readable, parts.getItem(0)).cast("int")
    m = F.when(readable, parts.getItem(1)).cast("int")
    s = F.when(readable, F.when(F.size(parts) == 3, parts.getItem(2)).otherwise(F.lit("0"))).cast("int")
    ok = (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, h * 3600 + m * 60 + s).cast("int")


def loose_name(c) -> Column:
    """A name lower-cased, trimmed and with inner runs of blanks collapsed to one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.trim(F.lower(col)), " +", " ")

"""Calendar days of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: str) -> Column:
    """The UTC day a timestamp falls in, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))

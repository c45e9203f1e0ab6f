"""Time shifts between the audit log's UTC and the stored local time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 2  # stored history is a fixed two hours ahead of UTC, no daylight saving
# The cursor used when an instance has no stored audit history yet.
EMPTY_HISTORY_CURSOR = dt.datetime(1990, 1, 1, 23, 59, 59)


def to_local(col: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("HOUR", F.lit(hours), c)


def to_source(col: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("HOUR", F.lit(-hours), c)


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal, parsed from text so no time zone takes part."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")

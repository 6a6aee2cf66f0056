"""The store's local stamp text: a UTC time moved to UTC+8, cut to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
STAMP_OFFSET_HOURS = 8


def local_stamp(ts: Column | str, offset_hours: int = STAMP_OFFSET_HOURS) -> Column:
    """Stamp text of a ``timestamp_ntz`` holding UTC wall-clock time.

    The shift is plain wall-clock arithmetic, so neither the session time zone
    nor daylight saving plays a part, and the fraction is cut off, never
    rounded: ``2023-12-31 16:00:00.999`` gives ``2024-01-01 00:00:00``.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = ts + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.substring(shifted.cast("string"), 1, 19)


def local_stamp_from_instant(ts: Column | str, offset_hours: int = STAMP_OFFSET_HOURS) -> Column:
    """Stamp text of a zoned ``timestamp`` (an instant), independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    wall = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.substring(wall.cast("string"), 1, 19)


def wall_micros(ts: Column | str) -> Column:
    """Microseconds of a ``timestamp_ntz`` since the start of 1970, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    passed = (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return (passed.cast("decimal(20,6)") * 1_000_000).cast("long")

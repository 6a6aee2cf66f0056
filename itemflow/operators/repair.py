"""Bringing stamps and status names that were stored unchecked into the model's form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.stamps import STAMP_OFFSET_HOURS
from itemflow.schema import ITEM_COLUMNS, KEY, STATUS_CODES

# Ignored at both ends of a value.
BLANKS = " \t\n\r"

# A date and a time of day, with a Z at the end for UTC; and a Unix time in seconds.
DATE = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})[ T]"
TIME = r"([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z?)\z"
UNIX_TIME = r"^[0-9]{10}\z"

REPAIRED_COLUMNS = ("status", "created_at", "updated_at")


def repaired_status(status: Column | str) -> Column:
    """A known status in any mix of cases, with blanks around it or not, as its own name; others as they are."""
    status = F.col(status) if isinstance(status, str) else status
    bare = F.trim(status, F.lit(BLANKS))
    return F.when(bare.rlike(rf"^(?i:{'|'.join(STATUS_CODES)})\z"), F.lower(bare)).otherwise(status)


def repaired_stamp(stamp: Column | str) -> Column:
    """A readable date and time as the store's local stamp text, else null.

    Dates may be written with dashes or slashes and joined to the time by a
    space or a T. Times in UTC, marked by a Z or given in Unix seconds, are
    moved to the store's time. Missing seconds are 00 and fractions are cut off.
    """
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    bare = F.trim(stamp, F.lit(BLANKS))

    def part(n: int) -> Column:
        return F.regexp_extract(bare, DATE + TIME, n)

    second = F.when(part(7) == "", "00").otherwise(part(7))
    text = F.concat(part(1), F.lit("-"), part(3), F.lit("-"), part(4), F.lit(" "), part(5), F.lit(":"), part(6), F.lit(":"), second)
    written = F.when(part(1) > "0000", text.try_cast("timestamp_ntz"))
    shift = F.make_dt_interval(F.lit(0), F.lit(STAMP_OFFSET_HOURS))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    unix = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.when(bare.rlike(UNIX_TIME), bare).cast("long"))
    utc = F.when(bare.rlike(UNIX_TIME), unix).when(part(8) == "Z", written)
    return F.substring(F.coalesce(utc + shift, F.when(part(8) == "", written)).cast("string"), 1, 19)


def repair_items(items: DataFrame) -> DataFrame:
    """All rows with their status and stamps repaired; repairing again changes nothing."""
    repaired = {"status": repaired_status("status")} | {c: repaired_stamp(c) for c in ("created_at", "updated_at")}
    return items.select(*[repaired[c].alias(c) if c in repaired else F.col(c) for c in ITEM_COLUMNS])


def repairs(items: DataFrame) -> DataFrame:
    """Each value that a repair changes, with its old text: ``item_id, column, old, new``."""
    new = {"status": repaired_status("status")} | {c: repaired_stamp(c) for c in ("created_at", "updated_at")}
    values = [F.struct(F.lit(c).alias("column"), F.col(c).alias("old"), new[c].alias("new")) for c in REPAIRED_COLUMNS]
    return items.select(KEY, F.inline(F.array(*values))).where(~F.col("old").eqNullSafe(F.col("new")))

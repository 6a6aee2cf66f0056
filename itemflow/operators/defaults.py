"""Model defaults of the asset table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.stamps import local_stamp
from itemflow.schema import DEFAULT_STATUS


def now_stamp(now: dt.datetime | str | Column) -> Column:
    """Stamp text of a UTC clock value given by the caller."""
    if isinstance(now, Column):
        return local_stamp(now)
    if isinstance(now, dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return local_stamp(F.lit(now).cast("timestamp_ntz"))


def apply_defaults(df: DataFrame, now: dt.datetime | str | Column) -> DataFrame:
    """Fill a null status with ``undetermined`` and null stamps with the stamp of ``now``.

    Every other value, including empty strings and malformed stamps, stays
    exactly as it is.
    """
    stamp = now_stamp(now)
    return df.withColumns(
        {
            "status": F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)),
            "created_at": F.coalesce(F.col("created_at"), stamp),
            "updated_at": F.coalesce(F.col("updated_at"), stamp),
        }
    )

"""Comparing keys as people type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left out at both ends: space, tab, line feed, carriage return and zero-width space.
BLANKS = " \t\n\r\u200b"


def plain_key(key: Column | str) -> Column:
    """The key without blanks around it, in lower case and without leading zeros before another digit.

    Two keys with the same plain form were probably meant to be the same.
    """
    bare = F.lower(F.trim(F.col(key) if isinstance(key, str) else key, F.lit(BLANKS)))
    return F.regexp_replace(bare, "^0+(?=[0-9])", "")

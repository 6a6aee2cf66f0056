"""Repeated deliveries of the same request."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedupe_deliveries(requests: DataFrame, key: str = "seq") -> DataFrame:
    """One row per distinct ``key``; rows sharing it are identical copies of one arrival.

    Planned as a hash aggregate with a map-side partial step, so copies are
    dropped before the shuffle.
    """
    return requests.dropDuplicates([key])

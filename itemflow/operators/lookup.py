"""Key lookups: one key, many keys, and the keys that match nothing.

Keys compare as exact strings: case, spaces, leading zeros and Unicode all
count, so ``"01"`` never finds ``"1"``. ``partitions`` and ``counted`` are those of
``salted_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.operators.skew import salted_join
from itemflow.schema import KEY


def get_item(items: DataFrame, item_id: str, key: str = KEY) -> DataFrame:
    """Rows whose key equals ``item_id`` exactly; the equality reaches the Parquet scan."""
    return items.where(F.col(key) == F.lit(item_id))


def get_items(
    items: DataFrame, requests: DataFrame, key: str = KEY, spread_by: str = "seq", partitions: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Each request whose key exists, with the stored row's columns; other requests drop out."""
    return salted_join(requests, items, key, "inner", spread_by=spread_by, partitions=partitions, counted=counted)


def missing_keys(
    items: DataFrame, requests: DataFrame, key: str = KEY, spread_by: str = "seq", partitions: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Requests whose key matches no stored row; with ``get_items`` they split the requests."""
    return salted_join(requests, items.select(key), key, "left_anti", spread_by=spread_by, partitions=partitions, counted=counted)


def mark_known(
    items: DataFrame, requests: DataFrame, key: str = KEY, spread_by: str = "seq", partitions: int | None = None,
    carry: tuple[str, ...] = (), counted: DataFrame | None = None,
) -> DataFrame:
    """Requests with a boolean ``known`` column (the key exists) and any ``carry`` columns of the row."""
    table = items.select(key, *[F.col(c).alias(f"_stored_{c}") for c in carry], F.lit(True).alias("known"))
    joined = salted_join(requests, table, key, "left", spread_by=spread_by, partitions=partitions, counted=counted)
    return joined.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))

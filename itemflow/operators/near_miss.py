"""Finding the stored row that a request with a mistyped key probably meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.keys import plain_key
from itemflow.schema import KEY


def near_miss_keys(items: DataFrame, missing: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """The missing keys that have the plain form of at least one stored key, one row for each.

    ``missing`` has requests whose key isn't stored, by the name of the column
    that counts them. ``candidates`` is the number of stored keys alike and
    ``stored_id`` the first of them. Both sides are grouped before they meet:
    requests by key and stored keys by plain form. So neither a key with many
    requests nor a form with many stored keys multiplies rows.
    """
    counted = None
    for name in missing:
        marks = [F.lit(int(other == name)).cast("long").alias(other) for other in missing]
        rows = missing[name].select(key, *marks)
        counted = rows if counted is None else counted.unionByName(rows)
    asked = counted.groupBy(key).agg(*[F.sum(name).alias(name) for name in missing])
    alike = items.groupBy(plain_key(key).alias("_plain")).agg(F.min(key).alias("stored_id"), F.count("*").alias("candidates"))
    return asked.withColumn("_plain", plain_key(key)).join(alike, "_plain").select(key, "stored_id", "candidates", *missing)

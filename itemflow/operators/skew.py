"""Joining a large request table to a keyed table when a few keys are hot.

A hash join sends every row of one key to one task, so a key that holds a
third of all requests would make one task do a third of the work. Here the
requests of each hot key are spread over several salt values and the keyed
table's row for that key is copied once per salt, so the hot key's requests
are joined by many tasks.

A key is hot when it has more requests than a partition has on average, and it
gets as many salts as bring it back to that share. There are fewer hot keys
than partitions and fewer than twice as many salts, however large the tables
are, so the table of hot keys is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """The number of partitions that joins in this session spread their rows over."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(requests: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys with more than an even share of the requests: the key, its ``requests`` and its ``salts``.

    The share is the number of requests divided by ``partitions``, not rounded.
    ``salts`` is the least number that the key's requests can be dealt out to
    without any getting more than that share.
    """
    partitions = partitions or shuffle_partitions(requests)
    counts = requests.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    # Whole numbers only, so that a key at exactly one share stays whole.
    spread = F.col("requests") * partitions
    return (
        counts.withColumn("_total", total)
        .where(spread > F.col("_total"))
        .select(key, "requests", F.call_function("div", spread + F.col("_total") - 1, F.col("_total")).alias("salts"))
    )


def salted_join(
    requests: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "seq",
    partitions: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``requests.join(table, key, how)`` with hot request keys spread over salts.

    ``how`` is one of inner, left, left_semi or left_anti: joins that keep
    request rows, so copying table rows per salt never doubles a result.
    ``spread_by`` picks each request's salt; ``table`` should hold each key
    at most once. Hot keys are found among ``counted``, which holds the keys of
    the same requests where that is cheaper to read than ``requests``.
    """
    hot = F.broadcast(hot_keys(requests if counted is None else counted, key, partitions).select(key, F.col("salts").alias("_salts")))
    salted_requests = requests.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(F.col(spread_by)), F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    salted_table = table.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), (F.coalesce(F.col("_salts"), F.lit(1)) - 1).cast("int")))
    ).drop("_salts")
    return salted_requests.join(salted_table, [key, "_salt"], how).drop("_salt")


# Most rows a side may have to be broadcast on the strength of a row count.
BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` once a capped count shows it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. A larger side is returned
    as is, and the join it enters is planned as a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

"""Lookups that see the table as it stood at their own arrival time.

Each lookup of key k at time t sees the valid patch of k with the greatest
``seq`` among those with ``ts <= t``. Ordering all events of a key in one
task would put a hot key's whole history in one task, so the time of such a key
is cut where its parts hold about as many events as a partition. A running best
within each part gives the answer from the lookup's own part, and one small
table has the best of all parts before it. Both are ``max_by`` on ``seq``,
which combines in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.stamps import wall_micros
from itemflow.operators.timeline import earlier_blocks, in_time_blocks, time_bounds
from itemflow.schema import KEY


def _better(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).when(a["seq"] >= b["seq"], a).otherwise(b)


def latest_patch_as_of(
    probes: DataFrame, valid: DataFrame, key: str = KEY, requests: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """Each probe row (``key``, ``ts``, ``seq``, ...) with ``_best``: the struct
    ``(seq, ts, status)`` of the winning patch at or before its ``ts``, or null.

    ``requests`` has the ``key`` and ``ts`` of all events where they are cheaper
    to read than from the two inputs; they only decide where time is cut.
    """
    row_type = probes.select(F.struct(*probes.columns)).schema[0].dataType
    patch_events = valid.select(
        key,
        wall_micros("ts").alias("at"),
        F.lit(0).alias("_kind"),
        F.struct("seq", "ts", "status").alias("_patch"),
        F.lit(None).cast(row_type).alias("_probe"),
    )
    probe_events = probes.select(
        key,
        wall_micros("ts").alias("at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<seq:bigint,ts:timestamp_ntz,status:string>").alias("_patch"),
        F.struct(*probes.columns).alias("_probe"),
    )
    if requests is None:
        requests = probes.select(key, "ts").union(valid.select(key, "ts"))
    bounds = time_bounds(requests, key, partitions=partitions)
    events = in_time_blocks(patch_events.unionByName(probe_events), bounds, key)

    # Patches at the same instant as a probe count for it, so they sort first.
    running = Window.partitionBy(key, "block").orderBy("at", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    here = events.withColumn("_here", F.max_by("_patch", "_patch.seq").over(running)).where(F.col("_kind") == 1)
    earlier = earlier_blocks(events, bounds, F.col("_patch"), F.col("_patch.seq"), key)
    return here.join(F.broadcast(earlier), [key, "block"], "left").select(
        "_probe.*", _better(F.col("_here"), F.col("earlier")).alias("_best")
    )

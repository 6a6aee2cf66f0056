"""What status each asset had when: spells in one status, and the fleet day by day.

A patch counts from its ``ts``, but only if no patch with a greater ``seq``
counts already. So of a key's patches in order of ``ts``, just those matter
whose ``seq`` is greater than all before; here they are called turns. The
stored status is the first turn of every asset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.stamps import wall_micros
from itemflow.operators.patches import valid_patches
from itemflow.operators.skew import hot_keys, shuffle_partitions
from itemflow.schema import KEY, STATUS_CODES

# Time and order of the stored status, which is older than any patch.
STORED_AT = -(2**62)
STORED_SEQ = -(2**63)

FAULT = "fault"


def time_bounds(requests: DataFrame, key: str = KEY, ts: str = "ts", partitions: int | None = None) -> DataFrame:
    """Where to cut the time of each hot key, so that no part has many more requests than a partition.

    One row per hot key with its sorted ``bounds`` in microseconds. There are
    fewer than twice as many bounds as partitions. They are found at once and
    kept as plain values, so that every use of them cuts alike.
    """
    partitions = partitions or shuffle_partitions(requests)
    shares = [k / partitions for k in range(1, partitions)] or [0.5]
    hot = hot_keys(requests, key, partitions)
    places = requests.join(F.broadcast(hot), key).groupBy(key, "salts").agg(
        F.percentile_approx(wall_micros(ts), shares, 10 * max(partitions, 1000)).alias("at")
    )
    rows = [(r[key], sorted({r["at"][partitions * k // r.salts - 1] for k in range(1, r.salts)})) for r in places.collect()]
    return requests.sparkSession.createDataFrame(rows, f"`{key}` string, bounds array<long>")


def in_time_blocks(events: DataFrame, bounds: DataFrame, key: str = KEY, at: str = "at") -> DataFrame:
    """Add ``block``, the part of its key's time that each event belongs to: 0 for keys that aren't cut."""
    block = F.coalesce(F.size(F.filter("bounds", lambda b: b < F.col(at))), F.lit(0))
    cut = events.join(F.broadcast(bounds), key, "left")
    return cut.withColumn("block", F.when(F.col("bounds").isNull(), 0).otherwise(block)).drop("bounds")


def earlier_blocks(blocked: DataFrame, bounds: DataFrame, value: Column, order: Column, key: str = KEY) -> DataFrame:
    """For each block of a cut key, the ``value`` with the greatest ``order`` in all blocks before it, as ``earlier``.

    The result has no more rows than there are blocks of cut keys.
    """
    cut = blocked.join(F.broadcast(bounds.select(key)), key, "left_semi")
    best = cut.groupBy(key, "block").agg(F.max_by(F.struct(order.alias("o"), value.alias("v")), order).alias("best"))
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return best.select(key, "block", F.max_by("best", "best.o").over(before)["v"].alias("earlier"))


def _with_turns(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Only the turns among events ``item_id, at, seq, ...``, with their ``block``."""
    blocked = in_time_blocks(events, bounds)
    earlier = earlier_blocks(blocked, bounds, F.col("seq"), F.col("seq"))
    ordered = Window.partitionBy(KEY, "block").orderBy("at", F.desc("seq"))
    before = F.max("seq").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    met = blocked.join(F.broadcast(earlier), [KEY, "block"], "left").withColumn("_before", F.greatest(before, "earlier"))
    return met.where(F.col("_before").isNull() | (F.col("seq") > F.col("_before"))).drop("_before", "earlier")


def fault_downtime(
    items: DataFrame, patches: DataFrame, start: dt.datetime, end: dt.datetime, partitions: int | None = None
) -> DataFrame:
    """How often and how long each asset was in fault from ``start`` up to ``end``: one row per asset.

    ``faults`` counts the unbroken stretches in which the status is exactly
    ``fault``, ``down_us`` is their total length and ``longest_us`` the longest
    one, in microseconds. Stretches are cut at both ends of the period.

    A hot key's time is cut into blocks that are searched apart. A block counts
    the stretches that lie within it and passes on up to three changes at its
    edges, from which those that reach over blocks are put together.
    """
    in_time = patches.where(F.col("ts") < F.lit(end))
    bounds = time_bounds(in_time.select(KEY, "ts"), partitions=partitions)
    stored = items.select(
        KEY, F.lit(STORED_AT).alias("at"), F.lit(STORED_SEQ).alias("seq"), F.col("status").eqNullSafe(FAULT).alias("on")
    )
    valid = valid_patches(in_time).select(KEY, wall_micros("ts").alias("at"), "seq", (F.col("status") == FAULT).alias("on"))
    turns = _with_turns(stored.unionByName(valid), bounds)

    first, last = (int((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) for t in (start, end))

    def length(begin: Column, stop: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(last), stop) - F.greatest(F.lit(first), begin))

    ordered = Window.partitionBy(KEY, "block").orderBy("at")
    changes = turns.withColumn("_last", F.lag("on").over(ordered)).where(~F.col("on").eqNullSafe(F.col("_last")))
    numbered = changes.withColumns({"next": F.lead("at").over(ordered), "n": F.row_number().over(ordered)})
    within = F.when(F.col("on") & (F.col("n") > 1) & F.col("next").isNotNull(), length(F.col("at"), F.col("next")))
    edge = (F.col("n") == 1) | ((F.col("n") == 2) & ~F.col("on")) | (F.col("on") & F.col("next").isNull())
    by_key = numbered.withColumn("within", within).groupBy(KEY).agg(
        F.max(F.col("seq") == STORED_SEQ).alias("known"),
        F.count_if(F.col("within") > 0).alias("faults"),
        F.coalesce(F.sum("within"), F.lit(0)).alias("down_us"),
        F.coalesce(F.max("within"), F.lit(0)).alias("longest_us"),
        F.sort_array(F.collect_list(F.when(edge, F.struct("at", "on")))).alias("edges"),
    )
    fresh = F.filter("edges", lambda e, i: (i == 0) | (e["on"] != F.get("edges", i - 1)["on"]))
    across = F.transform(
        "turns",
        lambda e, i: F.when(e["on"], length(e["at"], F.coalesce(F.get("turns", i + 1)["at"], F.lit(last)))).otherwise(0),
    )
    total = F.aggregate("across", F.lit(0).cast("long"), lambda a, b: a + b)
    return by_key.where("known").withColumn("turns", fresh).withColumn("across", across).select(
        KEY,
        (F.col("faults") + F.size(F.filter("across", lambda x: x > 0))).alias("faults"),
        (F.col("down_us") + total).alias("down_us"),
        F.greatest("longest_us", F.array_max("across")).alias("longest_us"),
    )


def fleet_status_by_day(items: DataFrame, patches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How many assets were in each state at the end of every day from ``first`` to ``last``, one row per day.

    The states are those with a code, and ``other`` for all other statuses. A
    change of status moves one asset from a column to another on its day, and
    the columns are the sums of these moves up to each day. Each key has one
    row a day at most after a first grouping, however many patches it gets.
    """
    state = F.when(F.col("status").isin(*STATUS_CODES), F.col("status")).otherwise("other").alias("state")
    stored = items.select(KEY, F.lit(-1).alias("day"), F.lit(STORED_SEQ).alias("seq"), state)
    in_time = patches.where(F.col("ts") < F.lit(dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)))
    day = F.greatest(F.lit(0), F.date_diff(F.col("ts").cast("date"), F.lit(first)))
    valid = valid_patches(in_time).select(KEY, day.alias("day"), "seq", state)
    daily = stored.unionByName(valid).groupBy(KEY, "day").agg(F.max_by("state", "seq").alias("state"), F.max("seq").alias("seq"))

    by_day = Window.partitionBy(KEY).orderBy("day")
    before = F.max("seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    known = F.min("day").over(Window.partitionBy(KEY)) < 0
    turns = daily.withColumns({"_before": before, "_known": known}).where(
        F.col("_known") & (F.col("_before").isNull() | (F.col("seq") > F.col("_before")))
    )
    moves = turns.withColumn("_from", F.lag("state").over(by_day)).where(~F.col("state").eqNullSafe(F.col("_from")))
    states = (*STATUS_CODES, "other")
    counts = {
        name: F.sum((F.col("state") == name).cast("long") - F.col("_from").eqNullSafe(name).cast("long")) for name in states
    }
    moved = moves.groupBy(F.greatest("day", F.lit(0)).alias("n")).agg(*[total.alias(name) for name, total in counts.items()])

    # One row for each day, so the sums over all of them are small.
    days = items.sparkSession.range((last - first).days + 1).select(F.col("id").cast("int").alias("n"))
    so_far = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(moved, "n", "left").select(
        F.date_add(F.lit(first), F.col("n")).alias("day"),
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in states],
    )

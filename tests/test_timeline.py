"""Spells in fault and daily counts against a plain walk through each asset's patches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from itemflow.operators.timeline import fault_downtime, fleet_status_by_day, in_time_blocks, time_bounds
from itemflow.schema import ITEM_SCHEMA, PATCH_SCHEMA

START, END = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 11)

# Made-up assets; patches also name a key that isn't stored.
ITEMS = [(f"fan-{i}", "fan", "f.png", ["fault", "normal", None, "Fault"][i % 4], "c", "u") for i in range(6)]


def made_patches(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    bodies = [f'{{"status":"{s}"}}' for s in ("fault", "fault", "normal", "undetermined", "fault ")] + ["{"]
    rows = []
    for seq in range(400):
        # A third of the patches name one key; some fall on the same instant, and some outside the period.
        key = "fan-0" if rng.random() < 0.33 else f"fan-{rng.randrange(1, 7)}"
        ts = START + dt.timedelta(days=rng.randrange(-1, 12), microseconds=rng.choice([0, 1, rng.randrange(86_400 * 10**6)]))
        rows.append((seq, ts, key, rng.choice(bodies)))
    return rows + rows[:20]


def statuses(rows: list[tuple], item: tuple) -> list[tuple]:
    """When the asset got which status, in order of time."""
    valid = [(ts, seq, body[11:-2]) for seq, ts, key, body in set(rows) if key == item[0] and body != "{"]
    found = [(dt.datetime.min, item[3])]
    for instant in sorted({ts for ts, _, _ in valid}):
        found.append((instant, max((seq, status) for ts, seq, status in valid if ts <= instant)[1]))
    return found


@pytest.mark.parametrize("partitions", [1, 4, 60])
def test_downtime_equals_a_plain_walk(spark, partitions):
    rows = made_patches(partitions)
    items, patches = spark.createDataFrame(ITEMS, ITEM_SCHEMA), spark.createDataFrame(rows, PATCH_SCHEMA).repartition(3)
    expected = {}
    for item in ITEMS:
        spells, since = [], None
        for at, status in [*statuses(rows, item), (END, None)]:
            at = min(max(at, START), END)
            if status == "fault" and since is None:
                since = at
            elif status != "fault" and since is not None:
                spells += [(at - since) // dt.timedelta(microseconds=1)] if at > since else []
                since = None
        expected[item[0]] = (len(spells), sum(spells), max(spells, default=0))
    found = fault_downtime(items, patches, START, END, partitions)
    assert {r.item_id: tuple(r)[1:] for r in found.collect()} == expected


def test_daily_counts_equal_a_plain_walk(spark):
    rows = made_patches(9)
    items, patches = spark.createDataFrame(ITEMS, ITEM_SCHEMA), spark.createDataFrame(rows, PATCH_SCHEMA)
    found = {r.day: tuple(r)[1:] for r in fleet_status_by_day(items, patches, START.date(), dt.date(2024, 1, 10)).collect()}
    assert len(found) == 10 and all(sum(counts) == len(ITEMS) for counts in found.values())
    for day, counts in found.items():
        midnight = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        last = [[status for at, status in statuses(rows, item) if at < midnight][-1] for item in ITEMS]
        known = [last.count(s) for s in ("undetermined", "normal", "fault")]
        assert counts == (*known, len(ITEMS) - sum(known))


def test_a_hot_keys_time_is_cut_into_even_parts(spark):
    # A third of the events name one key, all within a second.
    rows = [("hot" if i % 3 == 0 else f"k{i}", START + dt.timedelta(microseconds=i)) for i in range(9000)]
    events = spark.createDataFrame(rows, "item_id string, ts timestamp_ntz")
    bounds = time_bounds(events, partitions=30)
    at = events.selectExpr("item_id", "unix_micros(cast(ts as timestamp)) as at")
    sizes = {(r.item_id, r.block): r["count"] for r in in_time_blocks(at, bounds).groupBy("item_id", "block").count().collect()}
    assert max(sizes.values()) <= 1.2 * 300 and sum(k == "hot" for k, _ in sizes) == 10

"""The asset store against patches applied one by one, with late deliveries and stops at any write."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from itemflow.operators.patches import patch_items
from itemflow.schema import ITEM_SCHEMA, PATCH_SCHEMA
from itemflow.sinks import batches
from itemflow.sinks.store import AssetStore

T0 = dt.datetime(2024, 3, 1)

# Made-up assets; patches name two more keys that aren't stored.
ITEMS = [(f"lift-{i}", f"lift {i}", "l.png", ["normal", "fault", None][i % 3], "c", "u") for i in range(8)]


def deliveries(seed: int) -> list[list[tuple]]:
    """Patches in several deliveries, many of them late and some repeated in a later one."""
    rng = random.Random(seed)
    bodies = ['{"status":"fault"}', '{"status":"normal"}', '{"status":null}', "{", '{"status":"spare"}']
    rows = [(s, T0 + dt.timedelta(minutes=rng.randrange(900)), f"lift-{rng.randrange(10)}", rng.choice(bodies)) for s in range(60)]
    parts = [[] for _ in range(3)]
    for row in rows:
        parts[rng.randrange(3)].append(row)
        if rng.random() < 0.3:
            parts[rng.randrange(3)].append(row)
    return parts


def one_by_one(rows: list[tuple]) -> dict[str, tuple]:
    """The greatest valid seq of each stored key with its status and stamp."""
    state = {}
    for seq, ts, key, body in sorted(rows):
        status = json.loads(body)["status"] if body != "{" else None
        if status is not None and key in {i[0] for i in ITEMS}:
            state[key] = (seq, status, (ts + dt.timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S"))
    return state


def check(store: AssetStore, rows: list[tuple]) -> None:
    state = one_by_one(rows)
    expected = {i[0]: state[i[0]][1:] if i[0] in state else (i[3], i[5]) for i in ITEMS}
    assert {r.item_id: (r.status, r.updated_at) for r in store.items().collect()} == expected


def test_late_deliveries_never_override_folded_patches(spark, scratch):
    store, done = AssetStore(spark, scratch), []
    store.create(spark.createDataFrame(ITEMS, ITEM_SCHEMA))
    for part in deliveries(1):
        before = one_by_one(done)
        store.deliver(spark.createDataFrame(part, PATCH_SCHEMA))
        done += part
        check(store, done)
        report = {r.seq: r for r in store.compact().collect()}
        assert store.log().count() == 0 and report.keys() == {row[0] for row in part}
        check(store, done)
        after = one_by_one(done)
        folded = {r.item_id: r.seq for r in report.values() if r.fate == "folded"}
        assert folded == {key: row[0] for key, row in after.items() if row != before.get(key)}
        for seq, _, key, body in part:
            fate = "invalid" if body in ("{", '{"status":null}') else "superseded" if key in after else "not_found"
            assert report[seq].fate in (fate, "folded") and (report[seq].status is None) == (
                key not in after and not any(i[0] == key and i[3] for i in ITEMS)
            )
    assert store.version() == 3


def test_compacting_again_changes_nothing(spark, scratch):
    store = AssetStore(spark, scratch)
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    patches = spark.createDataFrame(sum(deliveries(2), []), PATCH_SCHEMA)
    store.create(items)
    assert store.compact().count() == 0
    store.deliver(patches)
    first = sorted(map(tuple, store.compact().collect()))
    assert sorted(map(tuple, store.compact().collect())) == first and store.version() == 1
    whole = sorted(map(tuple, patch_items(items, patches).collect()), key=str)
    assert sorted(map(tuple, store.items().collect()), key=str) == whole


@pytest.mark.parametrize("stop", range(4))
def test_a_stop_at_any_write_loses_nothing(spark, scratch, monkeypatch, stop):
    mark, written = batches._mark, []

    def stopping(*args):
        written.append(args)
        if len(written) == stop + 1:
            raise RuntimeError("stopped")
        mark(*args)

    monkeypatch.setattr(batches, "_mark", stopping)
    store, rows = AssetStore(spark, scratch), deliveries(3)[0]
    for _ in range(2):
        try:
            store.create(spark.createDataFrame(ITEMS, ITEM_SCHEMA))
            if not batches.complete_batches(spark, store.log_path):
                store.deliver(spark.createDataFrame(rows, PATCH_SCHEMA))
            check(store, rows)
            report = store.compact()
            break
        except RuntimeError:
            continue
    check(store, rows)
    assert {r.seq for r in report.collect()} == {row[0] for row in rows} and store.log().count() == 0

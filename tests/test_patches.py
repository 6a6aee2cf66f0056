"""Patches: edge cases, a sequential replay property, history and the as-of view."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from itemflow.operators.asof import latest_patch_as_of
from itemflow.operators.patches import (
    latest_patches,
    patch_items,
    patch_outcomes,
    status_history,
    update_status,
    valid_patches,
)
from itemflow.schema import ITEM_SCHEMA, PATCH_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# Made-up assets and patch requests for the tests below.
ITEMS = [
    ("kiln-7", "tunnel kiln", "kiln.png", "fault", "2023-11-02 06:15:00", "2023-12-24 18:40:31"),
    ("weir-3", "north weir", "weir.png", "normal", "2022-07-19 21:03:44", "2023-01-05 09:00:07"),
    ("crane-12", "dock crane", "crane.png", None, "2020-02-29 12:30:59", None),
]


def _patches(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(minutes=m), key, body) for seq, m, key, body in rows], PATCH_SCHEMA
    )


def _table(df):
    return {r.item_id: r.asDict() for r in df.collect()}


def test_same_status_still_stamps(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    out = _table(patch_items(items, _patches(spark, [(5, 30, "kiln-7", '{"status":"fault"}')])))
    assert out["kiln-7"]["status"] == "fault" and out["kiln-7"]["updated_at"] == "2024-01-01 08:30:00"
    assert out["weir-3"] == dict(zip(ITEM_SCHEMA.names, ITEMS[1]))


def test_invalid_patch_never_hides_valid_one(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    rows = [(1, 0, "weir-3", '{"status":"fault"}'), (2, 5, "weir-3", '{"status":null}'), (3, 6, "weir-3", "{")]
    assert _table(patch_items(items, _patches(spark, rows)))["weir-3"]["status"] == "fault"


def test_higher_seq_wins_over_later_ts(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    rows = [(1, 100, "weir-3", '{"status":"spare"}'), (2, 0, "weir-3", '{"status":"retired"}')]
    out = _table(patch_items(items, _patches(spark, rows)))["weir-3"]
    assert (out["status"], out["updated_at"]) == ("retired", "2024-01-01 08:00:00")


def test_unknown_and_near_keys_insert_nothing(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    rows = [(1, 0, "kiln-07", '{"status":"fault"}'), (2, 0, "kiln-7 ", '{"status":"fault"}'), (3, 0, "x", '{"status":"a"}')]
    out = patch_items(items, _patches(spark, rows))
    assert sorted(_table(out)) == ["crane-12", "kiln-7", "weir-3"]
    outcomes = {r.seq: r.outcome for r in patch_outcomes(items, _patches(spark, rows)).collect()}
    assert outcomes == {1: "not_found", 2: "not_found", 3: "not_found"}


def test_update_one_status(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    out = _table(update_status(items, "kiln-7", "normal", dt.datetime(2024, 2, 1)))
    assert (out["kiln-7"]["status"], out["kiln-7"]["updated_at"]) == ("normal", "2024-02-01 08:00:00")
    assert out["crane-12"]["status"] is None
    assert _table(update_status(items, "kiln-07", "normal", dt.datetime(2024, 2, 1))) == _table(items)


patch_rows = st.lists(
    st.tuples(
        st.integers(0, 40),
        st.integers(0, 500),
        st.sampled_from(["kiln-7", "weir-3", "crane-12", "kiln-07", "x"]),
        st.sampled_from(['{"status":"fault"}', '{"status":"normal"}', '{"status":null}', "{", '{"status":3}']),
    ),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=patch_rows)
def test_batch_patching_equals_sequential_replay(spark, rows):
    # Copies of one delivery share everything; keep the first row per seq.
    unique = list({seq: (seq, m, k, b) for seq, m, k, b in reversed(rows)}.values())
    state = {r[0]: dict(zip(ITEM_SCHEMA.names, r)) for r in ITEMS}
    for seq, m, key, body in sorted(unique):
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        value = parsed.get("status") if isinstance(parsed, dict) else None
        if value is None or key not in state:
            continue
        stamp = (T0 + dt.timedelta(minutes=m, hours=8)).strftime("%Y-%m-%d %H:%M:%S")
        state[key] = {**state[key], "status": str(value), "updated_at": stamp}
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert _table(patch_items(items, _patches(spark, unique + unique[:3]))) == state


def test_history_with_small_blocks_matches_brute_force(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    statuses = ["a", "b", "b", "c", "a"]
    rows = [(seq, seq, "kiln-7" if seq % 3 else "crane-12", f'{{"status":"{statuses[seq % 5]}"}}') for seq in range(1, 60)]
    rows += [(100, 1, "zz", '{"status":"a"}'), (101, 2, "weir-3", "{")]
    patches = _patches(spark, rows)
    got = {r.seq: (r.prev_status, r.status) for r in status_history(items, patches, seq_block=7).collect()}
    expected, last = {}, {"kiln-7": "fault", "crane-12": None}
    for seq, _, key, body in rows[:-2]:
        status = json.loads(body)["status"]
        expected[seq] = (last[key], status)
        last[key] = status
    assert got == expected


def test_as_of_lookup_matches_brute_force(spark):
    patches = _patches(
        spark,
        [(s, (s * 37) % 300, "kiln-7" if s % 2 else "weir-3", f'{{"status":"s{s}"}}') for s in range(1, 80)],
    )
    valid = valid_patches(patches)
    probes = spark.createDataFrame(
        [(1000 + i, T0 + dt.timedelta(minutes=i * 7), "kiln-7" if i % 3 else "weir-3") for i in range(50)],
        "seq bigint, ts timestamp_ntz, item_id string",
    )
    vrows = valid.collect()
    # From one part per key to parts of a few events.
    for partitions in (1, 3, 40):
        got = {r.seq: (r._best.seq if r._best else None) for r in latest_patch_as_of(probes, valid, partitions=partitions).collect()}
        for p in probes.collect():
            seen = [v.seq for v in vrows if v.item_id == p.item_id and v.ts <= p.ts]
            assert got[p.seq] == (max(seen) if seen else None), (partitions, p)


def test_latest_per_key_keeps_unknown_keys(spark):
    rows = [(1, 0, "x", '{"status":"a"}'), (2, 0, "x", '{"status":"b"}'), (3, 0, "X", '{"status":"c"}')]
    got = {r.item_id: (r.seq, r.status) for r in latest_patches(valid_patches(_patches(spark, rows))).collect()}
    assert got == {"x": (2, "b"), "X": (3, "c")}

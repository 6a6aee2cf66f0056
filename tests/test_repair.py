"""Repairs of stored stamps and status names, and documents that load back unchanged."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from itemflow.operators.order import with_position
from itemflow.operators.repair import repair_items, repaired_stamp, repaired_status, repairs
from itemflow.plans import listing, patching
from itemflow.schema import ITEM_COLUMNS, ITEM_SCHEMA
from itemflow.sinks.json import to_load_documents
from itemflow.sources.bulk import read_put_requests
from itemflow.sources.tables import read_table

STAMPS = {
    "2024-02-29 08:00:00": "2024-02-29 08:00:00",
    " 2024/02/29T08:01\n": "2024-02-29 08:01:00",
    "2024-12-31T16:00:00.999Z": "2025-01-01 00:00:00",
    "2024-01-01 20:30Z": "2024-01-02 04:30:00",
    "1704067200": "2024-01-01 08:00:00",
    "2024-01-01 10:00:59.5": "2024-01-01 10:00:59",
    "0000000000": "1970-01-01 08:00:00",
}
UNREADABLE = [
    None, "", "soon", "2023-02-29 08:00:00", "2024-02-30 08:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60", "2024-01-01",
    "2024-01/01 10:00", "2024-01-01  10:00", "2024-1-1 10:00", "17040672000", "170406720", "2024-01-01 10:00z", "2024-01-01 10:00.5",
    "2024-13-01 10:00", "0000-01-01 10:00", "2024-01-01 10:00:00 x", "2024-01-01 10:00:00\u00a0",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stamps(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(s,) for s in [*STAMPS, *UNREADABLE]], "s string")
        found = {r.s: r.t for r in rows.select("s", repaired_stamp("s").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == STAMPS | dict.fromkeys(UNREADABLE)


def test_status_names(spark):
    names = {" FAULT\t": "fault", "Normal": "normal", "undetermined": "undetermined", " spare ": " spare ", "": "", None: None,
             "faults": "faults", "normal ": "normal", "fault\u00a0": "fault\u00a0"}
    rows = spark.createDataFrame([(s,) for s in names], "s string")
    assert {r.s: r.t for r in rows.select("s", repaired_status("s").alias("t")).collect()} == names


def test_repairing_twice_equals_repairing_once(spark, sf001):
    assets = read_table(spark, sf001, "assets")
    once = repair_items(assets)
    changed = repairs(assets)
    assert changed.count() > 0 and repairs(once).count() == 0
    assert listing.run_repair_stored_assets(spark, sf001).exceptAll(once).count() == 0


def test_exported_documents_load_back_unchanged(spark, sf0001):
    documents = patching.run_export_load_documents(spark, sf0001)
    rows = patching.patched_assets(spark, sf0001)
    total = rows.count()
    sizes = {r.doc: json.loads(r.content)["asset-table"] for r in documents.collect()}
    assert sorted(sizes) == list(range(1, -(-total // 25) + 1)) and all(len(sizes[d]) == 25 for d in sizes if d < max(sizes))
    keys = [p["PutRequest"]["Item"]["item_id"]["S"] for d in sorted(sizes) for p in sizes[d]]
    assert keys == sorted(keys)
    back = read_put_requests(documents.select(F.col("doc").cast("string").alias("file_name"), "content"))
    assert back.where(F.size("errors") > 0).count() == 0
    assert sorted(map(str, back.select(*ITEM_COLUMNS).collect())) == sorted(map(str, rows.select(*ITEM_COLUMNS).collect()))


def test_no_assets_give_no_documents(spark):
    assert to_load_documents(with_position(spark.createDataFrame([], ITEM_SCHEMA), [F.col("item_id")])).count() == 0

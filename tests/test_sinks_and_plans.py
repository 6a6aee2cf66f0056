"""Snapshots, JSON records, generated ids and the shape of the physical plans."""

from __future__ import annotations

import json
import os
import re

import pytest

from itemflow.operators.lookup import get_item
from itemflow.plans import listing, lookups, patching
from itemflow.schema import ITEM_SCHEMA
from itemflow.sinks.json import to_json_records
from itemflow.sources.tables import read_table

# Made-up rows: one clean, one with a null name, two sharing a key, one with an empty key.
ROWS = [
    ("a", "pump", "i", "normal", "c", "u"),
    ("b", None, "i", "normal", "c", "u"),
    ("d", "x", "i", "normal", "c", "u"),
    ("d", "y", "i", "normal", "c", "u"),
    ("", "z", "i", "normal", "c", "u"),
]


def test_json_records_keep_nulls_in_response_order(spark):
    df = spark.createDataFrame([("b", None, "i", "normal", "c", "u")], ITEM_SCHEMA)
    record = json.loads(to_json_records(df).first().record)
    assert list(record.items()) == [("name", None), ("image", "i"), ("status", "normal"), ("created_at", "c"),
                                    ("updated_at", "u"), ("item_id", "b")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookup_reaches_the_scan(spark, sf001):
    plan = _plan(get_item(read_table(spark, sf001, "assets"), "1"))
    assert "PushedFilters: [IsNotNull(item_id), EqualTo(item_id,1)]" in plan


def test_projection_prunes_columns(spark, sf001):
    plan = _plan(listing.run_asset_labels(spark, sf001))
    assert "ReadSchema: struct<item_id:string,name:string>" in plan


@pytest.mark.parametrize(
    "job",
    [patching.run_patch_outcomes, patching.run_status_history, lookups.run_lookups_as_of_arrival,
     listing.run_json_pages, patching.run_patch_delta],
)
def test_plans_hold_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_as_of_view_pushes_time_bound(spark, sf001):
    plan = _plan(patching.run_assets_as_of(spark, sf001))
    assert "LessThan(ts,2024-07-01T00:00)" in plan

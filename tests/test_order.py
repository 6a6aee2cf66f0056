"""Ordering, global positions, list modes and JSON pages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from itemflow.operators.order import (
    list_items,
    list_mode,
    resolve_mode,
    sort_updated_asc,
    sort_updated_desc,
    with_position,
)
from itemflow.schema import ITEM_SCHEMA
from itemflow.sinks.json import to_json_pages


def _items(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def test_ties_break_by_key_as_text_in_both_directions(spark):
    rows = [(k, "n", "i", "normal", "2024-01-01 00:00:00", "2024-01-01 00:00:00") for k in ("2", "10", "1")]
    df = _items(spark, rows)
    for sort in (sort_updated_asc, sort_updated_desc):
        got = [r.item_id for r in sort(df).orderBy("pos").collect()]
        assert got == ["1", "10", "2"]


def test_nulls_and_bad_stamps_sort_as_text(spark):
    rows = [
        ("a", "n", "i", "s", "c", "2024-01-02 00:00:00"),
        ("b", "n", "i", "s", "c", None),
        ("c", "n", "i", "s", "c", "yesterday"),
        ("d", "n", "i", "s", "c", "2024-01-01T00:00:00Z"),
    ]
    df = _items(spark, rows)
    asc = [r.item_id for r in sort_updated_asc(df).orderBy("pos").collect()]
    desc = [r.item_id for r in sort_updated_desc(df).orderBy("pos").collect()]
    assert asc == ["b", "d", "a", "c"]
    assert desc == ["c", "a", "d", "b"]


def test_positions_over_many_partitions_are_a_permutation(spark):
    df = spark.range(20000).select(
        F.format_string("k%05d", (F.col("id") * 7919) % 20000).alias("item_id"),
        (F.col("id") % 13).cast("string").alias("updated_at"),
    ).repartition(16)
    order = [F.col("updated_at").desc_nulls_last(), F.col("item_id").asc()]
    got = with_position(df, order).select("pos", "item_id").collect()
    pairs = sorted(((r.updated_at, r.item_id) for r in df.collect()), key=lambda t: t[1])
    expected = [k for _, k in sorted(pairs, key=lambda t: t[0], reverse=True)]
    by_pos = [r.item_id for r in sorted(got, key=lambda r: r.pos)]
    assert [r.pos for r in sorted(got, key=lambda r: r.pos)] == list(range(1, 20001))
    assert by_pos == expected


@pytest.mark.parametrize(
    "updated,created,mode",
    [
        ("ascend", "descend", "updated_asc"),
        ("descend", None, "updated_desc"),
        ("ASC", "ascend", "none"),
        (" ascend", None, "none"),
        ("", "descend", "created_desc"),
        (None, "ascend", "created_asc"),
        (None, "Descend", "none"),
        (None, None, "none"),
        ("", "", "none"),
    ],
)
def test_list_mode_table(spark, updated, created, mode):
    df = spark.createDataFrame([(updated, created)], "updated_at string, created_at string")
    assert df.select(list_mode("updated_at", "created_at")).first()[0] == mode
    assert resolve_mode(updated, created) == mode


def test_list_without_valid_mode_still_numbers_all_rows(spark):
    rows = [(str(k), "n", "i", "s", "c", "u") for k in range(50)]
    out = list_items(_items(spark, rows), created_at="ASC").collect()
    assert sorted(r.pos for r in out) == list(range(1, 51))


def test_pages_cut_in_order_with_nulls_written(spark):
    rows = [(f"{k:03d}", None if k == 4 else "n", "i", "s", "c", f"2024-01-{k % 28 + 1:02d}") for k in range(25)]
    positioned = sort_updated_desc(_items(spark, rows))
    pages = {r.page: json.loads(r.doc) for r in to_json_pages(positioned, page_size=10).collect()}
    assert sorted(pages) == [1, 2, 3]
    assert [len(pages[p]["data"]) for p in (1, 2, 3)] == [10, 10, 5]
    flat = [x["item_id"] for p in (1, 2, 3) for x in pages[p]["data"]]
    assert flat == [r.item_id for r in positioned.orderBy("pos").collect()]
    first = pages[1]["data"][0]
    assert list(first) == ["name", "image", "status", "created_at", "updated_at", "item_id"]
    nulls = [x for p in pages.values() for x in p["data"] if x["item_id"] == "004"]
    assert nulls[0]["name"] is None


def test_empty_table_gives_one_empty_page(spark):
    empty = sort_updated_desc(spark.createDataFrame([], ITEM_SCHEMA))
    assert [(r.page, json.loads(r.doc)) for r in to_json_pages(empty).collect()] == [(1, {"data": []})]

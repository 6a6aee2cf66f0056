"""Bulk-load documents: flattening, flags, reading files and idempotent loading."""

from __future__ import annotations

import datetime as dt
import json
import os
from itemflow.schema import LOAD_SCHEMA
from itemflow.sources.bulk import read_load_files, read_put_requests


def _item(key, name="pump", **extra):
    item = {"item_id": {"S": key}, "name": {"S": name}, "image": {"S": f"https://example.com/{key}.jpg"},
            "status": {"S": "normal"}, "created_at": {"S": "2024-01-01 08:00:00"},
            "updated_at": {"S": "2024-01-02 09:30:00"}}
    item.update(extra)
    return {"PutRequest": {"Item": item}}


# Made-up load documents for the tests below.
DOC_A = json.dumps({
    "asset-table": [
        _item("a1"),
        {"DeleteRequest": {"Key": {"item_id": {"S": "a2"}}}},
        _item("a3", status={"N": "3"}, color={"S": "red"}),
        {"PutRequest": {"Item": {"name": {"S": "no key"}}}},
        _item("a1", name="pump two"),
    ],
    "asset-table-staging": [_item("s1")],
    "empty": [],
})
DOC_B = json.dumps({"asset-table": [_item("a1", name="pump three"), _item("b1", image={"NULL": True})]}, indent=2)
DOC_BAD = DOC_A[:-20]


def _loads(spark, docs):
    t = dt.datetime(2024, 1, 5)
    return spark.createDataFrame([(name, t, content) for name, content in docs], LOAD_SCHEMA)


def test_flatten_and_flag(spark):
    loads = _loads(spark, [("a.json", DOC_A), ("b.json", DOC_B), ("bad.json", DOC_BAD), ("a.json", DOC_A)])
    rows = {(r.file_name, r.table_name, r.position): r for r in read_put_requests(loads).collect()}
    assert len(rows) == 5 + 1 + 2 + 1
    a = lambda p: rows[("a.json", "asset-table", p)]
    assert (a(0).request, a(0).item_id, a(0).name, a(0).errors) == ("PutRequest", "a1", "pump", [])
    assert (a(1).request, a(1).item_id, a(1).errors) == ("DeleteRequest", None, ["request:DeleteRequest"])
    assert (a(2).status, a(2).errors) == (None, ["status:tag"])
    assert a(3).errors == ["item_id:missing"] and a(3).name == "no key"
    assert rows[("b.json", "asset-table", 1)].errors == ["image:tag"]
    assert rows[("a.json", "asset-table-staging", 0)].item_id == "s1"
    assert rows[("bad.json", None, None)].errors == ["document:malformed"]


def test_table_filter_keeps_malformed_report(spark):
    loads = _loads(spark, [("a.json", DOC_A), ("bad.json", DOC_BAD)])
    tables = {r.table_name for r in read_put_requests(loads, "asset-table").collect()}
    assert tables == {"asset-table", None}


def test_read_load_files_from_folder(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "2024", "01"))
    for name, content in [("2024/01/a.json", DOC_A), ("2024/01/b.json", DOC_B)]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(content)
    files = read_load_files(spark, folder)
    assert sorted(r.file_name for r in files.collect()) == ["2024/01/a.json", "2024/01/b.json"]
    assert read_put_requests(files).count() == 8


def test_one_empty_request_is_flagged_and_the_rest_is_read(spark):
    # Made-up document with a request that has no member.
    loads = _loads(spark, [("f.json", json.dumps({"asset-table": [{}, _item("a1")]}))])
    rows = {r.position: r for r in read_put_requests(loads).collect()}
    assert rows[0].errors == ["request:"] and rows[1].item_id == "a1" and rows[1].errors == []


def test_document_with_a_null_list_is_malformed(spark):
    loads = _loads(spark, [("null.json", '{"asset-table": null}'), ("none.json", '{"asset-table": []}')])
    assert [(r.file_name, r.errors) for r in read_put_requests(loads).collect()] == [("null.json", ["document:malformed"])]


def test_documents_that_are_not_json_are_malformed(spark):
    # Near-JSON made up for the test.
    good = '{"asset-table": [{"PutRequest": {"Item": {"item_id": {"S": "gate-4"}}}}]}'
    texts = [good, good + " end", good + "]", good.replace('"', "'"), "{'asset-table':[]}", '{"asset-table":[]}', "[]", "{}", None, ""]
    loads = spark.createDataFrame(list(enumerate(texts)), "file_name int, content string")
    got = {(r.file_name, r.item_id): r.errors for r in read_put_requests(loads).collect()}
    bad = {(i, None): ["document:malformed"] for i in (1, 2, 3, 4, 6, 8, 9)}
    assert got == {(0, "gate-4"): []} | bad

"""Validation of patch and create bodies, line by line of the request schema rules."""

from __future__ import annotations

import pytest

from itemflow.operators.validate import validate_items, validate_patches

PATCH_CASES = [
    ('{"status":"normal"}', "normal", []),
    ('{"status":""}', "", []),
    ('{"status":" Fault\\t"}', " Fault\t", []),
    ('{"status":"d\\u00e9faut"}', "défaut", []),
    ('{\n  "status" : "spare"\n}\n', "spare", []),
    ('{"status":7}', "7", []),
    ('{"status":true}', "True", []),
    ('{"status":false}', "False", []),
    ('{"status":"normal","status":"fault"}', "fault", []),
    ('{"status":"normal","note":"x","by":"ops"}', "normal", []),
    ('{"status":null}', None, ["status:null"]),
    ('{"status":"a","status":null}', None, ["status:null"]),
    ('{}', None, ["status:missing"]),
    ('{"state":"normal"}', None, ["status:missing"]),
    ('{"status":["normal"]}', None, ["status:type"]),
    ('{"status":{"value":"fault"}}', None, ["status:type"]),
    ('{"status":"normal"', None, ["body:malformed"]),
    ("", None, ["body:malformed"]),
    (None, None, ["body:malformed"]),
    ("42", None, ["body:malformed"]),
    ('"fault"', None, ["body:malformed"]),
    ("null", None, ["body:malformed"]),
    ('["fault"]', None, ["body:malformed"]),
    # Near-JSON made up for the test: single quotes, text after the object, a raw tab, a repeated inner member.
    ("{'status':'fault'}", None, ["body:malformed"]),
    ('{"status":"fault"} trailing', None, ["body:malformed"]),
    ('{"status":"fault"}]', None, ["body:malformed"]),
    ('{"status":"fault"},"x"', None, ["body:malformed"]),
    ('{"status":"fault"}{}', None, ["body:malformed"]),
    ('{"status":"a\tb"}', None, ["body:malformed"]),
    ('{"status":{"a":1,"a":2}}', None, ["status:type"]),
    ('{"status":[{"a":1,"a":2}]}', None, ["status:type"]),
]


@pytest.mark.parametrize("body,status,errors", PATCH_CASES)
def test_patch_body(spark, body, status, errors):
    df = spark.createDataFrame([(1, body)], "seq bigint, body string")
    row = validate_patches(df).first()
    assert (row.status, row.errors) == (status, errors)


def _body(**members) -> str:
    import json

    return json.dumps(members)


FULL = {
    "item_id": "a1",
    "name": "pump",
    "image": "https://example.com/a1.jpg",
    "status": "normal",
    "created_at": "2024-01-01 08:00:00",
    "updated_at": "2024-01-02 09:30:00",
}


def test_create_bodies(spark):
    without_id = {k: v for k, v in FULL.items() if k != "item_id"}
    without_name = {k: v for k, v in FULL.items() if k != "name"}
    cases = [
        (1, _body(**without_id)),
        (2, _body(**without_name)),
        (3, _body(**{**FULL, "name": None})),
        (4, _body(**{**FULL, "name": 7})),
        (5, _body(**{**FULL, "name": {"a": 1}})),
        (6, _body(**{**FULL, "extra": 1})),
        (7, _body(**FULL)[:-1]),
        (8, _body(**{**FULL, "name": True})),
        (9, _body(**{**FULL, "item_id": None, "image": [1], "status": None})),
        (10, '{"name":"a","name":"b","image":"i","status":"s","created_at":"c","updated_at":"u"}'),
        (11, _body(**{**FULL, "item_id": 12})),
        (12, _body(**FULL).replace('"pump"', '{"a":1,"a":2}')),
        (13, _body(**FULL) + " x"),
    ]
    df = spark.createDataFrame(cases, "seq bigint, body string")
    got = {r.seq: r for r in validate_items(df).collect()}
    assert got[1].errors == [] and got[1].item_id is None and got[1].name == "pump"
    assert got[2].errors == ["name:missing"] and got[2].image is None
    assert got[3].errors == ["name:null"]
    assert got[4].errors == [] and got[4].name == "7"
    assert got[5].errors == ["name:type"]
    assert got[6].errors == [] and got[6].item_id == "a1"
    assert got[7].errors == ["body:malformed"]
    assert got[8].errors == [] and got[8].name == "True"
    assert got[9].errors == ["image:type", "status:null", "item_id:null"]
    assert got[10].errors == [] and got[10].name == "b"
    assert got[11].errors == [] and got[11].item_id == "12"
    assert got[12].errors == ["name:type"]
    assert got[13].errors == ["body:malformed"]

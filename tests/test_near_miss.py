"""Mistyped keys and the stored keys they may stand for."""

from __future__ import annotations

import pytest

from itemflow.functions.keys import plain_key
from itemflow.operators.near_miss import near_miss_keys


@pytest.mark.parametrize(
    "key, plain",
    [("007", "7"), ("00", "0"), ("0", "0"), ("0a", "0a"), ("a007", "a007"), (" \t\r\n\u200bPump-1\u200b ", "pump-1"),
     ("ÉCLUSE", "écluse"), ("\u200b 0012 x", "12 x"), ("", ""), ("\u00a07", "\u00a07"), ("-07", "-07"), ("0\u0663", "0\u0663")],
)
def test_plain_form(spark, key, plain):
    assert spark.createDataFrame([(key,)], "k string").select(plain_key("k").alias("p")).first().p == plain


def test_many_stored_keys_alike_give_one_row(spark):
    items = spark.createDataFrame([(f"{'0' * n}5",) for n in range(1, 300)] + [("A",), ("b",)], "item_id string")
    patches = spark.createDataFrame([("5",)] * 7 + [("a",), ("zz",)], "item_id string")
    lookups = spark.createDataFrame([("5",), (" B",), ("5 ",)], "item_id string")
    found = near_miss_keys(items, {"patches": patches, "lookups": lookups})
    assert found.columns == ["item_id", "stored_id", "candidates", "patches", "lookups"]
    first = "0" * 299 + "5"
    assert {tuple(r) for r in found.collect()} == {
        ("5", first, 299, 7, 1), ("5 ", first, 299, 0, 1), ("a", "A", 1, 1, 0), (" B", "b", 1, 0, 1)
    }

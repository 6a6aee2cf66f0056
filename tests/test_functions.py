"""Column functions: stamps, status codes, labels and generated ids."""

from __future__ import annotations

import datetime as dt
import re

from itemflow.functions import item_label, local_stamp, local_stamp_from_instant, status_code


def test_stamp_cuts_fraction_and_crosses_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 16, 0, 0, 999000),)], "ts timestamp_ntz")
    assert df.select(local_stamp("ts")).first()[0] == "2024-01-01 00:00:00"


def test_stamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 18, 30, 0),)], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(local_stamp("ts")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_stamp_of_instant_is_zone_free(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-03-09 18:30:00.5 UTC' AS ts")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(local_stamp_from_instant("ts")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_status_code_matches_exactly(spark):
    rows = [("undetermined",), ("normal",), ("fault",), ("Fault",), (" normal",), ("",), (None,), ("retired",)]
    df = spark.createDataFrame(rows, "status string")
    assert [r[0] for r in df.select(status_code("status")).collect()] == [1, 2, 3, None, None, None, None, None]


def test_label_keeps_text_and_prints_none(spark):
    df = spark.createDataFrame([("01 ", " Pumpe Süd"), ("7", None)], "item_id string, name string")
    got = [r[0] for r in df.select(item_label()).collect()]
    assert got == ["item_id:01 , name: Pumpe Süd", "item_id:7, name:None"]

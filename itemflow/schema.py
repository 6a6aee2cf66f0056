"""Schemas of the stored asset table and of the request tables around it."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "item_id"

# Stored column order of an asset row.
ITEM_COLUMNS = ("item_id", "name", "image", "status", "created_at", "updated_at")

# Field order of the public response shape.
ITEM_OUT_COLUMNS = ("name", "image", "status", "created_at", "updated_at", "item_id")

# Value columns, the ones a create body or a put request must carry.
VALUE_COLUMNS = ("name", "image", "status", "created_at", "updated_at")

ITEM_SCHEMA = StructType([StructField(c, StringType(), True) for c in ITEM_COLUMNS])

# Status names and their state codes.
STATUS_CODES = {"undetermined": 1, "normal": 2, "fault": 3}

# Status a row gets when it has none.
DEFAULT_STATUS = "undetermined"

PATCH_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("item_id", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

LOOKUP_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("item_id", StringType(), True),
        StructField("q", StringType(), True),
    ]
)

BODY_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("body", StringType(), True),
    ]
)

LOAD_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("loaded_at", TimestampNTZType(), True),
        StructField("content", StringType(), True),
    ]
)

LIST_CALL_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("created_at", StringType(), True),
        StructField("updated_at", StringType(), True),
    ]
)

STATE_SCHEMA = StructType(
    [StructField("state", StringType(), True), StructField("code", IntegerType(), True)]
)

TABLE_SCHEMAS = {
    "assets": ITEM_SCHEMA,
    "status_patches": PATCH_SCHEMA,
    "key_lookups": LOOKUP_SCHEMA,
    "asset_bodies": BODY_SCHEMA,
    "bulk_loads": LOAD_SCHEMA,
    "list_calls": LIST_CALL_SCHEMA,
    "asset_states": STATE_SCHEMA,
}

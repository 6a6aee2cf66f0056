"""Reading members of JSON request bodies the way the request schema would.

A member is parsed as a ``variant`` by ``from_json``, which keeps the last
value of a repeated member and leaves an absent member SQL null, while a JSON
null becomes a variant null. Strings are taken exactly, integers become their
decimal text and booleans ``True``/``False``; objects and arrays are rejected.

Spark's JSON functions stop reading where the first value ends and take single
quotes for double ones. Here a text is read as the first element of an array
whose last one is a random word, which only comes out right if the text is one
whole JSON value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


STRICT = {"allowSingleQuotes": "false"}

# One for each process, so that equal plans stay equal and no text can foresee it.
END_MARK = uuid.uuid4().hex


def json_object_ok(body: Column) -> Column:
    """True when the text is a JSON object and nothing else (null, empty, truncated or non-objects fail)."""
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')), "array<string>", STRICT)
    ends = F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == END_MARK), F.lit(False))
    return F.json_object_keys(body).isNotNull() & ends


def from_json_document(text: Column, schema: str) -> Column:
    """The text read as the map type ``schema``, or null unless it is one whole JSON object of that form."""
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":null}}]')), f"array<{schema}>", STRICT)
    ends = (F.size(parts) == 2) & F.map_contains_key(F.get(parts, F.lit(1)), F.lit(END_MARK))
    return F.when(ends, F.get(parts, F.lit(0)))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_field_errors(field: str, value: Column, body: Column, required: bool = True) -> Column:
    """Error code of one member parsed from ``body``, or null when the member is acceptable."""
    kind = _kind(value)
    missing = F.lit(f"{field}:missing") if required else F.lit(None).cast("string")
    # An object that repeats a member of its own can't become a variant, but it is there.
    unread = F.get_json_object(body, f"$.{field}").isNotNull()
    return (
        F.when(value.isNull(), F.when(unread, F.lit(f"{field}:type")).otherwise(missing))
        .when(F.is_variant_null(value), F.lit(f"{field}:null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(f"{field}:type"))
    )


def json_field_text(value: Column) -> Column:
    """Text of an accepted scalar member: strings exact, numbers as text, booleans capitalised."""
    text = F.variant_get(value, "$", "string")
    return F.when(_kind(value) == "BOOLEAN", F.initcap(text)).otherwise(text)

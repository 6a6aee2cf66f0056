"""Validating request bodies into typed rows plus an ``errors`` array.

The rules follow the endpoints' request schemas: required members, an
optional id, extra members ignored, and a body that is not a JSON object
rejected as a whole. Nothing is stored here; callers filter on
``size(errors) == 0`` to keep accepted rows and route the rest to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.json_values import STRICT, json_field_errors, json_field_text, json_object_ok
from itemflow.schema import VALUE_COLUMNS

MALFORMED = "body:malformed"

# Members of a create body, in the order their errors are listed.
BODY_FIELDS = (*VALUE_COLUMNS, "item_id")
OPTIONAL_FIELDS = ("item_id",)


def _parse(body: Column, fields: tuple[str, ...]) -> Column:
    return F.from_json(body, ", ".join(f"`{f}` VARIANT" for f in fields), STRICT)


def _errors(body: Column, parsed: Column, fields: tuple[str, ...]) -> Column:
    field_errors = F.array_compact(
        F.array(*[json_field_errors(f, parsed[f], body, f not in OPTIONAL_FIELDS) for f in fields])
    )
    return F.when(json_object_ok(body), field_errors).otherwise(F.array(F.lit(MALFORMED)))


def validate_patches(patches: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` and ``errors`` to patch requests; ``status`` is null exactly when rejected.

    Errors: ``status:missing``, ``status:null``, ``status:type`` or
    ``body:malformed``. Other columns pass through; the body is dropped.
    """
    parsed = patches.withColumn("_parsed", _parse(F.col(body), ("status",)))
    errors = _errors(F.col(body), F.col("_parsed"), ("status",))
    checked = parsed.withColumn("errors", errors)
    accepted = F.size("errors") == 0
    return checked.withColumn(
        "status", F.when(accepted, json_field_text(F.col("_parsed.status")))
    ).drop("_parsed", body)


def validate_items(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Parse create bodies into the six asset columns plus ``errors``.

    Errors are listed in the order name, image, status, created_at,
    updated_at, item_id; ``item_id`` may be absent but not null. Rejected rows
    have every value column null; accepted rows have all of them (item_id is
    null when the body gave none). Other columns, such as ``seq`` and ``ts``,
    pass through.
    """
    parsed = bodies.withColumn("_parsed", _parse(F.col(body), BODY_FIELDS))
    checked = parsed.withColumn("errors", _errors(F.col(body), F.col("_parsed"), BODY_FIELDS))
    accepted = F.size("errors") == 0
    values = {f: F.when(accepted, json_field_text(F.col(f"_parsed.{f}"))) for f in BODY_FIELDS}
    return checked.withColumns(values).drop("_parsed", body)


def keep_rows(df: DataFrame, keep) -> DataFrame:
    """Rows for which ``keep`` (a function of the row struct) holds, without a pushed-down Filter."""
    # Rows pass through a zero-or-one-row generator instead of a Filter: a
    # Filter would be pushed below the projection that parses the body and
    # parse every body once more for each reference to the parsed value.
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), keep)))


def accepted(df: DataFrame) -> DataFrame:
    """Rows whose ``errors`` array is empty; each body is parsed once."""
    return keep_rows(df, lambda r: F.size(r["errors"]) == 0)


def rejected(df: DataFrame) -> DataFrame:
    """Rows with at least one error; each body is parsed once."""
    return keep_rows(df, lambda r: F.size(r["errors"]) > 0)

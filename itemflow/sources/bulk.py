"""Bulk-load documents: table name -> list of write requests with type-tagged values.

A document looks like::

    {"asset-table": [{"PutRequest": {"Item": {"item_id": {"S": "a1"}, ...}}}, ...]}

``read_put_requests`` flattens documents to one row per request, unwraps the
``S`` tag of every known attribute and lists what cannot be loaded in an
``errors`` array instead of silently reading it as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.json_values import from_json_document
from itemflow.schema import ITEM_COLUMNS, LOAD_SCHEMA
from itemflow.sources.tables import batch_limit

# Name of the main asset table in load documents.
PUT_TABLE = "asset-table"

# The request member that stores a row, and the one tag we load.
PUT_REQUEST = "PutRequest"
STRING_TAG = "S"

REQUEST_SCHEMA = "map<string, struct<Item: map<string, map<string, string>>>>"
DOCUMENT_SCHEMA = f"map<string, array<{REQUEST_SCHEMA}>>"


def _relative_name(path: Column, folder: str) -> Column:
    root = folder.rstrip("/") + "/"
    return F.when(path.contains(root), F.substring_index(path, root, -1)).otherwise(path)


def read_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load documents in a folder tree, one row per file read whole."""
    raw = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True).select("value", "_metadata")
    return raw.select(
        _relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("value").alias("content"),
    )


def read_load_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load documents as files arrive in a folder, one row per file read whole."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    raw = reader.options(**batch_limit(max_files_per_trigger)).load(folder).select("value", "_metadata")
    return raw.select(
        _relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("value").alias("content"),
    )


def read_put_requests(loads: DataFrame, table: str | None = None, dedupe: bool = True) -> DataFrame:
    """One row per (file_name, table_name, position) of every request in every document.

    ``request`` is the request's member name. A ``PutRequest`` gives the text
    inside each attribute's ``S`` tag (null when absent); ``errors`` lists
    ``request:<name>`` for other requests, ``item_id:missing`` for a put
    without a key and ``<attribute>:tag`` for each attribute, in document
    order, tagged other than ``S``. A document that is not an object of lists
    gives one row with ``["document:malformed"]``. Repeated identical files
    count once when ``dedupe`` is set; a stream deduplicates per batch instead.
    """
    files = loads.select("file_name", "content")
    if dedupe:
        files = files.dropDuplicates(["file_name"])
    doc = F.col("doc")
    # A document that can't be loaded goes on as one request without a table.
    unloadable = F.array(
        F.struct(F.lit(None).cast("string").alias("key"), F.array(F.lit(None).cast(REQUEST_SCHEMA)).alias("value"))
    )
    lists = F.when(~F.exists(F.map_values(doc), F.isnull), F.map_entries(doc)).otherwise(unloadable)
    tables = files.select("file_name", from_json_document(F.col("content"), DOCUMENT_SCHEMA).alias("doc")).select(
        "file_name", F.inline(lists).alias("table_name", "requests")
    )
    malformed = F.col("table_name").isNull()
    if table is not None:
        tables = tables.where((F.col("table_name") == table) | malformed)
    requests = tables.select(
        "file_name", "table_name", F.posexplode("requests").alias("position", "req")
    ).select(
        "file_name",
        "table_name",
        F.when(~malformed, F.col("position").cast("long")).alias("position"),
        F.get(F.map_keys("req"), F.lit(0)).alias("request"),
        F.col("req").getItem(PUT_REQUEST).getField("Item").alias("item"),
    )

    is_put = F.col("request") == F.lit(PUT_REQUEST)

    def tag_ok(tags: Column) -> Column:
        return (F.size(tags) == 1) & (F.get(F.map_keys(tags), F.lit(0)) == F.lit(STRING_TAG))

    def value(name: str) -> Column:
        tags = F.col("item").getItem(name)
        return F.when(is_put & tag_ok(tags), tags.getItem(STRING_TAG))

    tag_errors = F.transform(
        F.filter(F.map_entries("item"), lambda e: ~tag_ok(e["value"])),
        lambda e: F.concat(e["key"], F.lit(":tag")),
    )
    errors = F.when(malformed, F.array(F.lit("document:malformed"))).when(
        is_put,
        F.array_compact(
            F.concat(
                F.array(
                    F.when(~F.coalesce(F.map_contains_key("item", F.lit("item_id")), F.lit(False)),
                           F.lit("item_id:missing"))
                ),
                F.coalesce(tag_errors, F.array().cast("array<string>")),
            )
        ),
    ).otherwise(F.array(F.concat(F.lit("request:"), F.coalesce(F.col("request"), F.lit("")))))

    return requests.select(
        "file_name",
        "table_name",
        "position",
        "request",
        *[value(c).alias(c) for c in ITEM_COLUMNS],
        errors.alias("errors"),
    )


__all__ = ["LOAD_SCHEMA", "PUT_TABLE", "read_load_files", "read_load_stream", "read_put_requests"]

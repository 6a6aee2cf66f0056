"""JSON output: one object per asset, and paged list-response documents.

Members come in response order and a null is written as JSON null rather
than left out. ``to_json`` runs inside the JVM, so no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.schema import ITEM_COLUMNS, ITEM_OUT_COLUMNS, KEY
from itemflow.sinks.snapshot import path_exists
from itemflow.sources.bulk import PUT_REQUEST, PUT_TABLE, STRING_TAG

JSON_OPTIONS = {"ignoreNullFields": "false"}

PAGE_SIZE = 1000

# The most write requests that a key-value store takes in one call.
LOAD_REQUESTS = 25


def to_json_records(df: DataFrame, key: str = KEY) -> DataFrame:
    """``item_id, record``: each row as one JSON object in response order."""
    return df.select(key, F.to_json(F.struct(*ITEM_OUT_COLUMNS), JSON_OPTIONS).alias("record"))


def write_json_records(df: DataFrame, path: str) -> str:
    """Write each row as one JSON line in response order, nulls kept, to a new folder."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"refusing to write over existing path {path}")
    df.select(*ITEM_OUT_COLUMNS).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def to_json_pages(positioned: DataFrame, page_size: int = PAGE_SIZE, pos: str = "pos") -> DataFrame:
    """``page, doc``: ``{"data": [...]}`` documents of ``page_size`` rows in ``pos`` order.

    Each page is one group of at most ``page_size`` rows, so no task ever
    holds more than a page. An empty input still gives page 1 with an empty
    ``data`` list.
    """
    rows = positioned.select(
        ((F.col(pos) - 1) / page_size).cast("long").alias("_page0"),
        F.struct(F.col(pos).alias("p"), F.struct(*ITEM_OUT_COLUMNS).alias("r")).alias("_e"),
    )
    pages = rows.groupBy("_page0").agg(F.sort_array(F.collect_list("_e")).alias("_rows"))
    docs = pages.select(
        (F.col("_page0") + 1).alias("page"),
        F.to_json(F.struct(F.transform("_rows", lambda e: e["r"]).alias("data")), JSON_OPTIONS).alias("doc"),
    )
    spark = positioned.sparkSession
    empty = spark.range(1).select(
        F.lit(1).cast("long").alias("page"), F.lit('{"data":[]}').alias("doc")
    ).join(docs.select("page"), "page", "left_anti")
    return docs.unionByName(empty)


def to_load_documents(positioned: DataFrame, requests: int = LOAD_REQUESTS, pos: str = "pos") -> DataFrame:
    """``doc, content``: bulk-load documents of up to ``requests`` rows each in ``pos`` order, numbered from 1.

    They give back the same rows when read as write requests. A null is left
    out of its row. An empty input gives no document.
    """
    values = [F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias(STRING_TAG))).alias(c) for c in ITEM_COLUMNS]
    request = F.struct(F.struct(F.struct(*values).alias("Item")).alias(PUT_REQUEST))
    rows = positioned.select(
        (F.floor((F.col(pos) - 1) / requests) + 1).alias("doc"), F.struct(F.col(pos).alias("p"), request.alias("r")).alias("_e")
    )
    documents = rows.groupBy("doc").agg(F.sort_array(F.collect_list("_e")).alias("_rows"))
    puts = F.transform("_rows", lambda e: e["r"])
    return documents.select("doc", F.to_json(F.struct(puts.alias(PUT_TABLE))).alias("content"))

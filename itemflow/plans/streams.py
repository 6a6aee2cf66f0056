"""Streaming jobs: each request table read as a file stream, processed to the end, folded.

A job keeps its progress and logs in ``work_dir`` and resumes from there when it
is called with the same folder again. Without one, each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemflow.schema import ITEM_COLUMNS
from itemflow.session import new_run_dir
from itemflow.sinks.batches import read_batches
from itemflow.sinks.snapshot import write_snapshot
from itemflow.sources.tables import read_stream_table, read_table
from itemflow.streaming.bodies import fold_body_log, stream_asset_bodies
from itemflow.streaming.bulk import fold_put_log, logged_puts, stream_bulk_loads
from itemflow.streaming.lookups import stream_key_lookups
from itemflow.streaming.patches import current_items, stream_patch_outcomes, stream_status_patches

OUTCOME_COLUMNS = ("seq", "item_id", "outcome", "status", "updated_at")


def run_stream_status_patches(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the patches into a patch log, then fold it into a new snapshot."""
    run = work_dir or new_run_dir(spark, "stream_status_patches")
    stream_status_patches(read_stream_table(spark, data_dir, "status_patches"), f"{run}/log", f"{run}/checkpoint")
    current = current_items(spark, read_table(spark, data_dir, "assets"), f"{run}/log")
    return write_snapshot(current, f"{new_run_dir(spark, 'stream_status_patches')}/snapshot")


def run_stream_patch_outcomes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the patches and answer each once; returns all answers written."""
    run = work_dir or new_run_dir(spark, "stream_patch_outcomes")
    assets = read_table(spark, data_dir, "assets")
    stream_patch_outcomes(
        read_stream_table(spark, data_dir, "status_patches"), assets, f"{run}/outcomes", f"{run}/checkpoint"
    )
    outcomes = read_batches(spark, f"{run}/outcomes")
    if outcomes is None:
        outcomes = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'seq' else 'string'}" for c in OUTCOME_COLUMNS))
    return outcomes.select(*OUTCOME_COLUMNS)


def run_stream_key_lookups(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the lookups and answer each once; returns the answers of found keys."""
    run = work_dir or new_run_dir(spark, "stream_key_lookups")
    assets = read_table(spark, data_dir, "assets")
    stream_key_lookups(
        read_stream_table(spark, data_dir, "key_lookups"), assets, f"{run}/answers", f"{run}/missing",
        f"{run}/checkpoint",
    )
    answers = read_batches(spark, f"{run}/answers")
    if answers is None:
        return spark.createDataFrame([], "seq bigint, " + ", ".join(f"{c} string" for c in ITEM_COLUMNS))
    return answers.select("seq", *ITEM_COLUMNS)


def run_stream_asset_bodies(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the create bodies through checked ingest, then fold the saves into a new snapshot."""
    run = work_dir or new_run_dir(spark, "stream_asset_bodies")
    stream_asset_bodies(read_stream_table(spark, data_dir, "asset_bodies"), run)
    current = fold_body_log(read_table(spark, data_dir, "assets"), read_batches(spark, f"{run}/saves"))
    return write_snapshot(current, f"{new_run_dir(spark, 'stream_asset_bodies')}/snapshot")


def run_stream_bulk_loads(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the load documents, then fold the logged puts into a new snapshot."""
    run = work_dir or new_run_dir(spark, "stream_bulk_loads")
    stream_bulk_loads(read_stream_table(spark, data_dir, "bulk_loads"), run)
    current = fold_put_log(read_table(spark, data_dir, "assets"), logged_puts(spark, run))
    return write_snapshot(current, f"{new_run_dir(spark, 'stream_bulk_loads')}/snapshot")

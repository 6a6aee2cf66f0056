"""Bulk-load documents as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.upsert import put_items
from itemflow.schema import ITEM_COLUMNS
from itemflow.sinks.batches import name_block, read_batches, unseen, write_batch
from itemflow.sources.bulk import PUT_TABLE, read_put_requests
from itemflow.streaming.sinks import run_batches


def stream_bulk_loads(load_stream: DataFrame, work_dir: str, available_now: bool = True):
    """Flatten each arriving document and log all of its requests, flagged ones and bad files included.

    A batch is written once, so a stop leaves it logged whole or not at all. A
    file already logged is skipped, so copies and replays add nothing.
    ``logged_puts`` and ``flagged_requests`` read the log.
    """
    log_path = f"{work_dir}/requests"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_name", "content").dropDuplicates(["file_name"])
        fresh = unseen(files, [log_path], "file_name", name_block("file_name"))
        write_batch(read_put_requests(fresh, dedupe=False), log_path, batch_id, name_block("file_name"))

    return run_batches(load_stream, handle, f"{work_dir}/checkpoint", available_now, None)


def logged_puts(spark: SparkSession, work_dir: str, table: str = PUT_TABLE) -> DataFrame | None:
    """The valid put requests for ``table`` logged so far; None before the first batch."""
    log = read_batches(spark, f"{work_dir}/requests")
    return None if log is None else log.where((F.col("table_name") == table) & (F.size("errors") == 0))


def flagged_requests(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The logged requests of any table, and files, that cannot be loaded; None before the first batch."""
    log = read_batches(spark, f"{work_dir}/requests")
    return None if log is None else log.where(F.size("errors") > 0)


def fold_put_log(items: DataFrame, log: DataFrame | None) -> DataFrame:
    """The snapshot with the logged puts applied; the greatest (file_name, position) wins."""
    if log is None:
        return items.select(*ITEM_COLUMNS)
    return put_items(items.select(*ITEM_COLUMNS), log.select(*ITEM_COLUMNS, "file_name", "position"),
                     F.struct("file_name", "position")).select(*ITEM_COLUMNS)

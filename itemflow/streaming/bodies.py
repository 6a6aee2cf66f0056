"""Create bodies as a stream: checked, given ids, logged, and folded into snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.ids import fill_item_id, new_salt
from itemflow.functions.stamps import local_stamp
from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.upsert import prepare_saves, put_items
from itemflow.operators.validate import accepted, rejected, validate_items
from itemflow.schema import ITEM_COLUMNS, KEY
from itemflow.sinks.batches import read_batches, seq_block, unseen, write_batch
from itemflow.streaming.sinks import run_batches


def run_salt(spark: SparkSession, work_dir: str) -> str:
    """The id salt of a streaming run, made on its first start and read back on restarts."""
    path = f"{work_dir}/salt"
    write_batch(spark.createDataFrame([(new_salt(),)], "salt string").coalesce(1), path, 0)
    return read_batches(spark, path).first().salt


def stream_asset_bodies(body_stream: DataFrame, work_dir: str, available_now: bool = True):
    """Check create bodies as they arrive; log accepted saves, quarantine the rest.

    Ids come from the run's salt and each body's ``seq``, so a replayed batch
    or a restart gives a body the same id again. ``fold_body_log`` puts the
    logged saves onto a snapshot.
    """
    spark = body_stream.sparkSession
    salt = run_salt(spark, work_dir)
    log_path, quarantine_path = f"{work_dir}/saves", f"{work_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(dedupe_deliveries(batch), [log_path, quarantine_path], "seq", seq_block())
        checked = validate_items(fresh).persist()
        try:
            rows = accepted(checked).withColumn(KEY, fill_item_id(KEY, salt, "seq"))
            prepared = prepare_saves(rows, local_stamp("ts")).persist()
            saves = prepared.where(F.size("rules") == 0).select("seq", *ITEM_COLUMNS)
            write_batch(saves, log_path, batch_id, seq_block())
            quarantined = rejected(checked).select("seq", "ts", "errors").unionByName(
                prepared.where(F.size("rules") > 0).select("seq", "ts", F.col("rules").alias("errors"))
            )
            write_batch(quarantined, quarantine_path, batch_id, seq_block())
            prepared.unpersist()
        finally:
            checked.unpersist()

    return run_batches(body_stream, handle, f"{work_dir}/checkpoint", available_now, None)


def fold_body_log(items: DataFrame, log: DataFrame | None) -> DataFrame:
    """The snapshot with the logged saves upserted; the greatest ``seq`` wins per key."""
    if log is None:
        return items.select(*ITEM_COLUMNS)
    return put_items(items.select(*ITEM_COLUMNS), log, "seq").select(*ITEM_COLUMNS)

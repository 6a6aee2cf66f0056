"""Status patches as a stream: a compact patch log and per-request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.patches import apply_patches, latest_patches, patch_outcomes, valid_patches
from itemflow.schema import ITEM_COLUMNS
from itemflow.sinks.batches import read_batches, seq_block, unseen, write_batch
from itemflow.streaming.sinks import run_batches


def stream_status_patches(patch_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Write each micro-batch's winning valid patch per key to the patch log.

    The log holds at most one row per key per batch. Folding it with
    ``fold_patch_log`` gives the same table as applying every patch at once,
    for any split into batches, late rows, copies and replays, because the
    greatest ``seq`` wins in every case. Late rows need no watermark or state.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_patches(valid_patches(batch)), log_path, batch_id)

    return run_batches(patch_stream, handle, checkpoint, available_now, None)


def fold_patch_log(items: DataFrame, log: DataFrame | None) -> DataFrame:
    """The current table: the snapshot with the winning patch of the log applied per key."""
    if log is None:
        return items.select(*ITEM_COLUMNS)
    return apply_patches(items, latest_patches(log.select("seq", "ts", "item_id", "status"))).select(*ITEM_COLUMNS)


def current_items(spark: SparkSession, items: DataFrame, log_path: str) -> DataFrame:
    """The snapshot folded with whatever the patch log holds so far."""
    return fold_patch_log(items, read_batches(spark, log_path))


def stream_patch_outcomes(
    patch_stream: DataFrame, items: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
):
    """Answer each patch request once with ``applied``, ``not_found`` or ``invalid``.

    A seq already answered by an earlier batch, a copy or a replay is skipped,
    so the union of all outputs has one row per seq.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(dedupe_deliveries(batch), [out_path], "seq", seq_block())
        write_batch(patch_outcomes(items, fresh), out_path, batch_id, seq_block())

    return run_batches(patch_stream, handle, checkpoint, available_now, None)

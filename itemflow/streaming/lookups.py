"""Lookup requests as a stream, answered against a fixed snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.lookup import mark_known
from itemflow.schema import ITEM_COLUMNS, KEY
from itemflow.sinks.batches import seq_block, unseen, write_batch
from itemflow.streaming.sinks import run_batches

VALUE_COLUMNS = tuple(c for c in ITEM_COLUMNS if c != KEY)


def stream_key_lookups(
    lookup_stream: DataFrame,
    items: DataFrame,
    answers_path: str,
    missing_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Answer each lookup once: found keys to ``answers_path``, unknown keys to ``missing_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(dedupe_deliveries(batch), [answers_path, missing_path], "seq", seq_block())
        marked = mark_known(items, fresh.select("seq", "ts", KEY), carry=VALUE_COLUMNS).persist()
        try:
            found = marked.where("known").select("seq", KEY, *[marked[f"_stored_{c}"].alias(c) for c in VALUE_COLUMNS])
            write_batch(found, answers_path, batch_id, seq_block())
            write_batch(marked.where("not known").select("seq", KEY), missing_path, batch_id, seq_block())
        finally:
            marked.unpersist()

    return run_batches(lookup_stream, handle, checkpoint, available_now, None)

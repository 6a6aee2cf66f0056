"""Jobs that keep the stored table and its log of patches compact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemflow.session import new_run_dir
from itemflow.sinks.store import AssetStore
from itemflow.sources.tables import read_table


def run_snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the patch log into the next snapshot and tell what became of each log row, so the log stops growing.

    The tables go into a new store, which then holds the next snapshot and an
    empty log.
    """
    store = AssetStore(spark, new_run_dir(spark, "snapshot_compaction"))
    store.create(read_table(spark, data_dir, "assets"))
    store.deliver(read_table(spark, data_dir, "status_patches"))
    return store.compact().select("seq", "item_id", "fate", "status", "updated_at")

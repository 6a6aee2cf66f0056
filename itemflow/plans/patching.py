"""Jobs over the stored snapshot and the status patch requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.stamps import local_stamp
from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.order import UPDATED_DESC, sort_items, top_items, with_position
from itemflow.operators.patches import (
    apply_patches,
    items_as_of,
    latest_patches,
    missing_patch_keys,
    patch_delta,
    patch_outcomes,
    status_history,
    valid_patches,
)
from itemflow.operators.validate import validate_patches
from itemflow.plans.clock import AS_OF
from itemflow.schema import ITEM_COLUMNS, KEY
from itemflow.session import new_run_dir
from itemflow.sinks.json import PAGE_SIZE, to_json_pages, to_load_documents
from itemflow.sinks.snapshot import write_new, write_snapshot
from itemflow.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "assets"), read_table(spark, data_dir, "status_patches")


def patched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan of the patched table, not stored."""
    assets, patches = _inputs(spark, data_dir)
    return apply_patches(assets, latest_patches(valid_patches(patches))).select(*ITEM_COLUMNS)


def run_dedupe_patch_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch requests with repeated deliveries dropped."""
    return dedupe_deliveries(read_table(spark, data_dir, "status_patches")).select("seq", "ts", KEY, "body")


def run_validate_patch_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patch request parsed into a status or a list of errors."""
    patches = dedupe_deliveries(read_table(spark, data_dir, "status_patches"))
    return validate_patches(patches).select("seq", "ts", KEY, "status", "errors")


def run_latest_patch_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning valid patch of every key, known or not."""
    return latest_patches(valid_patches(read_table(spark, data_dir, "status_patches")))


def run_patch_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all patches and store the result as a new snapshot; unknown keys are reported."""
    assets, patches = _inputs(spark, data_dir)
    run = new_run_dir(spark, "patch_assets")
    write_new(missing_patch_keys(assets, patches), f"{run}/unknown_keys")
    result = apply_patches(assets, latest_patches(valid_patches(patches))).select(*ITEM_COLUMNS)
    return write_snapshot(result, f"{run}/snapshot")


def run_patch_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the rows the patches rewrite."""
    assets, patches = _inputs(spark, data_dir)
    return patch_delta(assets, patches).select(*ITEM_COLUMNS)


def run_missing_patch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid patches whose key matches no stored asset."""
    return missing_patch_keys(*_inputs(spark, data_dir))


def run_patch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response to every patch request."""
    return patch_outcomes(*_inputs(spark, data_dir))


def run_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applied status change with the status it replaced."""
    return status_history(*_inputs(spark, data_dir))


def run_assets_as_of(spark: SparkSession, data_dir: str, t=AS_OF) -> DataFrame:
    """The table as it stood at instant ``t``."""
    assets, patches = _inputs(spark, data_dir)
    return items_as_of(assets, patches, t).select(*ITEM_COLUMNS)


def run_local_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patch's arrival time as the store's local stamp text."""
    patches = dedupe_deliveries(read_table(spark, data_dir, "status_patches"))
    return patches.select("seq", "ts", local_stamp("ts").alias("stamp"))


def run_latest_updated_after_patches(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Apply all patches, then the ``k`` most recently updated assets."""
    return top_items(patched_assets(spark, data_dir), UPDATED_DESC, k)


def run_patched_json_pages(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Apply all patches, then the newest-updated-first listing as paged JSON."""
    return to_json_pages(sort_items(patched_assets(spark, data_dir), UPDATED_DESC), page_size)


def run_export_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all patches, then write the table as bulk-load documents that the store can take back."""
    documents = to_load_documents(with_position(patched_assets(spark, data_dir), [F.col(KEY).asc()]))
    path = write_new(documents, f"{new_run_dir(spark, 'export_load_documents')}/documents")
    return spark.read.schema(documents.schema).parquet(path)

"""Jobs over the stored snapshot alone: scans, shapes, orders, JSON and table rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.labels import item_label
from itemflow.operators.constraints import check_constraints
from itemflow.operators.defaults import apply_defaults
from itemflow.operators.lookup import get_item
from itemflow.operators.order import (
    UPDATED_DESC,
    list_items,
    list_mode,
    project_items,
    sort_created_asc,
    sort_created_desc,
    sort_items,
    sort_updated_asc,
    sort_updated_desc,
)
from itemflow.operators.patches import update_status
from itemflow.operators.repair import repair_items, repairs
from itemflow.operators.skew import bounded_broadcast
from itemflow.plans.clock import RUN_NOW
from itemflow.schema import ITEM_COLUMNS
from itemflow.session import new_run_dir
from itemflow.sinks.json import PAGE_SIZE, to_json_pages, to_json_records, write_json_records
from itemflow.sinks.snapshot import write_items, write_new, write_snapshot
from itemflow.sources.tables import read_table


def _assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assets")


def run_scan_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored asset with the fixed six-column schema."""
    return _assets(spark, data_dir).select(*ITEM_COLUMNS)


def run_project_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets in the public response shape."""
    return project_items(_assets(spark, data_dir))


def run_get_asset(spark: SparkSession, data_dir: str, item_id: str = "1") -> DataFrame:
    """The stored asset with exactly the key ``item_id``."""
    return get_item(_assets(spark, data_dir), item_id).select(*ITEM_COLUMNS)


def run_sort_updated_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assets, least recently updated first, numbered."""
    return sort_updated_asc(_assets(spark, data_dir))


def run_sort_updated_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assets, most recently updated first, numbered."""
    return sort_updated_desc(_assets(spark, data_dir))


def run_sort_created_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assets, oldest first, numbered."""
    return sort_created_asc(_assets(spark, data_dir))


def run_sort_created_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assets, newest first, numbered."""
    return sort_created_desc(_assets(spark, data_dir))


def run_list_assets(
    spark: SparkSession, data_dir: str, updated_at: str | None = "", created_at: str | None = "ascend"
) -> DataFrame:
    """One list request: ordering chosen from the two sort parameters, public-shape rows."""
    return list_items(_assets(spark, data_dir), created_at=created_at, updated_at=updated_at)


def run_resolve_list_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordering each recorded list request gets from its raw parameters."""
    calls = read_table(spark, data_dir, "list_calls")
    return calls.select("seq", list_mode("updated_at", "created_at").alias("mode"))


def run_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset as one JSON object; also written as JSON lines to a new folder."""
    assets = _assets(spark, data_dir)
    write_json_records(assets, f"{new_run_dir(spark, 'json_records')}/records")
    return to_json_records(assets)


def run_json_pages(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The most-recently-updated-first listing as paged ``{"data": [...]}`` documents."""
    return to_json_pages(sort_items(_assets(spark, data_dir), UPDATED_DESC), page_size)


def run_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's status with its numeric state code from the state table."""
    states = read_table(spark, data_dir, "asset_states")
    # A few status names cover most rows, so a shuffle join on status would be
    # skewed; the state table is broadcast once its row count is checked.
    codes = bounded_broadcast(states.select(F.col("state").alias("status"), "code"))
    return _assets(spark, data_dir).select("item_id", "status").join(codes, "status", "left").select(
        "item_id", "status", F.col("code").cast("int").alias("code")
    )


def run_asset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short text label of each asset."""
    return _assets(spark, data_dir).select("item_id", item_label().alias("label"))


def run_apply_defaults(spark: SparkSession, data_dir: str, now=RUN_NOW) -> DataFrame:
    """Stored assets with the model defaults filled in."""
    return apply_defaults(_assets(spark, data_dir), now).select(*ITEM_COLUMNS)


def run_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken table rule of the stored assets."""
    return check_constraints(_assets(spark, data_dir))


def run_update_one_status(
    spark: SparkSession, data_dir: str, item_id: str = "1", status: str = "fault", now=RUN_NOW
) -> DataFrame:
    """The table after setting one asset's status and refreshing its stamp."""
    return update_status(_assets(spark, data_dir), item_id, status, now).select(*ITEM_COLUMNS)


def run_write_clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rule-keeping assets as a key-ordered snapshot; failing rows go to quarantine."""
    run = new_run_dir(spark, "write_clean_snapshot")
    return write_items(_assets(spark, data_dir), f"{run}/snapshot", quarantine=f"{run}/quarantine")


def run_repair_stored_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dirty stamps and status names of stored assets, so that listings sort by time and states count rightly.

    Each changed value is reported with its old text beside the new snapshot.
    """
    assets = _assets(spark, data_dir)
    run = new_run_dir(spark, "repair_stored_assets")
    write_new(repairs(assets), f"{run}/repairs")
    return write_snapshot(repair_items(assets), f"{run}/snapshot")

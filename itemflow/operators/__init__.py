"""Operators from DataFrames to DataFrames: validation, rules, lookups, patches, upserts, orders."""

from itemflow.operators.asof import latest_patch_as_of
from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.defaults import apply_defaults, now_stamp
from itemflow.operators.lookup import get_item, get_items, mark_known, missing_keys
from itemflow.operators.order import (
    list_items,
    list_mode,
    project_items,
    resolve_mode,
    sort_created_asc,
    sort_created_desc,
    sort_items,
    sort_updated_asc,
    sort_updated_desc,
    top_items,
    with_position,
)
from itemflow.operators.patches import (
    apply_patches,
    items_as_of,
    latest_patches,
    missing_patch_keys,
    patch_delta,
    patch_items,
    patch_outcomes,
    status_history,
    update_status,
    valid_patches,
)
from itemflow.operators.skew import hot_keys, salted_join
from itemflow.operators.validate import accepted, rejected, validate_items, validate_patches

__all__ = [
    "accepted",
    "apply_defaults",
    "apply_patches",
    "dedupe_deliveries",
    "get_item",
    "get_items",
    "hot_keys",
    "items_as_of",
    "latest_patch_as_of",
    "latest_patches",
    "list_items",
    "list_mode",
    "mark_known",
    "missing_keys",
    "missing_patch_keys",
    "now_stamp",
    "patch_delta",
    "patch_items",
    "patch_outcomes",
    "project_items",
    "rejected",
    "resolve_mode",
    "salted_join",
    "sort_created_asc",
    "sort_created_desc",
    "sort_items",
    "sort_updated_asc",
    "sort_updated_desc",
    "status_history",
    "top_items",
    "update_status",
    "valid_patches",
    "validate_items",
    "validate_patches",
    "with_position",
]

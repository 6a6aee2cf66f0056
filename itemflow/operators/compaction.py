"""Folding a log of status patches into the table, and what became of each log row.

The folded table keeps ``folded_seq``, the greatest ``seq`` folded into each
row so far. A patch that is delivered late or once more can therefore be told
from a newer one after its log rows are gone, and never overrides the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.stamps import local_stamp
from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.patches import counted_keys, latest_patches, valid_patches
from itemflow.operators.skew import salted_join
from itemflow.operators.validate import validate_patches
from itemflow.schema import ITEM_COLUMNS, KEY

FOLDED_COLUMNS = (*ITEM_COLUMNS, "folded_seq", "prior_seq")


def unfolded(items: DataFrame) -> DataFrame:
    """A plain asset table as one that no patch was folded into yet."""
    none = F.lit(None).cast("long")
    return items.select(*ITEM_COLUMNS, none.alias("folded_seq"), none.alias("prior_seq"))


def fold_patches(table: DataFrame, patches: DataFrame) -> DataFrame:
    """The table after the newest valid patch of each key, unless one of the same or a greater ``seq`` is folded.

    ``prior_seq`` is what ``folded_seq`` was before.
    """
    latest = latest_patches(valid_patches(patches)).select(
        KEY, F.col("seq").alias("_seq"), F.col("status").alias("_status"), local_stamp("ts").alias("_stamp")
    )
    newer = F.col("_seq") > F.coalesce("folded_seq", F.col("_seq") - 1)

    def after(new: str, old: str) -> Column:
        return F.when(newer, F.col(new)).otherwise(F.col(old)).alias(old)

    return table.drop("prior_seq").join(latest, KEY, "left").select(
        KEY, "name", "image", after("_status", "status"), "created_at", after("_stamp", "updated_at"),
        after("_seq", "folded_seq"), F.col("folded_seq").alias("prior_seq"),
    )


def retired_patches(table: DataFrame, patches: DataFrame) -> DataFrame:
    """What became of each log row, given the table they were just folded into: one row per ``seq``.

    ``fate`` is ``invalid``, ``not_found`` (no such key), ``folded`` (the row
    now shows this patch) or ``superseded`` (a patch of the same or a greater
    ``seq`` won). ``status`` and ``updated_at`` are the row's current values.
    """
    checked = validate_patches(dedupe_deliveries(patches)).select("seq", KEY, (F.size("errors") == 0).alias("_valid"))
    rows = table.select(KEY, "status", "updated_at", "folded_seq", "prior_seq", F.lit(True).alias("_known"))
    won = (F.col("seq") == F.col("folded_seq")) & (F.col("seq") > F.coalesce("prior_seq", F.col("seq") - 1))
    fate = (
        F.when(~F.col("_valid"), "invalid")
        .when(F.col("_known").isNull(), "not_found")
        .when(won, "folded")
        .otherwise("superseded")
    )
    return salted_join(checked, rows, KEY, "left", counted=counted_keys(patches)).select("seq", KEY, fate.alias("fate"), "status", "updated_at")

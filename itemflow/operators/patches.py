"""Status patches: validation, the winning patch per key, and applying them.

A patch sets ``status`` and refreshes ``updated_at`` of an existing row. The
valid patch with the greatest ``seq`` wins, whatever its ``ts``; invalid
patches are dropped before choosing, so they never hide an earlier valid
one, and a patch to an unknown key inserts nothing. Taking the greatest
``seq`` is associative and idempotent, so the same result comes from any
split of the patches into batches, from repeated deliveries and from replays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.stamps import local_stamp
from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.lookup import mark_known, missing_keys
from itemflow.operators.validate import accepted, validate_patches
from itemflow.schema import ITEM_COLUMNS, KEY


def valid_patches(patches: DataFrame) -> DataFrame:
    """Accepted patches with their parsed status: ``seq, ts, item_id, status``."""
    return accepted(validate_patches(patches)).select("seq", "ts", KEY, "status")


def counted_keys(patches: DataFrame) -> DataFrame:
    """The key of every distinct request, valid or not, which takes no parsing to count."""
    return dedupe_deliveries(patches.select("seq", KEY))


def latest_patches(valid: DataFrame, key: str = KEY) -> DataFrame:
    """The winning valid patch of every key: ``item_id, seq, ts, status``.

    ``max_by`` aggregates map-side first, so a hot key leaves each task as a
    single row and copies of one delivery fold into it.
    """
    best = F.max_by(F.struct("seq", "ts", "status"), "seq")
    return valid.groupBy(key).agg(best.alias("_p")).select(key, "_p.seq", "_p.ts", "_p.status")


def apply_patches(items: DataFrame, latest: DataFrame, key: str = KEY, only_patched: bool = False) -> DataFrame:
    """The table after its winning patches: status set, ``updated_at`` stamped from ``ts``.

    Keys without a patch keep their row; patches to unknown keys add nothing.
    With ``only_patched`` the result holds just the rewritten rows.
    """
    p = latest.select(
        F.col(key), F.col("status").alias("_new_status"), local_stamp("ts").alias("_new_updated_at"),
        F.lit(True).alias("_patched"),
    )
    joined = items.join(p, key, "inner" if only_patched else "left")
    patched = F.coalesce(F.col("_patched"), F.lit(False))
    return joined.select(
        *[
            F.when(patched, F.col("_new_status")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(patched, F.col("_new_updated_at")).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in items.columns
        ]
    )


def patch_items(items: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply raw patch requests to the table: validate, pick winners, apply."""
    return apply_patches(items, latest_patches(valid_patches(patches)))


def patch_delta(items: DataFrame, patches: DataFrame, key: str = KEY) -> DataFrame:
    """Only the rows that applying the patches rewrites, in their patched form."""
    return apply_patches(items, latest_patches(valid_patches(patches)), key, only_patched=True)


def update_status(
    items: DataFrame, item_id: str, status: str, now: dt.datetime | str | Column, key: str = KEY
) -> DataFrame:
    """Set ``status`` and stamp ``updated_at`` of the one row whose key is ``item_id``.

    A missing key leaves the table unchanged; nothing is inserted.
    """
    from itemflow.operators.defaults import now_stamp

    hit = F.col(key) == F.lit(item_id)
    return items.withColumns(
        {
            "status": F.when(hit, F.lit(status)).otherwise(F.col("status")),
            "updated_at": F.when(hit, now_stamp(now)).otherwise(F.col("updated_at")),
        }
    )


def missing_patch_keys(items: DataFrame, patches: DataFrame, partitions: int | None = None) -> DataFrame:
    """Valid patches, one per seq, whose key matches no stored key."""
    valid = dedupe_deliveries(valid_patches(patches))
    return missing_keys(items, valid.select("seq", KEY), partitions=partitions, counted=counted_keys(patches)).select("seq", KEY)


def patch_outcomes(items: DataFrame, patches: DataFrame, partitions: int | None = None) -> DataFrame:
    """The response to each patch request, one row per seq.

    ``outcome`` is ``invalid``, ``not_found`` or ``applied``; applied rows carry
    the new status and stamp. A response depends on its own request and the
    stored keys only, never on other patches.
    """
    checked = validate_patches(dedupe_deliveries(patches))
    marked = mark_known(items, checked, partitions=partitions, counted=counted_keys(patches))
    valid = F.size("errors") == 0
    outcome = F.when(~valid, F.lit("invalid")).when(~F.col("known"), F.lit("not_found")).otherwise(F.lit("applied"))
    applied = outcome == "applied"
    return marked.select(
        "seq",
        KEY,
        outcome.alias("outcome"),
        F.when(applied, F.col("status")).alias("status"),
        F.when(applied, local_stamp("ts")).alias("updated_at"),
    )


def items_as_of(items: DataFrame, patches: DataFrame, t: dt.datetime | str) -> DataFrame:
    """The table as it stood at ``t``: only valid patches with ``ts`` before ``t`` count.

    The ``ts`` bound is a plain column filter, so it reaches the Parquet scan.
    """
    if isinstance(t, dt.datetime):
        t = t.strftime("%Y-%m-%d %H:%M:%S.%f")
    before = patches.where(F.col("ts") < F.lit(t).cast("timestamp_ntz"))
    return patch_items(items, before)


# Patches of one key whose seq falls in one block of this many seq values are
# ordered by one task; blocks are then chained per key through their last value.
SEQ_BLOCK = 1_000_000


def status_history(
    items: DataFrame, patches: DataFrame, seq_block: int = SEQ_BLOCK, partitions: int | None = None
) -> DataFrame:
    """Every applied patch with the status it replaced, one row per seq.

    ``prev_status`` is the stored status for a key's first applied patch and
    the previous applied patch's status after that. A hot key's patches are
    not ordered in one task: they are split into ``seq`` blocks, ordered per
    (key, block), and each block's first row takes the last status of the
    key's previous block from a small per-block table.
    """
    applied = (
        mark_known(items, dedupe_deliveries(valid_patches(patches)), partitions=partitions, carry=("status",),
                   counted=counted_keys(patches))
        .where(F.col("known"))
        .withColumn("_block", F.floor(F.col("seq") / F.lit(seq_block)))
    )
    in_block = Window.partitionBy(KEY, "_block").orderBy("seq")
    rows = applied.withColumn("_prev_in_block", F.lag("status").over(in_block))

    blocks = applied.groupBy(KEY, "_block").agg(
        F.max_by("status", "seq").alias("_last"), F.first("_stored_status").alias("_stored")
    )
    by_block = Window.partitionBy(KEY).orderBy("_block")
    chained = blocks.select(
        KEY, "_block", "_stored", F.lag("_last").over(by_block).alias("_prev_block_last")
    )
    joined = rows.join(chained, [KEY, "_block"], "inner")
    prev = F.when(F.col("_prev_in_block").isNotNull(), F.col("_prev_in_block")).when(
        F.col("_prev_block_last").isNotNull(), F.col("_prev_block_last")
    ).otherwise(F.col("_stored"))
    return joined.select(
        "seq", KEY, prev.alias("prev_status"), "status", local_stamp("ts").alias("updated_at")
    )


__all__ = [
    "ITEM_COLUMNS",
    "apply_patches",
    "items_as_of",
    "latest_patches",
    "missing_patch_keys",
    "patch_delta",
    "patch_items",
    "patch_outcomes",
    "status_history",
    "update_status",
    "valid_patches",
]

"""Ordered listings with a global position.

Sorting compares text by code point, which is Spark's default string order.
Ascending puts nulls first and descending puts them last; ties are broken by
ascending key in both directions, so every order is total on a keyed table.

``with_position`` numbers the rows of a global sort without moving them to
one task: the sort's range exchange spreads the rows over many partitions,
each partition counts its rows, a running sum over that small per-partition
table (one row per partition) gives each partition's offset, and each row's
position is its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.schema import ITEM_COLUMNS, ITEM_OUT_COLUMNS, KEY
from itemflow.session import shared_root

UPDATED_ASC = "updated_asc"
UPDATED_DESC = "updated_desc"
CREATED_ASC = "created_asc"
CREATED_DESC = "created_desc"
NO_ORDER = "none"

# The two accepted values of a sort parameter.
ASCEND = "ascend"
DESCEND = "descend"


def order_columns(mode: str, key: str = KEY) -> list[Column]:
    """Sort expressions of a list mode."""
    if mode == NO_ORDER:
        return []
    column = "updated_at" if mode.startswith("updated") else "created_at"
    main = F.col(column).asc_nulls_first() if mode.endswith("asc") else F.col(column).desc_nulls_last()
    return [main, F.col(key).asc_nulls_first()]


def with_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Rows in ``order`` with a 1-based ``pos``; without an order, in scan order.

    The sorted rows, tagged with their partition and index, are checkpointed
    to the shared checkpoint folder before counting. Counting and numbering
    then read the same stored partitions: two separate sorts of the input
    need not split it at the same bounds, and the stored copy also survives
    a lost executor.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order) if order else df
    tagged = (
        ordered.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of the sort: its size is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.select(
        (F.col("_offset") + index + 1).cast("long").alias(name), *[F.col(c) for c in df.columns]
    )


def sort_items(df: DataFrame, mode: str, key: str = KEY) -> DataFrame:
    """All rows in list ``mode`` with ``pos``, then the stored columns."""
    return with_position(df, order_columns(mode, key)).select("pos", *ITEM_COLUMNS)


def sort_updated_asc(df: DataFrame) -> DataFrame:
    """Least recently updated first."""
    return sort_items(df, UPDATED_ASC)


def sort_updated_desc(df: DataFrame) -> DataFrame:
    """Most recently updated first."""
    return sort_items(df, UPDATED_DESC)


def sort_created_asc(df: DataFrame) -> DataFrame:
    """Oldest first."""
    return sort_items(df, CREATED_ASC)


def sort_created_desc(df: DataFrame) -> DataFrame:
    """Newest first."""
    return sort_items(df, CREATED_DESC)


def list_mode(updated_at: Column | str, created_at: Column | str) -> Column:
    """The ordering the list endpoint applies for its two raw sort parameters.

    Values compare exactly. A non-empty ``updated_at`` decides alone: ``ascend``
    or ``descend`` sort by it and anything else means no sort. Otherwise
    ``created_at`` decides the same way.
    """
    updated_at = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    created_at = F.col(created_at) if isinstance(created_at, str) else created_at
    by_updated = F.coalesce(updated_at, F.lit("")) != ""
    return (
        F.when(by_updated & (updated_at == ASCEND), F.lit(UPDATED_ASC))
        .when(by_updated & (updated_at == DESCEND), F.lit(UPDATED_DESC))
        .when(by_updated, F.lit(NO_ORDER))
        .when(created_at == ASCEND, F.lit(CREATED_ASC))
        .when(created_at == DESCEND, F.lit(CREATED_DESC))
        .otherwise(F.lit(NO_ORDER))
    )


def resolve_mode(updated_at: str | None = None, created_at: str | None = None) -> str:
    """``list_mode`` for one request's parameters, while building a plan."""
    if updated_at:
        return {ASCEND: UPDATED_ASC, DESCEND: UPDATED_DESC}.get(updated_at, NO_ORDER)
    return {ASCEND: CREATED_ASC, DESCEND: CREATED_DESC}.get(created_at or "", NO_ORDER)


def list_items(df: DataFrame, created_at: str | None = None, updated_at: str | None = None) -> DataFrame:
    """Serve one list request: pick the ordering, then public-shape rows with ``pos``."""
    mode = resolve_mode(updated_at, created_at)
    return with_position(df, order_columns(mode)).select("pos", *ITEM_OUT_COLUMNS)


def project_items(df: DataFrame) -> DataFrame:
    """The six public fields in response order."""
    return df.select(*ITEM_OUT_COLUMNS)


def top_items(df: DataFrame, mode: str, k: int) -> DataFrame:
    """The first ``k`` rows of a list mode with ``pos``; planned as a take-ordered."""
    order = order_columns(mode)
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select("pos", *ITEM_COLUMNS)

"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemflow.session import new_run_dir

# Bytes of rows that Spark hands to a Python worker at once, where the session sets no limit.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Bound the memory of Arrow batches, which otherwise hold 10,000 texts of any length.

    This sets the session's limit unless it already has one. Results don't depend on it.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and return it read back."""
    limit_batches(df.sparkSession)
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of a data folder."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extended(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` with more columns after it, given as ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def packed(rows: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` as they are, and all others in one struct, where no name can clash with theirs."""
    others = [c for c in rows.columns if c not in own]
    if not others:
        return rows
    return rows.select(*[c for c in rows.columns if c in own], F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))


def unpacked(rows: DataFrame, names: list[str], added: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``names`` of rows that were packed, then those that were ``added`` since, which replace others."""
    inside = rows.schema["others"].dataType.names if "others" in rows.columns else []
    old = [F.col(f"others.`{c}`") if c in inside else F.col(f"`{c}`") for c in names if c not in added]
    return rows.select(*old, *added)


def own_columns(*own: str) -> Callable:
    """Make an operator that adds columns safe for inputs with any columns beside its ``own``."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
            inside = packed(rows, *own)
            found = operator(inside, *args, **kwargs)
            return unpacked(found, rows.columns, tuple(c for c in found.columns if c not in inside.columns))

        return run

    return wrap

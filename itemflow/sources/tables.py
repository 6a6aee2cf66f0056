"""Reading the snapshot and the request tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemflow.schema import ITEM_SCHEMA, TABLE_SCHEMAS


def scan_items(spark: SparkSession, path: str) -> DataFrame:
    """Every stored asset row, in no set order, with the six string columns as stored."""
    return spark.read.schema(ITEM_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# A stream's batch is held by the executors while its outputs are written.
MAX_BATCH_BYTES = 16 << 30


def batch_limit(max_files: int | None) -> dict[str, int]:
    """The reader option that bounds a batch: by number of files if given, else by size."""
    return {"maxFilesPerTrigger": max_files} if max_files else {"maxBytesPerTrigger": MAX_BATCH_BYTES}


def read_stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A known table as a file stream: files named ``<name>.parquet`` or under that folder.

    The stream source watches ``data_dir`` and keeps only the table's files, so a
    table held in one file and a table that grows by new files both stream.
    A batch takes files of up to ``MAX_BATCH_BYTES`` together, or
    ``max_files_per_trigger`` files where that is given.
    """
    from itemflow.sinks.snapshot import is_directory

    table_path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.options(**batch_limit(max_files_per_trigger))
    if is_directory(spark, table_path):
        return reader.parquet(table_path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)

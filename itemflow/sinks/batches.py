"""Outputs that grow batch by batch, each batch there as a whole or not at all.

Spark moves the files of one write into place one after the other, so a stop in
between leaves some of them. Here every attempt at a batch gets a folder of its
own, ``batch=<number>/attempt=<name>``, and counts once a mark written last says
that it is complete. A batch that runs again after a stop starts a new attempt,
and one that was complete is left as it is. Nothing is ever overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Written last into each attempt; holds the schema of its rows. Spark's readers skip such names.
MARK = "_complete"

# Rows with neighbouring sequence numbers share a block.
SEQ_BLOCK = 1_000_000

# Blocks that a read is limited to; beyond these it takes in all of them.
MAX_BLOCKS = 1000


def seq_block(seq: str = "seq", size: int = SEQ_BLOCK) -> Column:
    """The block of a sequence number."""
    return F.floor(F.col(seq) / size)


def name_block(name: str, blocks: int = 64) -> Column:
    """The block of a name, for names without an order."""
    return F.pmod(F.xxhash64(name), F.lit(blocks))


def _hadoop(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _attempts(spark: SparkSession, path: str, batch: str = "*") -> dict[int, str]:
    """The folder of the complete attempt at each batch."""
    fs, marks = _hadoop(spark, f"{path}/batch={batch}/attempt=*/{MARK}")
    found: dict[int, str] = {}
    for status in fs.globStatus(marks) or []:
        folder = status.getPath().getParent()
        found.setdefault(int(folder.getParent().getName().removeprefix("batch=")), folder.toString())
    return found


def _mark(spark: SparkSession, folder: str, schema: StructType) -> None:
    fs, mark = _hadoop(spark, f"{folder}/{MARK}")
    stream = fs.create(mark, False)
    stream.write(bytearray(schema.json().encode()))
    stream.close()


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the complete batches at ``path``, in order."""
    return sorted(_attempts(spark, path))


def write_batch(df: DataFrame, path: str, batch: int, block: Column | None = None) -> None:
    """Write the rows of one batch, unless it is complete already.

    ``block`` files the rows by blocks, which ``read_batches`` can be limited to.
    """
    spark = df.sparkSession
    if _attempts(spark, path, str(batch)):
        return
    folder = f"{path}/batch={batch}/attempt=a{uuid.uuid4().hex}"
    if block is None:
        df.write.parquet(folder)
    else:
        # Each block's rows come together first, so that a batch leaves few files.
        filed = df.withColumn("block", block.cast("long"))
        filed.repartition("block").write.partitionBy("block").parquet(folder)
    _mark(spark, folder, df.schema)


def read_batches(
    spark: SparkSession, path: str, after: int = -1, through: int | None = None, blocks: list[int] | None = None
) -> DataFrame | None:
    """The rows of all complete batches with a number above ``after``, up to ``through``; None if there is none.

    The column ``batch`` holds the number. With ``blocks``, only files of those are read.
    """
    attempts = {n: f for n, f in _attempts(spark, path).items() if n > after and (through is None or n <= through)}
    if not attempts:
        return None
    fs, mark = _hadoop(spark, f"{attempts[max(attempts)]}/{MARK}")
    stream = fs.open(mark)
    schema = StructType.fromJson(json.loads(bytes(stream.readAllBytes()).decode()))
    stream.close()
    filed = StructType([*schema.fields, StructField("batch", LongType()), StructField("block", LongType())])
    rows = spark.read.schema(filed).option("basePath", path).parquet(*attempts.values())
    if blocks is not None:
        rows = rows.where(F.col("block").isin(blocks))
    return rows.select(*schema.names, "batch")


def unseen(batch: DataFrame, outputs: list[str], key: str, block: Column) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no complete batch at ``outputs`` holds.

    Only the blocks that the batch has rows in are read, so a late row adds its
    own block and nothing in between.
    """
    spark = batch.sparkSession
    found = [r[0] for r in batch.select(block.cast("long")).distinct().limit(MAX_BLOCKS + 1).collect()]
    blocks = found if len(found) <= MAX_BLOCKS else None
    for path in outputs:
        earlier = read_batches(spark, path, blocks=blocks)
        if earlier is not None:
            batch = batch.join(earlier.select(key), key, "left_anti")
    return batch

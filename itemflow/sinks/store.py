"""A stored asset table with a log of patches that it doesn't hold yet.

Under the store's folder, ``log`` has one numbered batch per delivery of
patches and ``table`` one version of the table for each compaction, numbered by
the last delivery folded into it. A version that is complete retires the log up
to its number at once: readers take the latest complete version and only the
deliveries after it. So a stop during a compaction leaves table and log as they
were, and nothing is lost or applied twice. Files of retired deliveries and
earlier versions stay until whoever runs the store removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators.compaction import fold_patches, retired_patches, unfolded
from itemflow.schema import ITEM_COLUMNS, KEY, PATCH_SCHEMA
from itemflow.sinks.batches import complete_batches, read_batches, write_batch


class AssetStore:
    """The table, log and reports under one folder. One process at a time may change a store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log_path, self.table_path, self.report_path = (f"{root}/{part}" for part in ("log", "table", "retired"))

    def create(self, items: DataFrame) -> None:
        """Store the first version of the table, unless there is one."""
        self._write_table(unfolded(items), 0)

    def _write_table(self, table: DataFrame, version: int) -> None:
        write_batch(table.repartitionByRange(KEY).sortWithinPartitions(KEY), self.table_path, version)

    def version(self) -> int:
        """The number of the last delivery that the table holds; 0 for none."""
        return complete_batches(self.spark, self.table_path)[-1]

    def table(self, version: int | None = None) -> DataFrame:
        """A version of the table, the latest unless told otherwise, with the ``seq`` folded into each row."""
        version = self.version() if version is None else version
        return read_batches(self.spark, self.table_path, version - 1, version).drop("batch")

    def deliver(self, patches: DataFrame) -> int:
        """Add patch requests to the log as its next delivery; returns its number."""
        number = max([self.version(), *complete_batches(self.spark, self.log_path)]) + 1
        write_batch(patches.select(*PATCH_SCHEMA.names), self.log_path, number)
        return number

    def log(self) -> DataFrame:
        """The patch requests that the table doesn't hold yet."""
        return self._deliveries(self.version(), None)

    def _deliveries(self, after: int, through: int | None) -> DataFrame:
        found = read_batches(self.spark, self.log_path, after, through)
        return self.spark.createDataFrame([], PATCH_SCHEMA) if found is None else found.select(*PATCH_SCHEMA.names)

    def items(self) -> DataFrame:
        """The current asset rows: the table with the log applied."""
        return fold_patches(self.table(), self.log()).select(*ITEM_COLUMNS)

    def compact(self) -> DataFrame:
        """Fold the log into the next version of the table; returns what became of each row that this retired.

        Without new deliveries nothing is folded, and the last report is
        returned. If an earlier call stopped before its report was stored, the
        report is made up for first.
        """
        self._report()
        versions, deliveries = self.version(), complete_batches(self.spark, self.log_path)
        if deliveries and deliveries[-1] > versions:
            self._write_table(fold_patches(self.table(), self._deliveries(versions, deliveries[-1])), deliveries[-1])
            self._report()
        return self.retired(self.version())

    def _report(self) -> None:
        """Store the report of the latest version, unless it is there."""
        version, *earlier = reversed(complete_batches(self.spark, self.table_path))
        retired = self._deliveries(earlier[0] if earlier else version, version)
        write_batch(retired_patches(self.table(version), retired), self.report_path, version)

    def retired(self, version: int) -> DataFrame:
        """What became of each log row that a version of the table retired."""
        return read_batches(self.spark, self.report_path, version - 1, version).drop("batch")

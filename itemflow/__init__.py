"""itemflow: keyed, status-tracked asset tables on Spark.

The library loads, validates, looks up, patches, orders and serializes keyed
records held as Parquet snapshots, in batch and with Structured Streaming.
Every operator is a plain function from DataFrames to DataFrames built from
native column expressions, so Catalyst plans, prunes and pushes down the work.
"""

from itemflow.schema import ITEM_COLUMNS, ITEM_OUT_COLUMNS, ITEM_SCHEMA, STATUS_CODES

__all__ = ["ITEM_COLUMNS", "ITEM_OUT_COLUMNS", "ITEM_SCHEMA", "STATUS_CODES"]

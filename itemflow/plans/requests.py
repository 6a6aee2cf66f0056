"""Jobs over the keys that patch and lookup requests name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.lookup import missing_keys
from itemflow.operators.near_miss import near_miss_keys
from itemflow.operators.patches import missing_patch_keys
from itemflow.operators.skew import hot_keys
from itemflow.schema import KEY
from itemflow.sources.tables import read_table

# Tables of keyed requests, by the name of their kind.
REQUEST_TABLES = {"patch": "status_patches", "lookup": "key_lookups"}

# Partitions of a production run, to which the report of hot keys refers.
PARTITIONS = 200


def run_hot_key_report(spark: SparkSession, data_dir: str, partitions: int = PARTITIONS) -> DataFrame:
    """The keys that joins of requests spread over salts, with the salts of each, to see where load gathers.

    Both kinds of requests are judged apart, by the rule that ``salted_join``
    follows; ``partitions`` is the number of partitions of the run in question.
    """
    reports = [
        hot_keys(dedupe_deliveries(read_table(spark, data_dir, table).select("seq", KEY)), KEY, partitions).select(
            F.lit(source).alias("source"), KEY, "requests", "salts"
        )
        for source, table in REQUEST_TABLES.items()
    ]
    return reports[0].unionByName(reports[1])


def run_near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored asset that patches and lookups with an unknown key probably meant, so that they can be repaired."""
    assets = read_table(spark, data_dir, "assets")
    lookups = dedupe_deliveries(read_table(spark, data_dir, "key_lookups").select("seq", KEY))
    missing = {
        "patches": missing_patch_keys(assets, read_table(spark, data_dir, "status_patches")),
        "lookups": missing_keys(assets, lookups),
    }
    return near_miss_keys(assets, missing)

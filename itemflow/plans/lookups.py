"""Jobs over the stored snapshot and the lookup-by-key requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.stamps import local_stamp
from itemflow.operators.asof import latest_patch_as_of
from itemflow.operators.dedupe import dedupe_deliveries
from itemflow.operators.lookup import get_items, missing_keys
from itemflow.operators.patches import valid_patches
from itemflow.schema import ITEM_COLUMNS, KEY
from itemflow.sources.tables import read_table

ANSWER_COLUMNS = ("seq", *ITEM_COLUMNS)


def _lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_deliveries(read_table(spark, data_dir, "key_lookups")).select("seq", "ts", KEY)


def run_serve_key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup whose key exists, with the stored asset it names."""
    assets = read_table(spark, data_dir, "assets")
    return get_items(assets, _lookups(spark, data_dir)).select(*ANSWER_COLUMNS)


def run_missing_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup whose key matches no stored asset."""
    assets = read_table(spark, data_dir, "assets")
    return missing_keys(assets, _lookups(spark, data_dir)).select("seq", KEY)


def run_lookups_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup answered with the table as it stood at its own arrival time."""
    assets = read_table(spark, data_dir, "assets")
    found = get_items(assets, _lookups(spark, data_dir))
    patches = read_table(spark, data_dir, "status_patches")
    requests = patches.select(KEY, "ts").union(read_table(spark, data_dir, "key_lookups").select(KEY, "ts"))
    seen = latest_patch_as_of(found, valid_patches(patches), requests=requests)
    hit = F.col("_best").isNotNull()
    return seen.select(
        "seq",
        KEY,
        "name",
        "image",
        F.when(hit, F.col("_best.status")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(hit, local_stamp(F.col("_best.ts"))).otherwise(F.col("updated_at")).alias("updated_at"),
    )

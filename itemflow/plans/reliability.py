"""Jobs that report on the fleet's condition over a year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators.timeline import fault_downtime, fleet_status_by_day
from itemflow.sources.tables import read_table

YEAR = 2024


def run_fault_downtime(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """How often and how long each asset was in fault during the year, to find the least reliable ones."""
    assets, patches = read_table(spark, data_dir, "assets"), read_table(spark, data_dir, "status_patches")
    return fault_downtime(assets, patches, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))


def run_fleet_status_by_day(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The number of assets in each state at the end of every day of the year, for a trend of the whole fleet."""
    assets, patches = read_table(spark, data_dir, "assets"), read_table(spark, data_dir, "status_patches")
    return fleet_status_by_day(assets, patches, dt.date(year, 1, 1), dt.date(year, 12, 31))

"""Salted joins give the plain join's rows while spreading hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from itemflow.operators.skew import bounded_broadcast, hot_keys, salted_join


@pytest.fixture()
def requests(spark):
    # A third of the requests name key "1"; the rest spread over other keys.
    return spark.range(3000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("1")).otherwise((F.col("id") % 50).cast("string")).alias("item_id"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, requests, how):
    table = spark.range(0, 40).select(F.col("id").cast("string").alias("item_id"), (F.col("id") * 2).alias("v"))
    plain = sorted(map(tuple, requests.join(table, "item_id", how).collect()))
    salted = sorted(map(tuple, salted_join(requests, table, "item_id", how, partitions=30).collect()))
    assert salted == plain


def test_hot_keys_get_salts_by_their_share(spark):
    # Of 24,000 requests over 200 partitions, a share is 120.
    counts = {"even": 120, "over": 121, "hot": 2473, "third": 8000}
    rows = [(key, n) for key, n in counts.items()] + [(f"k{i}", 13) for i in range(1022)]
    requests = spark.createDataFrame(rows, "item_id string, n int").select(
        "item_id", F.explode(F.sequence(F.lit(1), "n")).alias("seq")
    )
    assert requests.count() == 24_000
    hot = {r.item_id: (r.requests, r.salts) for r in hot_keys(requests, "item_id", 200).collect()}
    assert hot == {"over": (121, 2), "hot": (2473, 21), "third": (8000, 67)}
    assert hot_keys(requests.limit(0), "item_id", 200).count() == 0


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in small.join(bounded_broadcast(small, 100), "id")._jdf.queryExecution().optimizedPlan().toString().lower()
    assert bounded_broadcast(big, 100) is big

"""Streams equal their batch jobs for any split into batches, copies and a restart."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from itemflow.operators.lookup import get_items
from itemflow.operators.patches import patch_items, patch_outcomes
from itemflow.schema import ITEM_COLUMNS
from itemflow.sinks import batches
from itemflow.sources.tables import read_stream_table, read_table
from itemflow.streaming import (
    fold_patch_log,
    stream_key_lookups,
    stream_patch_outcomes,
    stream_status_patches,
)


def _chunks(spark, df, folder, name, bounds, copies=0):
    """Write the rows of ``df`` with seq in each [lo, hi) as one Parquet file under folder/name.parquet."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds):
        part = df.where((F.col("seq") >= lo) & (F.col("seq") < hi))
        if copies:
            part = part.unionByName(part.limit(copies))
        tmp = os.path.join(folder, f"tmp-{uuid.uuid4().hex}")
        part.coalesce(1).write.parquet(tmp)
        (file,) = glob.glob(os.path.join(tmp, "*.parquet"))
        shutil.move(file, os.path.join(target, f"chunk-{lo:012d}-{uuid.uuid4().hex[:8]}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_patch_stream_equals_batch_after_restart(spark, sf0001, scratch):
    assets = read_table(spark, sf0001, "assets")
    patches = read_table(spark, sf0001, "status_patches")
    top = patches.agg(F.max("seq")).first()[0] + 1
    cuts = [0, top // 5, top // 2, 3 * top // 4, top]
    src = os.path.join(scratch, "src")
    _chunks(spark, patches, src, "status_patches", list(zip(cuts[:2], cuts[1:3])))
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    stream_status_patches(read_stream_table(spark, src, "status_patches", 1), log, ckpt)
    # Later files arrive after a stop, one of them holding repeated deliveries.
    _chunks(spark, patches, src, "status_patches", list(zip(cuts[2:4], cuts[3:])), copies=20)
    stream_status_patches(read_stream_table(spark, src, "status_patches", 1), log, ckpt)
    current = fold_patch_log(assets, spark.read.parquet(log))
    assert _rows(current) == _rows(patch_items(assets, patches).select(*ITEM_COLUMNS))
    batches = spark.read.parquet(log).select("batch").distinct().count()
    assert batches == 4


def test_outcome_and_lookup_streams_answer_each_seq_once(spark, sf0001, scratch):
    assets = read_table(spark, sf0001, "assets")
    patches = read_table(spark, sf0001, "status_patches")
    lookups = read_table(spark, sf0001, "key_lookups")
    src = os.path.join(scratch, "src")
    top = patches.agg(F.max("seq")).first()[0] + 1
    _chunks(spark, patches, src, "status_patches", [(0, top // 3), (top // 3, top)], copies=30)
    # The same seqs delivered again in a later file.
    _chunks(spark, patches.where(F.col("seq") < top // 3), src, "status_patches", [(0, top // 4)])
    out, ckpt = os.path.join(scratch, "outcomes"), os.path.join(scratch, "ckpt")
    stream_patch_outcomes(read_stream_table(spark, src, "status_patches", 1), assets, out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == got.select("seq").distinct().count()
    assert _rows(got.select("seq", "item_id", "outcome", "status", "updated_at")) == _rows(patch_outcomes(assets, patches))

    ltop = lookups.agg(F.max("seq")).first()[0] + 1
    _chunks(spark, lookups, src, "key_lookups", [(0, ltop // 2), (ltop // 2, ltop)], copies=10)
    answers, missing = os.path.join(scratch, "answers"), os.path.join(scratch, "missing")
    lckpt = os.path.join(scratch, "lckpt")
    stream_key_lookups(read_stream_table(spark, src, "key_lookups", 1), assets, answers, missing, lckpt)
    stream_key_lookups(read_stream_table(spark, src, "key_lookups", 1), assets, answers, missing, lckpt)
    expected = get_items(assets, lookups.dropDuplicates(["seq"]).select("seq", "ts", "item_id"))
    assert _rows(spark.read.parquet(answers).select("seq", *ITEM_COLUMNS)) == _rows(expected.select("seq", *ITEM_COLUMNS))
    n = lookups.select("seq").distinct().count()
    assert spark.read.parquet(answers).count() + spark.read.parquet(missing).count() == n


def test_a_late_row_does_not_widen_the_read(spark, scratch):
    old = spark.range(0, 50, 1).select(F.col("id").alias("seq"))
    batches.write_batch(old, scratch, 0, batches.seq_block(size=10))
    late = spark.createDataFrame([(3,), (47,), (99,)], "seq long")
    fresh = batches.unseen(late, [scratch], "seq", batches.seq_block(size=10))
    assert [r.seq for r in fresh.collect()] == [99]
    read = batches.read_batches(spark, scratch, blocks=[0, 4, 9])
    assert sorted({r.seq // 10 for r in read.collect()}) == [0, 4]
    assert "PartitionFilters: [block" in read._jdf.queryExecution().executedPlan().toString()

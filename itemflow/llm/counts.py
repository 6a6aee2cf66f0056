"""Counting 64-bit keys over a whole corpus.

Each task sorts its own keys and ships them packed, one row per block of the
key space; each block is then merged by one task. The number of blocks follows
the session's shuffle partitions, so a block stays small as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keys that a task holds before it ships them.
HELD_KEYS = 3_000_000
BLOCKS_PER_PARTITION = 4


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs (or the sum of its counts)."""
    if counts is not None:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    else:
        keys = np.sort(keys)
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    if counts is None:
        return keys[heads], np.diff(np.append(heads, len(keys)))
    return keys[heads], np.add.reduceat(counts, heads)


def key_blocks(spark: SparkSession) -> int:
    """Number of blocks that the key space is cut into."""
    return BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block that each key falls into; blocks are equal ranges of the key space."""
    return np.minimum(keys // np.uint64(2**64 // blocks if blocks > 1 else 2**64 - 1), np.uint64(blocks - 1)).astype(np.int64)


def packed_counts(
    texts: DataFrame, keys_of: Callable[[pa.Array], Iterator[np.ndarray]], blocks: int, key_bytes: int = 8
) -> DataFrame:
    """Partial counts of the keys that ``keys_of`` takes from the column ``text``, as ``block, keys, counts``.

    Only the upper ``key_bytes`` bytes of each key are kept.
    """

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = tally(np.concatenate(held) & np.uint64(2**64 - (1 << (64 - 8 * key_bytes))))
        cuts = np.searchsorted(block_of(keys, blocks), np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(cuts))
        upper = keys.view(np.uint8).reshape(-1, 8)[:, 8 - key_bytes :]
        counts = np.minimum(counts, 2**32 - 1).astype(np.uint32)
        return pa.record_batch(
            [
                pa.array(full.astype(np.int32)),
                pa.array([upper[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
                pa.array([counts[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
            ],
            ["block", "keys", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch.column("text")):
                held.append(keys)
                size += len(keys)
                if size >= HELD_KEYS:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return texts.select("text").mapInArrow(count, "block int, keys binary, counts binary")


def merged(block: pa.Table, key_bytes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The keys of one block with their whole counts."""
    upper = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in block["keys"]]).reshape(-1, key_bytes)
    whole = np.zeros((len(upper), 8), np.uint8)
    whole[:, 8 - key_bytes :] = upper
    keys = whole.view(np.uint64).ravel()
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in block["counts"]]).astype(np.int64)
    return tally(keys, counts)

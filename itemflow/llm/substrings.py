"""Removing every long stretch of bytes that occurs more than once in a corpus.

A 200-byte window is removed when the same 200 bytes also start anywhere else.
Sorting all suffixes of the corpus would show this, but takes many times the
corpus in disk space. Instead each window is filed under its anchor, the
100-byte string in it with the smallest hash. Equal windows have equal
anchors, and neighbouring windows mostly share one. Only windows whose anchor
occurs more than once are sorted, each together with the others of its anchor.

A passage that very many documents share has anchors near its ends whose windows
reach into each document's own text. The windows of such an anchor are dealt out
one by one, by their own hash, so that they don't all meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.counts import block_of, key_blocks, merged, packed_counts
from itemflow.llm.storage import extended, own_columns
from itemflow.llm.text import Texts, chunks, mix

WINDOW = 200
ANCHOR = 100
# Size of the table of repeated anchors for each byte of text, up to the largest size.
# A denser table only lets more windows through to be sorted.
BITS_PER_BYTE = 1 / 8
MAX_TABLE_BYTES = 256 << 20
KEY_BYTES = 6
UPPER = np.uint64(2**64 - (1 << (64 - 8 * KEY_BYTES)))
# Bytes of such windows that a task holds before it ships them.
HELD_BYTES = 16_000_000
# An anchor with more runs than this has its windows dealt out one by one, from so many bytes at once.
HOT_RUNS = 10_000
HOT_BYTES = 4_000_000


def anchored_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows with one anchor.

    Text that repeats within itself gives one run for several places of an
    anchor; the last array tells where that is so.
    """
    starts = np.arange(max(len(texts.data) - ANCHOR + 1, 0))
    hashes = least = texts.hashes(starts, starts + ANCHOR)
    span, width = WINDOW - ANCHOR + 1, 1
    if len(least) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    # Windows that reach into the next text don't count.
    sizes = np.diff(texts.offsets)
    left = np.repeat(texts.offsets[1:], sizes)[: len(least)] - np.arange(len(least))
    window = np.flatnonzero(left >= WINDOW)
    least = least[window]
    fresh = np.ones(len(window), bool)
    fresh[1:] = (least[1:] != least[:-1]) | (np.diff(window) != 1)
    heads = np.flatnonzero(fresh)
    # An anchor that its window starts with is gone from the next one, unless it comes again.
    again = np.flatnonzero((hashes[window[:-1]] == least[:-1]) & ~fresh[1:])
    several = np.zeros(len(heads), bool)
    several[np.searchsorted(heads, again, side="right") - 1] = True
    # The smallest hashes lie close together; mixed again, they spread over all blocks.
    return mix(least[heads]), window[heads], np.diff(np.append(heads, len(window))), several


def repeated_anchors(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A table of bits, one row per block of anchors, set where an anchor occurs more than once.

    Also returns the upper bytes of the anchors that have more than ``HOT_RUNS`` runs.
    """
    blocks = key_blocks(documents.sparkSession)
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    width = int(min(size * BITS_PER_BYTE / 8, MAX_TABLE_BYTES) // blocks + 64)
    most = HOT_RUNS

    def anchors(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, texts in chunks(column):
            yield anchored_runs(texts)[0]

    def mark(block: pa.Table) -> pa.Table:
        keys, counts = merged(block, KEY_BYTES)
        on = np.zeros(width * 8, bool)
        on[mix(keys[counts > 1]) % np.uint64(width * 8)] = True
        bits = pa.array([np.packbits(on, bitorder="little").tobytes()], pa.binary())
        hot = pa.array([keys[counts > most].tobytes()], pa.binary())
        return pa.table({"block": block["block"][:1], "bits": bits, "hot": hot})

    counted = packed_counts(documents, anchors, blocks, KEY_BYTES)
    marked = counted.groupBy("block").applyInArrow(mark, "block int, bits binary, hot binary").toArrow()
    table = np.zeros((blocks, width), np.uint8)
    for block, row in zip(marked["block"].to_pylist(), marked["bits"], strict=True):
        table[block] = np.frombuffer(row.as_buffer(), np.uint8)
    return table, np.frombuffer(b"".join(marked["hot"].to_pylist()), np.uint64)


def _is_marked(anchors: np.ndarray, table: np.ndarray) -> np.ndarray:
    keys = anchors & UPPER
    slot = mix(keys) % np.uint64(table.shape[1] * 8)
    return (table[block_of(keys, len(table)), slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, as many as its count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)


def _window_hashes(data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of every window of some runs, given their bytes end to end and their numbers of windows."""
    offsets = np.append(0, np.cumsum(counts + WINDOW - 1))
    window = _spread(offsets[:-1], counts)
    return Texts(data, offsets).hashes(window, window + WINDOW)


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    found = np.zeros(len(hashes), bool)
    found[order] = np.append(False, same) | np.append(same, False)
    return found


def _stretches(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of found windows within runs: the index of the run, and the first window and the end in it."""
    edge = np.zeros(len(found) + 1, np.int8)
    bounds = np.cumsum(counts) - counts
    inside = np.append(found, False).astype(np.int8)
    edge[0] = inside[0]
    edge[1:] = inside[1:] - inside[:-1]
    begins = np.union1d(np.flatnonzero(edge == 1), bounds[found[bounds]])
    ends = np.union1d(np.flatnonzero(edge == -1), bounds[1:][found[bounds[1:] - 1]])
    run = np.searchsorted(bounds, begins, side="right") - 1
    return run, begins - bounds[run], ends - bounds[run]


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Runs of windows that occur more than once, as ``key, start, stop``, given ``key, text``.

    Windows of a text count from 0 at its first byte. A task that sees a whole
    run again settles it by itself and ships only one of its copies, marked as
    repeated, so a passage that very many documents share takes up little.
    """
    spark = documents.sparkSession
    blocks = key_blocks(spark)
    shared = spark.sparkContext.broadcast(repeated_anchors(documents))
    names = ["block", "keys", "starts", "counts", "anchors", "twice", "bytes"]
    codec = "zstd"
    schema = "block int, " + ", ".join(f"{name} binary" for name in names[1:])

    def packed_rows(block: int, *parts: bytes) -> pa.RecordBatch:
        columns = [pa.array([part], pa.binary()) for part in parts]
        return pa.record_batch([pa.array([block], pa.int32()), *columns], names)

    def deal(
        keys: np.ndarray, starts: np.ndarray, counts: np.ndarray, twice: np.ndarray, data: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Settle the windows of hot anchors that meet here, and ship one of each under its own hash."""
        hashes = _window_hashes(data, counts)
        settled = np.repeat(twice, counts)
        found = _repeated(hashes)
        run, begins, ends = _stretches(found & ~settled, counts)
        if len(run):
            parts = (keys[run], starts[run] + begins, ends - begins, hashes[:0], settled[:0])
            yield packed_rows(-1, *(part.tobytes() for part in parts), b"")
        hashes, first = np.unique(hashes, return_index=True)
        run = np.repeat(np.arange(len(counts)), counts)[first]
        start = _spread(starts, counts)[first]
        cuts = np.searchsorted(block_of(hashes, blocks), np.arange(blocks + 1))
        for block in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[block], cuts[block + 1])
            parts = (keys[run[own]], start[own], counts[:0], hashes[own], (found | settled)[first[own]])
            yield packed_rows(blocks + block, *(part.tobytes() for part in parts), b"")

    def ship(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys, starts, counts, anchors, whole = (np.concatenate([part[i] for part in held]) for i in range(5))
        data = np.concatenate([part[5] for part in held])
        sizes = counts + WINDOW - 1
        order = np.lexsort((whole, block_of(anchors, blocks)))
        same = np.append(False, whole[order][1:] == whole[order][:-1])
        again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        again[order] = same
        twice[order] = same | np.append(same[1:], False)
        first = np.cumsum(sizes) - sizes
        sent = order[~again[order]]
        hot = np.isin(anchors[sent] & UPPER, shared.value[1])
        dealt, sent = sent[hot], sent[~hot]
        turns = np.cumsum(sizes[dealt]) // HOT_BYTES
        for rows in np.split(dealt, np.flatnonzero(np.diff(turns)) + 1):
            if len(rows):
                inner = data[_spread(first[rows], sizes[rows])]
                yield from deal(keys[rows], starts[rows], counts[rows], twice[rows], inner)
        cuts = np.searchsorted(block_of(anchors[sent], blocks), np.arange(blocks + 1))
        for block in [-1, *np.flatnonzero(np.diff(cuts))]:
            rows = np.flatnonzero(twice) if block < 0 else sent[cuts[block] : cuts[block + 1]]
            if len(rows):
                # Settled runs need no text; one byte stands for it.
                inner = data[_spread(first[rows], sizes[rows])] if block >= 0 else data[:1]
                parts = [p.tobytes() for p in (keys[rows], starts[rows], counts[rows], anchors[rows], twice[rows])]
                yield packed_rows(block, *parts, pa.compress(inner.tobytes(), codec, asbytes=True))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column("key").to_numpy()
            for row, _, texts in chunks(batch.column("text")):
                anchors, starts, counts, several = anchored_runs(texts)
                kept = several | _is_marked(anchors, shared.value[0])
                anchors, starts, counts = anchors[kept], starts[kept], counts[kept]
                text = np.searchsorted(texts.offsets, starts, side="right") - 1
                covered = texts.data[_spread(starts, counts + WINDOW - 1)]
                whole = texts.hashes(starts, starts + counts + WINDOW - 1)
                held.append((ids[row + text], starts - texts.offsets[text], counts, anchors, whole, covered))
                size += len(covered)
                if size >= HELD_BYTES:
                    yield from ship(held)
                    held, size = [], 0
        if size:
            yield from ship(held)

    def runs(keys: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
        return pa.table({"key": keys, "start": starts, "stop": stops})

    def settle(block: pa.Table) -> pa.Table:
        kinds = (np.int64, np.int64, np.int64, np.uint64, bool)
        keys, starts, counts, anchors, twice = (
            np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in block[name]])
            for name, kind in zip(names[1:], kinds, strict=False)
        )
        if block["block"][0].as_py() < 0:
            return runs(keys, starts, starts + counts)
        if block["block"][0].as_py() >= blocks:
            # Windows of hot anchors; their own hashes stand in place of the anchors.
            again = _repeated(anchors) & ~twice
            return runs(keys[again], starts[again], starts[again] + 1)
        hashes, row = [np.zeros(0, np.uint64)], 0
        for number, packed in zip(block["counts"], block["bytes"], strict=True):
            own = counts[row : row + len(number.as_buffer()) // 8]
            size = int((own + WINDOW - 1).sum())
            hashes.append(_window_hashes(np.frombuffer(pa.decompress(packed.as_buffer(), size, codec), np.uint8), own))
            row += len(own)
        # What a task has settled meets the windows of other runs here.
        found = _repeated(np.concatenate(hashes)) | np.repeat(twice, counts)
        run, begins, ends = _stretches(found, counts)
        return runs(keys[run], starts[run] + begins, starts[run] + ends)

    packed = documents.mapInArrow(collect, schema)
    # What tasks have settled by themselves is dealt out over many groups.
    group = F.when(F.col("block") < 0, -1 - F.pmod(F.xxhash64("keys"), F.lit(blocks)).cast("int")).otherwise(F.col("block"))
    return packed.withColumn("block", group).groupBy("block").applyInArrow(settle, "key long, start long, stop long")


@own_columns("doc_id", "text")
def drop_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Cut every byte that a repeated 200-byte string covers out of each ``text``.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, end to end). A string counts as repeated when
    it also starts elsewhere, in the same text or another; strings never reach
    over the end of a text. All are judged on the texts as given. A null or
    empty text has no bytes. Columns of these names that the input already has
    are replaced.
    """
    inputs = documents.drop("n_bytes", "n_removed", "n_spans", "kept")
    names = inputs.columns
    # Rows with equal id and text share a key, and lose the same bytes.
    keyed = inputs.withColumn("_key", F.xxhash64("doc_id", "text"))
    each = keyed.select(F.col("_key").alias("key"), "text")
    spans = repeated_windows(each).groupBy("key").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops")
    )
    joined = keyed.join(spans, keyed["_key"] == spans["key"], "left").drop("_key", "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in chunks(batch.column("text")):
                depth = np.zeros(len(texts.data) + 1, np.int32)
                for name, step, more in (("_starts", 1, 0), ("_stops", -1, WINDOW - 1)):
                    lists = batch.column(name).slice(start, stop - start)
                    of = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
                    np.add.at(depth, texts.offsets[of] + lists.flatten().to_numpy() + more, step)
                removed = np.cumsum(depth[:-1]) > 0
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                begins[heads] = removed[heads]
                kept = [
                    texts.data[a:b][~removed[a:b]].tobytes()
                    for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
                ]
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(names))]
                columns += [pa.array(np.diff(texts.offsets)), pa.array(texts.per_text(removed))]
                columns += [pa.array(texts.per_text(begins)), pa.array(kept, pa.binary())]
                yield pa.record_batch(columns, [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, extended(inputs, "n_bytes long, n_removed long, n_spans long, kept binary"))

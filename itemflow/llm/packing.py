"""Packing tokenized documents into training sequences of one length, best fit first.

Documents are sorted by size over the whole cluster, and each gets its rank
among those of its size. Sizes are then placed in rounds, largest first. In a
round every document of one size looks for the smallest gap that still holds
it; the documents take the gaps in the order of their ranks, so no two want
the same one, and the gaps shrink before the next round.

Sequences with equal gaps stay together as runs of numbers. The rounds
therefore work on sizes and runs, of which there are no more for a large
corpus than for a small one, and each document finds its own place in its
round's plan by its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.storage import stored
from itemflow.llm.text import chunks
from itemflow.llm.tokenize import worker_encoder

LENGTH = 2048
END_ID = 0


def cut_pieces(tokens: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and size of each piece of a document; all but the first have the full length."""
    start = 0
    size = tokens % length or length
    while start < tokens:
        yield start, size
        start, size = start + size, length


def tokenized_pieces(documents: DataFrame, definition: str, length: int = LENGTH) -> DataFrame:
    """The pieces of each document, at most ``length`` tokens each: ``doc_id, piece, start, length, ids_crc32``.

    A document is the ids of its ``text`` (a null counts as empty) and one end id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for row, _, texts in chunks(batch.column("text")):
                ids, counts = encoder.encode(texts)
                # Every document ends with one more id.
                whole = np.full(len(ids) + len(counts), END_ID, "<u4")
                whole[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                body, at, rows = memoryview(whole).cast("B"), 0, []
                for k, count in enumerate((counts + 1).tolist()):
                    for n, (start, size) in enumerate(cut_pieces(count, length)):
                        rows.append((row + k, n, start, size, zlib.crc32(body[4 * (at + start) : 4 * (at + start + size)])))
                    at += count
                owner, number, *numbers = np.array(rows, np.int64).T
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(number.astype(np.int32)), *map(pa.array, numbers)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def plan_rounds(sizes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Where the documents of each size go, given how many there are.

    One row per run of sequences: document size, first rank, first sequence,
    documents per sequence and the offset of the first one. Rows are in order
    of size and rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps = np.zeros(length + 1, bool)
    plan, opened = [], 0
    for size, count in sorted(zip(sizes.tolist(), counts.tolist(), strict=True), reverse=True):
        rank = 0
        while rank < count:
            fitting = np.flatnonzero(open_gaps[size:])
            left = count - rank
            if len(fitting):
                gap = size + int(fitting[0])
                first, many = gaps[gap].pop()
                open_gaps[gap] = bool(gaps[gap])
            else:
                gap, first, many = length, opened, -(-left // (length // size))
                opened += many
            each = min(gap // size, left)
            used = min(many, left // each)
            plan.append((size, rank, first, each, length - gap))
            rank += used * each
            for start, sequences, rest in ((first, used, gap - each * size), (first + used, many - used, gap)):
                if sequences and rest:
                    gaps.setdefault(rest, []).append((start, sequences))
                    open_gaps[rest] = True
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, definition: str, length: int = LENGTH) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as best fit finds.

    ``definition`` is the JSON text of a tokenizer. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents longer than a sequence are cut. A null or empty text is one end
    token. Rows with equal ids are packed each on its own.
    """
    pieces = stored(tokenized_pieces(documents, definition, length), "pieces")
    ordered = pieces.repartitionByRange("length", "doc_id", "piece", "start", "ids_crc32").sortWithinPartitions("length")
    # The number holds the partition in its upper bits and counts up within it.
    numbered = stored(ordered.withColumn("_number", F.monotonically_increasing_id()), "sorted_pieces")
    # Sorted partitions share few sizes, so this has about as many rows as there are sizes and partitions.
    runs = numbered.groupBy(F.shiftright("_number", 33).alias("part"), "length").agg(
        F.min("_number").alias("first"), F.count("*").alias("n")
    )
    found = runs.orderBy("first").toArrow()
    first, size, n = (found[name].to_numpy() for name in ("first", "length", "n"))
    before = np.zeros(len(n), np.int64)
    sizes, at = np.unique(size, return_inverse=True)
    for k in range(len(sizes)):
        own = at == k
        before[own] = np.cumsum(n[own]) - n[own]
    plan = plan_rounds(sizes, np.bincount(at, n, len(sizes)).astype(np.int64), length)
    shared = documents.sparkSession.sparkContext.broadcast((first, before, plan))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before, plan = shared.value
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            number, size = batch.column("_number").to_numpy(), batch.column("length").to_numpy()
            run = np.searchsorted(first, number, side="right") - 1
            rank = before[run] + number - first[run]
            row = plan[np.searchsorted(keys, size << 48 | rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = [batch.column(i) for i in range(len(names))]
            columns += [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * size)]
            yield pa.record_batch(columns, [*names, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")

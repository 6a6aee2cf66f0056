"""Document quality: fixed rules first, then boosted trees over document statistics.

The trees learn from a bounded sample of labelled documents. More symbols,
repeated lines, repeated phrases or capitals can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.storage import extended, own_columns
from itemflow.llm.text import WHITE, Texts, chunks, distinct_per_text, mix, owner, windows
from itemflow.llm.trees import Trees, fit_trees

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Name of each tree feature, and the direction in which the score may move as it grows.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "capital_share": -1,
    "digit_share": 0,
    "mark_share": 0,
    "distinct_share": 0,
    "words_per_line": 0,
    "loose_mark_share": -1,
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000
MIN_SCORE = 0.5


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _table("#*$%&|<>")
CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _table("0123456789")
MARKS = _table(".,;:!?\"'()[]{}-_/\\=+~^@`") | SYMBOLS


def document_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The five counts of each text, and its tree features."""
    data, n = texts.data, len(texts)
    starts, ends, first = texts.words()
    words = np.diff(first)
    text_of = owner(first)
    hashes = texts.hashes(starts, ends)
    chars = texts.per_text(~WHITE[data] & ((data & 0xC0) != 0x80))
    symbols = texts.per_text(SYMBOLS[data])

    breaks = np.union1d(np.flatnonzero(data == 10), texts.offsets[1:])
    line_ends = breaks
    line_starts = np.concatenate(([0], breaks[:-1] + (data[np.minimum(breaks[:-1], len(data) - 1)] == 10)))
    line_starts = np.minimum(line_starts, line_ends)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    lines = np.bincount(line_text, minlength=n)
    dup_lines = lines - distinct_per_text(texts.hashes(line_starts, line_ends), line_text, n)

    grams, at = windows(hashes, first, 3)
    repeated = _seen_twice(mix(grams ^ mix(text_of[at].astype(np.uint64))))
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    repeats = np.bincount(text_of[covered], minlength=n)

    distinct = distinct_per_text(hashes, text_of, n)
    loose = np.bincount(text_of[(ends - starts == 1) & MARKS[data[starts]]], minlength=n)

    counts = np.stack([words, chars, symbols, dup_lines, repeats], axis=1)
    some_words, some_chars = np.maximum(words, 1), np.maximum(chars, 1)
    features = np.stack(
        [
            np.log1p(words),
            chars / some_words,
            symbols / some_chars,
            dup_lines / np.maximum(lines, 1),
            repeats / some_words,
            texts.per_text(CAPITALS[data]) / some_chars,
            texts.per_text(DIGITS[data]) / some_chars,
            texts.per_text(MARKS[data]) / some_chars,
            distinct / some_words,
            words / np.maximum(lines, 1),
            loose / some_words,
        ],
        axis=1,
    )
    return counts, features


def _seen_twice(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Trees | None:
    """Fit the trees on at most ``max_labelled`` documents that have a ``quality`` label of 0 or 1.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Returns None when no label fits a document.
    """
    drawn = (
        labels.where(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    known = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(F.col("text").isNotNull())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").cast(pa.int32())
            for start, stop, texts in chunks(batch.column("text")):
                _, x = document_counts(texts)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.record_batch([quality.slice(start, stop - start), rows], ["quality", "x"])

    found = known.mapInArrow(features, "quality int, x array<double>").toArrow()
    if not found.num_rows:
        return None
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(found.num_rows, -1)
    return fit_trees(x, found["quality"].to_numpy().astype(float), np.array(list(FEATURES.values())))


@own_columns("doc_id", "text")
def judge_quality(documents: DataFrame, trees: Trees | None, min_score: float = MIN_SCORE) -> DataFrame:
    """Add the five counts, ``base_failed``, ``score`` and ``kept`` to each document.

    A text with fewer than ``MIN_WORDS`` words, or with more than half of its
    words in repeated three-word phrases, fails at once. The others are kept
    when the trees give them ``min_score`` or more; without trees, always. A
    null or empty text has no words and fails. Columns of these names that the
    input already has are replaced.
    """
    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    added += "base_failed boolean, score double, kept boolean"
    new = {part.split()[0] for part in added.split(", ")}
    inputs = documents.drop(*new)
    names = inputs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in chunks(batch.column("text")):
                counts, x = document_counts(texts)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
                score = trees.score(x) if trees is not None else np.ones(len(x))
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(names))]
                columns += [pa.array(counts[:, i].astype(np.int64)) for i in range(len(COUNTS))]
                columns += [pa.array(failed), pa.array(score), pa.array(~failed & (score >= min_score))]
                yield pa.record_batch(columns, [*names, *COUNTS, "base_failed", "score", "kept"])

    return inputs.mapInArrow(judge, extended(inputs, added))

"""Stretches in which a few words repeat over and over, found on an enhanced suffix array.

A run is a stretch of words with a period: words one period apart are equal,
and neither neighbouring word continues it. The last two periods of a run are
a branching square: two equal halves of which only the first is followed by its
own first word. Its halves are neighbours in the suffix order, so every run
shows up at an interval of suffixes that share just one period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from itemflow.llm.storage import extended, own_columns
from itemflow.llm.text import chunks, mix, owner, windows

# The shortest run, in words and in periods.
MIN_WORDS = 24
MIN_REPEATS = 3

# Suffixes looked at together.
PAIRS = 1 << 20


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, equal just for equal words."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    body = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def suffix_ranks(tokens: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... tokens, up to where no two are equal."""
    _, ranks = np.unique(tokens, return_inverse=True)
    levels, size = [ranks.astype(np.int32)], len(tokens)
    while levels[-1].max() < size - 1:
        ahead = 1 << (len(levels) - 1)
        keys = levels[-1].astype(np.int64) * (size + 1)
        keys[:-ahead] += levels[-1][ahead:] + 1
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(size, np.int32)
        ranks[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        levels.append(ranks)
    return levels


def _reach(levels: list[np.ndarray], at: np.ndarray, bound: np.ndarray, step: int) -> np.ndarray:
    """How many values next to each place are at least its bound; ``levels`` holds minima of 1, 2, 4, ... values."""
    size, reach = len(levels[0]), np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        low = at + 1 + reach if step > 0 else at - reach - (1 << k)
        fits = (low >= 0) & (low + (1 << k) <= size)
        fits[fits] = levels[k][low[fits]] >= bound[fits]
        reach += fits.astype(np.int64) << k
    return reach


def branching_squares(tokens: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the word after it doesn't continue.

    ``tokens`` are the words of one or more texts, each text followed by a
    token of its own, and ``levels`` their suffix ranks.
    """
    rank, size = levels[-1], len(tokens)
    suffix = np.empty(size, np.int64)
    suffix[rank] = np.arange(size)
    common = np.zeros(size - 1, np.int64)
    for k in range(len(levels) - 2, -1, -1):
        same = levels[k][np.minimum(suffix[:-1] + common, size - 1)] == levels[k][np.minimum(suffix[1:] + common, size - 1)]
        common += same.astype(np.int64) << k

    # Each place in the suffix order with a common prefix parts an interval in two.
    minima = [common]
    while 2 << (len(minima) - 1) <= len(common):
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    part = np.flatnonzero(common)
    depth = common[part]
    low = part - _reach(minima, part, depth + 1, -1)
    high = part + 1 + _reach(minima, part, depth, 1)
    left, right = part - low + 1, high - part
    first, count = np.where(left <= right, low, part + 1), np.minimum(left, right)

    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = np.concatenate(([0], np.cumsum(count)))
    begin = 0
    while begin < len(part):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS, side="right")) - 1)
        of = np.repeat(np.arange(begin, end), count[begin:end])
        at = suffix[first[of] + np.arange(total[begin], total[end]) - total[of]]
        for other in (at + depth[of], at - depth[of]):
            there = np.clip(other, 0, size - 1)
            square = (other == there) & (rank[there] >= low[of]) & (rank[there] <= high[of])
            start, period = np.minimum(at, other)[square], depth[of][square]
            ends = tokens[start + period] != tokens[start + 2 * period]
            starts.append(start[ends])
            periods.append(period[ends])
        begin = end
    return np.concatenate(starts), np.concatenate(periods)


def token_runs(tokens: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period."""
    levels = suffix_ranks(tokens)
    start, period = branching_squares(tokens, levels)
    end = start + 2 * period
    # A square turns left as long as the words one period apart stay equal.
    for k in range(len(levels) - 1, -1, -1):
        before = start - (1 << k)
        at = np.maximum(before, 0)
        start = np.where((before >= 0) & (levels[k][at] == levels[k][at + period]), before, start)
    length = end - start
    long = (length >= min_words) & (length >= min_repeats * period)
    start, length, period = start[long], length[long], period[long]
    # Multiples of a run's period give the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _repetitive(ids: np.ndarray, first: np.ndarray, stretch: int) -> np.ndarray:
    """Whether each text holds some stretch of this many words twice."""
    of = owner(first)
    hashes, at = windows(mix(ids.astype(np.uint64)), first, stretch)
    keys = hashes ^ mix(of[at].astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    found = np.zeros(len(first) - 1, bool)
    found[of[at[again]]] = True
    return found


@own_columns("doc_id", "text")
def find_periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add the periodic runs of each ``text``, and the text with each run cut to one period.

    ``runs`` lists the ``start`` and ``length`` (in words) and the smallest
    ``period`` of every maximal run of at least ``min_words`` words and
    ``min_repeats`` periods, by start and then period. ``collapsed`` holds the
    words that no run repeats, joined by one space. A null text has no runs
    and a null ``collapsed``; a text without words has an empty one. Columns of
    these names that the input already has are replaced. Texts are handled
    whole, one at a time if long: a task needs about 200 bytes for each word
    of its longest text that repeats itself, and far less for other texts.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("a run has at least 1 word and 2 periods")
    inputs = documents.drop("runs", "collapsed")
    names = inputs.columns
    # A run's first words come again one period later. So many do at least.
    stretch = max(1, min_words - min_words // min_repeats)
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, texts in chunks(batch.column("text")):
                starts, ends, first = texts.words()
                ids = word_ids(texts.data, starts, ends)
                some = np.flatnonzero(_repetitive(ids, first, stretch))
                sizes = first[some + 1] - first[some]
                # Texts share no token, and each ends with one of its own.
                tokens = [
                    np.append(ids[first[i] : first[i + 1]] + k * (len(ids) + 1), k * (len(ids) + 1) + len(ids))
                    for k, i in enumerate(some)
                ]
                found = [np.zeros(0, np.int64)] * 3
                if tokens:
                    found = token_runs(np.concatenate(tokens), min_words, min_repeats)
                heads = np.concatenate(([0], np.cumsum(sizes + 1)))
                of = np.searchsorted(heads, found[0], side="right") - 1
                start = found[0] - heads[of]
                number = np.zeros(len(texts), np.int64)
                np.add.at(number, some[of], 1)

                depth = np.zeros(len(ids) + 1, np.int64)
                np.add.at(depth, first[some[of]] + start + found[2], 1)
                np.add.at(depth, first[some[of]] + start + found[1], -1)
                kept = np.cumsum(depth[:-1]) == 0
                collapsed = []
                for i in range(len(texts)):
                    words = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().split()
                    own = compress(words, kept[first[i] : first[i + 1]]) if number[i] else words
                    collapsed.append(b" ".join(own))

                given = [batch.column(i).slice(begin, stop - begin) for i in range(len(names))]
                offsets = np.concatenate(([0], np.cumsum(number))).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, *found[1:])], fields=fields)
                null = batch.column("text").slice(begin, stop - begin).is_null()
                lines = pa.array(collapsed, pa.binary(), mask=null.to_numpy(zero_copy_only=False)).cast(pa.string())
                yield pa.record_batch([*given, pa.ListArray.from_arrays(offsets, runs), lines], [*names, "runs", "collapsed"])

    added = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return inputs.mapInArrow(find, extended(inputs, added))

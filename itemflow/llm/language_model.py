"""Scoring texts with a word-pair language model held in a log-frequency Bloom filter.

The filter keeps no keys. A word or word pair seen c times is entered once for
each level up to the rounded logarithm of c; asking for level after level
until one is missing gives the count back, to within a factor. Probabilities are
smoothed from these counts. The filter grows with the training texts, so its
error rate stays the same. It goes to every worker; one that is too large for
that goes there in parts, one after the other.

Single words are also counted exactly: frequent ones are looked up in a
bounded table, the rest by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.counts import block_of, key_blocks, merged, packed_counts
from itemflow.llm.storage import extended, own_columns, stored
from itemflow.llm.text import BASE, chunks, mix

END = mix(np.array([0x454E44], np.uint64))[0]

# Counts are kept as powers of this, and each level of a key sets this many bits.
LEVEL_BASE = 1.6
PROBES = 3
# Size of the filter for each token of the training texts.
BITS_PER_TOKEN = 6
# Bytes of the filter that a worker holds at once.
MAX_FILTER_BYTES = 256 << 20
# Bytes of a key's hash that the filter goes by.
KEY_BYTES = 6
UPPER = np.uint64(2**64 - (1 << (64 - 8 * KEY_BYTES)))
# Words looked up in the table sent to every worker; all others go through a join.
FREQUENT_WORDS = 200_000
# Weight of a word's own rate against the counts of the pairs that it ends.
SMOOTHING = 20.0


@dataclass(frozen=True)
class FilterPart:
    """The filter's bits for neighbouring blocks of keys, one row each, from block ``first`` of ``blocks`` on."""

    bits: np.ndarray
    first: int
    blocks: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, or 0 for one that was never seen or belongs to another part."""
        keys = keys & UPPER
        rows, width = self.bits.shape
        base = (block_of(keys, self.blocks) - self.first) * width
        flat = self.bits.reshape(-1)
        level = np.zeros(len(keys), np.uint8)
        left = np.flatnonzero((base >= 0) & (base < rows * width))
        while len(left):
            code = level_code(keys[left], level[left] + 1)
            for probe in range(PROBES):
                slot = slots(code, probe, width * 8)
                hit = (flat[base[left] + (slot >> 3)] >> (slot & 7).astype(np.uint8)) & 1 == 1
                left, code = left[hit], code[hit]
            level[left] += 1
        return level


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words, in order, with their exact counts."""

    words: np.ndarray
    counts: np.ndarray

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Count of each frequent word, and -1 for any other."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], -1)


@dataclass(frozen=True)
class PairModel:
    """The stored filter, ``block, bits`` with ``width`` bytes for each block, the exact totals and the frequent words."""

    filled: DataFrame
    blocks: int
    width: int
    frequent: FrequentWords
    total: int
    distinct: int

    def parts(self) -> list[range]:
        """The blocks of each part of the filter."""
        step = max(MAX_FILTER_BYTES // self.width, 1)
        return [range(first, min(first + step, self.blocks)) for first in range(0, self.blocks, step)]

    def load(self, part: range) -> FilterPart:
        """Fetch one part of the filter."""
        rows = self.filled.where(F.col("block").between(part.start, part.stop - 1)).toArrow()
        bits = np.zeros((len(part), self.width), np.uint8)
        for block, row in zip(rows["block"].to_pylist(), rows["bits"], strict=True):
            bits[block - part.start] = np.frombuffer(row.as_buffer(), np.uint8)
        return FilterPart(bits, part.start, self.blocks)


def level_count(level: np.ndarray) -> np.ndarray:
    """About how often a key of each level was seen: the middle of the level, or 0."""
    return np.where(level > 0, LEVEL_BASE ** np.maximum(level.astype(np.int64) - 1, 0), 0.0)


def level_code(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """A hash of each key at a level."""
    return mix(keys + level.astype(np.uint64) * BASE)


def slots(code: np.ndarray, probe: int, bits: int) -> np.ndarray:
    """The bit that stands for each code in one of its probes."""
    return ((code + np.uint64(probe) * (mix(code) | np.uint64(1))) % np.uint64(bits)).astype(np.int64)


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk: its first row, all tokens, the token before each, and each text's last+1 token.

    Tokens are words with A-Z in lower case, then one end for each text.
    """
    for row, _, texts in chunks(column):
        lower = texts.lower()
        starts, ends, first = lower.words()
        stops = first[1:] + np.arange(1, len(first))
        every = np.empty(stops[-1], np.uint64)
        is_end = np.zeros(len(every), bool)
        is_end[stops - 1] = True
        every[is_end], every[~is_end] = END, lower.hashes(starts, ends)
        before = np.concatenate((np.array([END], np.uint64), every[:-1]))
        yield row, every, before, stops


def pair_keys(every: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One key for each token together with the token before it."""
    return mix(before * BASE + every)


def fit_language_model(training: DataFrame) -> tuple[PairModel, DataFrame]:
    """Count the words and word pairs of ``text`` in all rows; a null counts as an empty text.

    Returns the model for ``score_texts`` and the exact table ``word, n`` of the
    words that are not in the model's own table.
    """
    spark = training.sparkSession
    blocks = key_blocks(spark)
    words = packed_counts(training, lambda column: (every for _, every, _, _ in tokens(column)), blocks)

    def unpack(block: pa.Table) -> pa.Table:
        keys, counts = merged(block)
        return pa.table({"word": keys.view(np.int64), "n": counts})

    exact = stored(words.groupBy("block").applyInArrow(unpack, "word long, n long"), "word_counts")
    total, distinct = exact.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = exact.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    known, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(known)
    # In the order of the table, all words from the last frequent one on are rare.
    last = (int(top["n"][-1].as_py()), int(top["word"][-1].as_py())) if top.num_rows else (0, 0)
    rare = exact.where((F.col("n") < last[0]) | ((F.col("n") == last[0]) & (F.col("word") > last[1])))

    def keys(column: pa.Array) -> Iterator[np.ndarray]:
        for _, every, before, _ in tokens(column):
            yield pair_keys(every, before)
            yield every

    width = int(total * BITS_PER_TOKEN // 8 // blocks + 64)

    def enter(block: pa.Table) -> pa.Table:
        keys, counts = merged(block, KEY_BYTES)
        levels = np.rint(np.log(counts) / np.log(LEVEL_BASE)).astype(np.int64) + 1
        on = np.zeros(width * 8, bool)
        for level in range(1, int(levels.max()) + 1):
            code = level_code(keys[levels >= level], np.array([level]))
            for probe in range(PROBES):
                on[slots(code, probe, width * 8)] = True
        bits = np.packbits(on, bitorder="little").tobytes()
        return pa.table({"block": block["block"][:1], "bits": pa.array([bits], pa.binary())})

    packed = packed_counts(training, keys, blocks, KEY_BYTES)
    filled = stored(packed.groupBy("block").applyInArrow(enter, "block int, bits binary"), "pair_filter")
    frequent = FrequentWords(known[order], counts[order])
    return PairModel(filled, blocks, width, frequent, int(total), int(distinct)), rare


def token_levels(part: FilterPart, every: np.ndarray, before: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Two rows: the level of each token's pair, and that of each token that is not frequent."""
    levels = np.zeros((2, len(every)), np.uint8)
    levels[0] = part.levels(pair_keys(every, before))
    levels[1, ~frequent] = part.levels(every[~frequent])
    return levels


def with_levels(documents: DataFrame, model: PairModel) -> DataFrame:
    """Add ``_levels``: what each part of the filter tells about a text's tokens, compressed.

    Workers hold one part at a time, and each part reads all texts.
    """
    context = documents.sparkSession.sparkContext
    words = context.broadcast(model.frequent)
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")

    def ask(part: range) -> DataFrame:
        shared = context.broadcast(model.load(part))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, every, before, stops in tokens(batch.column("text")):
                    levels = token_levels(shared.value, every, before, words.value.exact(every) >= 0)
                    own = np.split(levels, stops[:-1], axis=1)
                    packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in own]
                    rows = batch.column("_row").slice(row, len(stops))
                    yield pa.record_batch([rows, pa.array(packed, pa.binary())], ["_row", "_part"])

        answers = stored(numbered.select("_row", "text").mapInArrow(look_up, "_row long, _part binary"), "pair_levels")
        shared.destroy()
        return answers

    answers = reduce(DataFrame.union, [ask(part) for part in model.parts()])
    levels = answers.groupBy("_row").agg(F.collect_list("_part").alias("_levels"))
    return numbered.join(levels, "_row").select(*documents.columns, "_levels")


def joined_levels(answers: pa.Array, stops: np.ndarray) -> np.ndarray:
    """The levels of all tokens of a chunk, from the answers of all parts for each of its texts."""
    levels = np.zeros((2, stops[-1]), np.uint8)
    for start, stop, parts in zip(np.append(0, stops[:-1]), stops, answers, strict=True):
        own = levels[:, start:stop]
        for part in parts:
            # Each key has its level in one part and 0 in the others.
            own |= np.frombuffer(pa.decompress(part.as_buffer(), own.size, "zstd"), np.uint8).reshape(2, -1)
    return levels


@own_columns("doc_id", "text")
def score_texts(documents: DataFrame, model: PairModel, rare: DataFrame) -> DataFrame:
    """Score each document's whole ``text`` with a fitted model; a null counts as an empty text.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the
    log10 probability by exact single-word counts) and ``score`` (that by word
    pairs). Columns of these names that the input already has are replaced.
    """
    inputs = documents.drop("n_tokens", "n_known", "base_score", "score")
    names = inputs.columns
    context = inputs.sparkSession.sparkContext
    words = context.broadcast(model.frequent)
    parts = model.parts()
    whole = context.broadcast(model.load(parts[0])) if len(parts) == 1 else None
    asked = inputs if whole else with_levels(inputs, model)
    scale = model.total + model.distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = words.value
        for batch in batches:
            for row, every, before, stops in tokens(batch.column("text")):
                heads = np.concatenate(([0], stops[:-1]))
                exact = fitted.exact(every)
                frequent = exact >= 0
                seen = np.where(frequent, exact, 0).astype(float)
                if whole:
                    levels = token_levels(whole.value, every, before, frequent)
                else:
                    levels = joined_levels(batch.column("_levels").slice(row, len(stops)), stops)
                seen[~frequent] = level_count(levels[1, ~frequent])
                history = np.concatenate((fitted.exact(before[:1]), seen[:-1]))
                history[heads] = max(fitted.exact(np.array([END]))[0], 0)
                pair = np.minimum(level_count(levels[0]), history)
                chance = (pair + SMOOTHING * (seen + 1) / scale) / (history + SMOOTHING)
                base = np.where(frequent, np.log10((exact + 1.0).clip(1) / scale), 0.0)
                ends = np.concatenate(([0], np.cumsum(~frequent)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends[stops]).astype(np.int32)), pa.array(every[~frequent].view(np.int64))
                )
                columns = [batch.column(i).slice(row, len(stops)) for i in range(len(names))]
                columns += [
                    pa.array(np.diff(stops, prepend=0)),
                    pa.array(np.add.reduceat(frequent.astype(np.int64), heads)),
                    pa.array(np.add.reduceat(base, heads)),
                    pa.array(np.add.reduceat(np.log10(chance), heads)),
                    lists,
                ]
                yield pa.record_batch(columns, [*names, "n_tokens", "_known", "_base", "score", "_rare"])

    added = "n_tokens long, _known long, _base double, score double, _rare array<long>"
    scored = stored(
        asked.mapInArrow(score, extended(inputs, added)).withColumn("_row", F.monotonically_increasing_id()), "scored"
    )
    # A rare word has few occurrences, so this join has no hot key.
    rare_words = scored.select("_row", F.explode("_rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("_n"))
    looked_up = rare_words.join(rare, "word", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("_n")).otherwise(0)).alias("_more_known"),
        F.sum(F.col("_n") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(scale)))).alias("_more_base"),
    )
    return scored.join(looked_up, "_row", "left").select(
        *names,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more_known", F.lit(0))).alias("n_known"),
        (F.col("_base") + F.coalesce("_more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )

"""Finding benchmark items in training documents, also edited or paraphrased ones.

Short word n-grams that are rare by the frequency of their words seed the
search: where a document holds one, the item is aligned with the passage
around it. Rarity comes from single words, so an item that was copied into
many documents keeps its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.align import MATCH, smith_waterman
from itemflow.llm.storage import extended, own_columns
from itemflow.llm.text import Texts, chunks, owner, windows

SEED_WORDS = 3
# A seed may be expected by chance this often per word of text, at most.
MAX_CHANCE = 1e-7
# Each item keeps at least this many of its rarest seeds.
MIN_SEEDS = 6
# Least alignment score, as a share of the score of a full copy.
MIN_SCORE = 0.5
# Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000
CELLS = 1 << 20

OVERLAPS = "array<struct<item_id:{id},score:double,first_word:int,last_word:int>>"


@dataclass(frozen=True)
class Seeds:
    """The n-grams searched for, sorted by hash, with the item and place each comes from."""

    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    words: list[np.ndarray]
    ids: pa.Array
    seen: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a gram's position in ``grams`` and a seed with its hash."""
        near = np.flatnonzero(self.seen[grams >> np.uint64(44)])
        left = np.searchsorted(self.hashes, grams[near], side="left")
        count = np.searchsorted(self.hashes, grams[near], side="right") - left
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(near, count), np.repeat(left, count) + offset


def _hashed(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = texts.words()
    return texts.hashes(starts, ends), first


def word_rates(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """Share of each of the given word hashes (sorted) among all words of the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(words), np.int64), 0
        for batch in batches:
            for _, _, texts in chunks(batch.column("text")):
                hashes, _ = _hashed(texts.lower())
                total += len(hashes)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                counts += np.bincount(at[words[at] == hashes], minlength=len(words))
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(np.append(found, -1)), pa.array(np.append(counts[found], total))], ["word", "n"])

    sums = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    at, n = table["word"].to_numpy(), table["n"].to_numpy()
    rates = np.full(len(words), 0.5)
    rates[at[at >= 0]] = n[at >= 0]
    return rates / max(1, n[at < 0].sum())


def choose_seeds(items: pa.Table, documents: DataFrame) -> Seeds | None:
    """The rare n-grams of the items; None when no item has as many words as a seed."""
    hashes, first = [], [0]
    for _, _, texts in chunks(items["text"].combine_chunks()):
        part, starts = _hashed(texts.lower())
        hashes.append(part)
        first.extend(starts[1:] + first[-1])
    hashes, first = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array(first)
    grams, at = windows(hashes, first, SEED_WORDS)
    if not len(grams):
        return None
    vocabulary = np.unique(hashes)
    rates = word_rates(documents, vocabulary)[np.searchsorted(vocabulary, hashes)]
    chance = np.prod([rates[at + k] for k in range(SEED_WORDS)], axis=0)
    item = owner(first)[at]
    order = np.lexsort((at, chance, item))
    rank = np.empty(len(at), int)
    rank[order] = np.arange(len(at)) - np.searchsorted(item[order], item[order])
    kept = np.flatnonzero((chance <= MAX_CHANCE) | (rank < MIN_SEEDS))
    kept = kept[np.argsort(grams[kept])]
    seen = np.zeros(1 << 20, bool)
    seen[grams[kept] >> np.uint64(44)] = True
    words = np.split(hashes, first[1:-1])
    return Seeds(grams[kept], item[kept], at[kept] - first[item[kept]], words, items["item_id"].combine_chunks(), seen)


def overlaps(texts: Texts, seeds: Seeds, min_score: float) -> list[list[dict]]:
    """For each text, the items found in it with their best alignment."""
    found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    hashes, first = _hashed(texts.lower())
    grams, at = windows(hashes, first, SEED_WORDS)
    gram, seed = seeds.find(grams)
    if not len(gram):
        return [[] for _ in found]
    text, item = owner(first)[at[gram]], seeds.item[seed]
    size = np.array([len(w) for w in seeds.words])[item]
    slack = size // 4 + SEED_WORDS
    # Seeds that place the item at about the same words of the text ask for one alignment.
    begin = at[gram] - seeds.place[seed]
    order = np.lexsort((begin, item, text))
    text, item, size, slack, begin = text[order], item[order], size[order], slack[order], begin[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > slack[1:] // 2)
    heads = np.flatnonzero(fresh)
    lasts = np.append(heads[1:], len(order)) - 1
    low = np.maximum(begin[heads] - slack[heads], first[text[heads]])
    high = np.minimum(begin[lasts] + size[heads] + slack[heads], first[text[heads] + 1])
    text, item, size = text[heads], item[heads], size[heads]

    order = np.argsort(high - low, kind="stable")
    row = 0
    while row < len(order):
        step = max(1, CELLS // int((high - low)[order[row]] * 2 + 1))
        part = order[row : row + step]
        width, length = int((high - low)[part].max()), int(size[part].max())
        lines, items = np.zeros((len(part), width), np.uint64), np.zeros((len(part), length), np.uint64)
        for k, c in enumerate(part):
            lines[k, : high[c] - low[c]] = hashes[low[c] : high[c]]
            items[k, : size[c]] = seeds.words[item[c]]
        score, start, end = smith_waterman(items, lines)
        share = score / (MATCH * size[part])
        for k in np.flatnonzero(share >= min_score):
            c = part[k]
            offset = low[c] - first[text[c]]
            hit = (float(share[k]), -int(start[k] + offset), int(end[k] + offset))
            own = found[text[c]]
            own[int(item[c])] = max(own.get(int(item[c]), hit), hit)
        row += step
    return [
        [
            {"item_id": seeds.ids[i].as_py(), "score": score, "first_word": -start, "last_word": end - 1}
            for i, (score, start, end) in sorted(own.items())
        ]
        for own in found
    ]


@own_columns("doc_id", "text")
def find_benchmark(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``overlaps`` to each document: the benchmark items that its text holds.

    Each has the item's id, the alignment score (1 for a full copy) and the
    first and last aligned word of the document, counted from 0. An item is
    reported once per document, at its best place. Texts compare by words with
    A-Z in lower case. Null or empty texts match nothing, and neither do items
    of fewer than ``SEED_WORDS`` words. A large benchmark is searched for in
    blocks, each with its own pass over the documents. An ``overlaps`` column
    that the input already has is replaced.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    kind = OVERLAPS.format(id=items.schema["item_id"].dataType.simpleString())
    found = documents.drop("overlaps").withColumn("overlaps", F.array().cast(kind))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        seeds = choose_seeds(part.toArrow(), documents)
        if seeds is not None:
            found = _search(found, seeds, kind, min_score)
    return found


def _search(documents: DataFrame, seeds: Seeds, kind: str, min_score: float) -> DataFrame:
    names = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast(seeds)
    item_type = seeds.ids.type
    arrow_type = pa.list_(
        pa.struct([("item_id", item_type), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in chunks(batch.column("text")):
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(names))]
                columns.append(pa.array(overlaps(texts, shared.value, min_score), arrow_type))
                yield pa.record_batch(columns, [*names, "_more"])

    more = documents.mapInArrow(search, extended(documents, f"_more {kind}"))
    return more.withColumn("overlaps", F.concat("overlaps", "_more")).drop("_more")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no benchmark item."""
    return find_benchmark(documents, benchmark, min_score).where(F.size("overlaps") == 0).drop("overlaps")

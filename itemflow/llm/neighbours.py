"""The vectors with the largest inner products, found in posting lists of near vectors.

Vectors get one more coordinate that makes all their lengths equal, so that the
largest inner product becomes the least distance. They are filed under the
nearest of many centres, and those at a boundary under several. A query visits
the lists whose centres are hardly farther than the nearest one, and compares
itself with all vectors there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.lists import CentreGraph, balanced_centres
from itemflow.llm.storage import stored
from itemflow.llm.vectors import as_matrix, is_finite
from itemflow.operators.skew import salted_join

# Vectors from which the lists are learnt, and the queries that set how far searches reach.
MAX_SAMPLE = 100_000
MAX_SAMPLE_CELLS = 1 << 24
TRIALS = 500
# Share of the neighbours in the sample that searches must visit.
VISITED = 0.98

# Most numbers in the centres, which every worker holds.
MAX_CENTRE_CELLS = 1 << 23
SAMPLE_ROWS_PER_LIST = 32

# A vector is filed under centres within this many times the distance to its nearest one.
FILE_REACH = 1.01
FILE_COPIES = 4

# Numbers in the vectors that are compared at once.
BLOCK_CELLS = 1 << 18
HELD_ROWS = 1 << 19


@dataclass(frozen=True)
class PostingLists:
    """How vectors of one length are filed and searched."""

    graph: CentreGraph
    # The square of the largest length of a vector.
    square: float
    # Searches visit lists within ``reach`` times the distance to the nearest one, taken as ``least`` at least.
    reach: float = 1.0
    least: float = 0.0

    def filed_as(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes their lengths equal."""
        rest = np.sqrt(np.maximum(self.square - np.einsum("ij,ij->i", x, x), 0))
        return np.concatenate((x, rest[:, None]), axis=1)

    def searched_as(self, x: np.ndarray) -> np.ndarray:
        """Queries of that same length, as a query's own length changes no order."""
        scaled = x * np.sqrt(self.square / np.einsum("ij,ij->i", x, x))[:, None]
        return np.concatenate((scaled, np.zeros((len(x), 1))), axis=1)


def fit_lists(points: DataFrame, k: int, max_sample: int = MAX_SAMPLE) -> PostingLists:
    """Learn the lists from at most ``max_sample`` of the distinct vectors in ``embedding``, drawn by their hash.

    The number of lists grows with the square root of the number of vectors,
    up to ``MAX_CENTRE_CELLS`` numbers in all. The driver holds the sample, of
    ``MAX_SAMPLE_CELLS`` numbers at most.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    count, largest, length = points.agg(F.count("*"), F.max(square), F.max(F.size("embedding"))).first()
    max_sample = max(1, min(max_sample, MAX_SAMPLE_CELLS // length))
    drawn = F.xxhash64("embedding", F.lit(1)) / 2.0**64 + 0.5 < 1.1 * max_sample / count
    sample = points.where(drawn).limit(max_sample).select("embedding").toArrow()["embedding"].combine_chunks()
    x = as_matrix(sample).astype(float) if len(sample) else np.zeros((0, 1))
    if not len(x):
        x = as_matrix(points.limit(1).select("embedding").toArrow()["embedding"].combine_chunks()).astype(float)
    lists = PostingLists(CentreGraph.build(np.zeros((1, x.shape[1] + 1))), largest)
    filed = lists.filed_as(x)
    number = min(np.sqrt(count) / 2, MAX_CENTRE_CELLS / filed.shape[1], len(x) / SAMPLE_ROWS_PER_LIST)
    graph = CentreGraph.build(balanced_centres(filed, max(1, int(number))))

    trials, near = x[:TRIALS], min(k, len(x) - 1)
    if not near:
        return PostingLists(graph, largest)
    wanted = np.empty((len(trials), near), np.int64)
    for row, query in enumerate(trials):
        scores = x @ query
        scores[row] = -np.inf
        wanted[row] = np.argpartition(scores, -near)[-near:]
    reached = graph.needed_reach(filed, lists.searched_as(trials), wanted, FILE_REACH, FILE_COPIES, VISITED)
    return PostingLists(graph, largest, *reached)


def _in_lists(vectors: DataFrame, lists: PostingLists, queries: bool) -> DataFrame:
    """Each row once for every list it is filed in or, if a query, has to visit."""
    shared = vectors.sparkSession.sparkContext.broadcast(lists)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            x = as_matrix(batch.column("embedding")).astype(float)
            if queries:
                found = own.graph.near(own.searched_as(x), own.reach, own.least)
            else:
                found = own.graph.places(own.filed_as(x), FILE_REACH, FILE_COPIES)
            for row, number, *_ in found:
                for at in range(0, len(row), 1 << 14):
                    part = slice(at, at + (1 << 14))
                    columns = [column.take(pa.array(row[part])) for column in batch.columns]
                    yield pa.record_batch([pa.array(number[part].astype(np.int32)), *columns], ["list", *batch.schema.names])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(place, f"list int, {kinds}")


def _in_blocks(placed: DataFrame, rows: int, spread_by: str) -> tuple[DataFrame, DataFrame]:
    """The rows of each list packed into blocks of about ``rows``, and the number of blocks of each list."""
    # One row for each list, so it's no larger than the centres.
    blocks = placed.groupBy("list").agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(spread_by), F.col("blocks")).cast("int")
    packed = placed.join(F.broadcast(blocks), "list").withColumn("block", block).groupBy("list", "block")
    return packed.agg(*[F.collect_list(c).alias(c) for c in placed.columns if c != "list"]), blocks


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best different vectors of each query, the smaller id first among equals."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1]) | (score[1:] != score[:-1])
    query, vec, score = query[fresh], vec[fresh], score[fresh]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], vec[first], score[first]


def _compare(queries: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of the pairs that may be among the ``k`` best of a query."""
    rough = queries @ x.T
    # Products from a matrix differ in the last digits by place, so ties are left to exact sums.
    slack = 1e-12 * np.sqrt((queries**2).sum(axis=1).max() * (x**2).sum(axis=1).max())
    least = np.partition(rough, -k, axis=1)[:, -k] if len(x) > k else np.full(len(queries), -np.inf)
    query, vec = np.nonzero(rough >= (least - slack)[:, None])
    score = np.zeros(len(query))
    for j in range(x.shape[1]):
        score += queries[query, j] * x[vec, j]
    return query, vec, score


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the rows
    that ask. All rows but the query's own answer, nearest first and the
    smaller id first among equals; if there are fewer, all of them. Inner
    products are summed in double precision, entry after entry. The search is
    approximate: it misses about one neighbour in fifty, none where all lists
    are in reach.

    Rows without an id, and vectors that are null, empty, zero or hold null or
    non-finite entries, neither ask nor answer; nor do those of another length
    than most. Repeated rows count once. Other columns are ignored.
    """
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(usable).withColumn("asks", F.coalesce(is_query, F.lit(False))).select("vec_id", "embedding", "asks")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    answer = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], answer)
    rows = rows.where(F.size("embedding") == length["n"]).withColumn("hash", F.xxhash64("embedding"))

    # Of equal vectors only the smallest ids can be among the nearest, so a vector of any number of rows gets short.
    equal = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    points = rows.select("vec_id", "embedding", "hash").withColumn("turn", F.dense_rank().over(equal)).where(F.col("turn") <= k + 1)
    points = stored(points.groupBy("hash", "embedding").agg(F.collect_set("vec_id").alias("ids")).drop("hash"), "points")
    asked = rows.where("asks").select("embedding").distinct().withColumn("query", F.monotonically_increasing_id())
    asked = stored(asked, "queries")
    lists = fit_lists(points, k, max_sample)

    block = max(1, BLOCK_CELLS // length["n"])
    filed, blocks = _in_blocks(stored(_in_lists(points, lists, False), "filed"), block, "ids")
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def settled() -> tuple[np.ndarray, ...]:
            return _best(*(np.concatenate(x) for x in zip(*held, strict=True)), k + 1)

        for batch in batches:
            for queries, asked_by, x, ids in zip(*(batch.column(c) for c in ("query", "asked", "embedding", "ids")), strict=True):
                query, vec, score = _compare(
                    as_matrix(asked_by.values).astype(float), as_matrix(x.values).astype(float), k + 1
                )
                counts = ids.values.value_lengths().to_numpy().astype(np.int64)
                begins = np.cumsum(counts) - counts
                own = counts[vec]
                at = np.repeat(begins[vec] - (np.cumsum(own) - own), own) + np.arange(own.sum())
                held.append((
                    np.repeat(queries.values.to_numpy()[query], own), ids.values.flatten().to_numpy()[at], np.repeat(score, own)
                ))
                size += len(at)
                if size > HELD_ROWS:
                    held, size = [settled()], 0
        if held:
            yield pa.record_batch(list(settled()), ["query", "vec_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    def answered(visits: DataFrame) -> DataFrame:
        # Every block of queries meets every block of its list.
        packed = _in_blocks(visits.withColumnRenamed("embedding", "asked"), block, "query")[0].drop("block")
        met = packed.join(F.broadcast(blocks), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pairs = met.join(filed, ["list", "block"]).select("query", "asked", "embedding", "ids")
        found = pairs.mapInArrow(search, "query long, vec_id long, score double")
        best = found.withColumn("turn", F.dense_rank().over(order)).where(F.col("turn") <= k + 1)
        return best.groupBy("query").agg(F.sort_array(F.collect_set(F.struct("turn", "vec_id", "score"))).alias("best"))

    best = stored(answered(stored(_in_lists(asked, lists, True), "visits")), "best")
    # A query whose lists held too few vectors looks through all lists.
    short = best.where(F.size("best") < min(k + 1, points.agg(F.sum(F.size("ids"))).first()[0]))
    if not short.isEmpty():
        every = F.explode(F.sequence(F.lit(0), F.lit(len(lists.graph.centres) - 1)))
        again = asked.join(short, "query", "left_semi").select(every.alias("list"), *asked.columns)
        best = best.join(short, "query", "left_anti").union(answered(again))

    answers = asked.join(best, "query").select("embedding", "best")
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return salted_join(asking, answers, "embedding", spread_by="query_id").select(
        "query_id", F.posexplode(others).alias("rank", "other")
    ).select("query_id", (F.col("rank") + 1).alias("rank"), "other.vec_id", "other.score")

"""Groups of near-duplicate documents by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the document by n-gram
incidence matrix with its transpose. Size bounds keep most of it from being
computed: two documents that are similar enough share one of the few n-grams
that come first in a common order of each. Documents connected by such n-grams
form a block, and each block's product is accumulated over slices of n-grams.
Blocks of many documents are cut into pairs of smaller blocks.

The order puts n-grams first that few documents hold. So a passage that many
documents share does not connect them, and a document with enough n-grams of
its own meets no other. To learn how many documents hold each n-gram, every
task sends its n-grams to the blocks of the key space that they fall into, and
gets back those that others hold too. Documents with equal n-gram sets count as
one from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.components import connected
from itemflow.llm.counts import block_of, key_blocks
from itemflow.llm.storage import extended, stored, unused
from itemflow.llm.text import BASE, Texts, chunks, mix, owner, windows
from itemflow.operators.skew import salted_join

WORDS = 5
MIN_PERCENT = 80
# Upper bytes of an n-gram's hash that stand for it while n-grams are counted.
KEY_BYTES = 6
# Documents in one block of a matrix product, and n-grams in one slice of it.
BLOCK_DOCUMENTS = 1_000
SLICE_GRAMS = 2_048
# N-grams of a block that are sorted at once; those of long texts take several turns.
SORTED_GRAMS = 1_000_000
# Size of the table of sets that meet others, for each of them, up to the largest size.
BITS_PER_NODE = 16
MAX_TABLE_BYTES = 256 << 20
# N-grams that a task holds before it ships them.
HELD_GRAMS = 1_500_000


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, text after text, and the index where each text's begin.

    A text with fewer words than an n-gram has its whole sequence as its only one.
    """
    lower = texts.lower()
    starts, ends, first = lower.words()
    hashes = lower.hashes(starts, ends)
    grams, at = windows(hashes, first, WORDS)
    of = owner(first)[at]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < WORDS))
    whole = []
    for i in short:
        code = np.array([first[i + 1] - first[i]], np.uint64)
        for k in range(first[i], first[i + 1]):
            code = code * BASE + hashes[k]
        whole.append(code)
    grams = np.concatenate((grams, mix(np.concatenate([np.zeros(0, np.uint64), *whole]))))
    of = np.concatenate((of, short))
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[fresh], np.searchsorted(of[fresh], np.arange(len(texts) + 1))


def set_ids(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit id of each text's set; equal sets have equal ids."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ BASE), dtype=np.uint64)))
    return mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def _narrow(grams: np.ndarray) -> bytes:
    """The upper bytes of each hash."""
    return grams.view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES :].tobytes()


def _widened(data: pa.Scalar) -> np.ndarray:
    upper = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, KEY_BYTES)
    whole = np.zeros((len(upper), 8), np.uint8)
    whole[:, 8 - KEY_BYTES :] = upper
    return whole.view(np.uint64).ravel()


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers in ascending order, which take about a byte each."""
    return pa.compress(np.diff(numbers, prepend=0).astype(np.uint32).tobytes(), "zstd", asbytes=True)


def _spread(data: pa.Scalar, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data.as_buffer(), 4 * count, "zstd"), np.uint32).astype(np.int64))


def shared_grams(documents: DataFrame) -> DataFrame:
    """The n-grams that several sets hold, sent back to where the sets came from.

    Each shipment is a number of sets that one task has sent off together.
    Rows are ``shipment, owners, grams, holders``: the places of the owners in
    the shipment, their shared n-grams and how many sets hold each. One row of
    each shipment has its ``nodes`` and ``sizes`` instead.
    """
    blocks = key_blocks(documents.sparkSession)
    names = ["block", "shipment", "owners", "grams", "holders", "nodes", "sizes"]
    schema = "block int, shipment long, owners binary, grams binary, holders binary, nodes binary, sizes binary"

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
        return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    def ship(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        nodes = np.array(list(held), np.int64)
        sizes = np.array([len(grams) for grams in held.values()], np.uint32)
        grams = np.concatenate(list(held.values()))
        # Equal shipments share a number, so a task that runs again sends the same.
        place = np.arange(len(nodes), dtype=np.uint64)
        shipment = int(mix(nodes.view(np.uint64) + place * BASE).sum(dtype=np.uint64).view(np.int64))
        owners = np.repeat(np.arange(len(nodes)), sizes)
        block = block_of(grams, blocks)
        order = np.argsort(block, kind="stable")
        grams, owners = grams[order], owners[order]
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = [
            (int(b), shipment, _squeezed(owners[cuts[b] : cuts[b + 1]]), _narrow(grams[cuts[b] : cuts[b + 1]]), None, None, None)
            for b in np.flatnonzero(np.diff(cuts))
        ]
        return batch_of([*rows, (-1 - abs(shipment) % blocks, shipment, None, None, None, nodes.tobytes(), sizes.tobytes())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for _, _, texts in chunks(batch.column("text")):
                grams, begins = shingle_sets(texts)
                for row, node in enumerate(set_ids(grams, begins).tolist()):
                    own = grams[begins[row] : begins[row + 1]]
                    if len(own) and node not in held:
                        held[node] = own.copy()
                        size += len(own)
                if size >= HELD_GRAMS:
                    yield ship(held)
                    held, size = {}, 0
        if size:
            yield ship(held)

    def answer(block: pa.Table) -> pa.Table:
        if block["block"][0].as_py() < 0:
            return block
        grams = [_widened(x) for x in block["grams"]]
        keys = np.concatenate(grams)
        order = np.argsort(keys)
        ordered = keys[order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(heads, len(keys)))
        holders = np.empty(len(keys), np.uint16)
        holders[order] = np.repeat(np.minimum(counts, 2**16 - 1), counts)
        rows, at = [], 0
        for shipment, owners, own in zip(block["shipment"], block["owners"], grams, strict=True):
            number = holders[at : at + len(own)]
            several = number > 1
            at += len(own)
            if several.any():
                places = _squeezed(_spread(owners, len(own))[several])
                rows.append((0, shipment.as_py(), places, _narrow(own[several]), number[several].tobytes(), None, None))
        return pa.Table.from_batches([batch_of(rows)])

    sent = documents.select("text").mapInArrow(send, schema)
    return sent.groupBy("block").applyInArrow(answer, schema).drop("block")


def leading_grams(owners: np.ndarray, grams: np.ndarray, holders: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which shared n-grams lead their set: with all unshared ones, as many as a similar set cannot all lack.

    Those that few sets hold come first.
    """
    shared = np.bincount(owners, minlength=len(sizes))
    lead = sizes - -(-MIN_PERCENT * sizes // 100) + 1 - (sizes - shared)
    order = np.lexsort((grams, holders, owners))
    begins = np.cumsum(shared) - shared
    leading = np.zeros(len(grams), bool)
    leading[order] = np.arange(len(grams)) - begins[owners[order]] < lead[owners[order]]
    return leading


def size_class(sizes: np.ndarray) -> np.ndarray:
    """A number for the size of a set; sets that may be similar are at most one class apart."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / MIN_PERCENT) + 1e-9).astype(np.uint8)


def _chains(keys: np.ndarray, classes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges, each once, that connect the nodes of each key whose classes are next to each other.

    Also returns the index of one node for every key and class, in order of the keys.
    """
    order = np.lexsort((nodes, classes, keys))
    keys, classes, nodes = keys[order], classes[order].astype(np.int64), nodes[order]
    same = keys[1:] == keys[:-1]
    near = np.flatnonzero(same & (np.diff(classes) <= 1)) + 1
    heads = np.flatnonzero(np.append(True, ~same | (np.diff(classes) != 0))) if len(keys) else np.zeros(0, np.int64)
    # Within a class all nodes link to the first; the first one links to the first of the class before.
    group = np.searchsorted(heads, near, side="right") - 1
    target = np.where(heads[group] == near, heads[np.maximum(group - 1, 0)], heads[group])
    pairs = np.stack((nodes[near], nodes[target]), axis=1)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0), order[heads]


def candidate_edges(documents: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all sets with a leading n-gram in common.

    Every shipment first connects its own sets and passes on one for each n-gram and size,
    so an n-gram that very many documents hold takes up little more than the others.
    Sets of too different sizes are not connected.
    """
    blocks = key_blocks(documents.sparkSession)
    names = ["block", "keys", "classes", "nodes"]
    schema = "block int, keys binary, classes binary, nodes binary"

    def ship(keys: np.ndarray, classes: np.ndarray, nodes: np.ndarray) -> pa.Table:
        pairs, first = _chains(keys, classes, nodes)
        keys, classes, nodes = keys[first], classes[first], nodes[first]
        cuts = np.searchsorted(block_of(keys, blocks), np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(cuts))
        rows = [(int(b), *(part[cuts[b] : cuts[b + 1]] for part in (keys, classes, nodes))) for b in full]
        if len(pairs):
            rows.append((-1 - int(pairs[0, 0] % blocks), pairs[:, 0], classes[:0], pairs[:, 1]))
        columns = [pa.array([row[0] for row in rows], pa.int32())]
        columns += [pa.array([row[i].tobytes() for row in rows], pa.binary()) for i in (1, 2, 3)]
        return pa.table(columns, names)

    def lead(shipment: pa.Table) -> pa.Table:
        table = shipment.filter(shipment["nodes"].is_valid())
        nodes = np.frombuffer(table["nodes"][0].as_buffer(), np.int64)
        sizes = np.frombuffer(table["sizes"][0].as_buffer(), np.uint32).astype(np.int64)
        rows = shipment.filter(shipment["grams"].is_valid())
        if not len(rows):
            return ship(np.zeros(0, np.uint64), np.zeros(0, np.uint8), nodes[:0])
        grams = [_widened(x) for x in rows["grams"]]
        owners = np.concatenate([_spread(x, len(own)) for x, own in zip(rows["owners"], grams, strict=True)])
        holders = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in rows["holders"]])
        grams = np.concatenate(grams)
        leading = leading_grams(owners, grams, holders, sizes)
        return ship(grams[leading], size_class(sizes)[owners[leading]], nodes[owners[leading]])

    def connect(block: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in block["keys"]])
        classes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in block["classes"]])
        nodes = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in block["nodes"]])
        # Edges that the tasks have found by themselves come under numbers below zero.
        found = block["block"][0].as_py() < 0
        pairs = np.stack((keys.view(np.int64), nodes), axis=1) if found else _chains(keys, classes, nodes)[0]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    led = shared_grams(documents).groupBy("shipment").applyInArrow(lead, schema)
    return led.groupBy("block").applyInArrow(connect, "a long, b long")


def sets_in(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, text`` for the documents whose set is among ``nodes``, and possibly a few others.

    A table of bits of bounded size tells most other documents apart before
    their texts are shuffled. Each task gives one text for each set.
    """
    blocks = key_blocks(documents.sparkSession)
    width = int(min(nodes.count() * BITS_PER_NODE // 8, MAX_TABLE_BYTES) // blocks + 64)

    def mark(block: pa.Table) -> pa.Table:
        on = np.zeros(width * 8, bool)
        on[mix(block["node"].to_numpy().view(np.uint64)) % np.uint64(width * 8)] = True
        bits = pa.array([np.packbits(on, bitorder="little").tobytes()], pa.binary())
        return pa.table({"block": block["block"][:1], "bits": bits})

    dealt = nodes.select("node", F.pmod("node", F.lit(blocks)).cast("int").alias("block"))
    marked = dealt.groupBy("block").applyInArrow(mark, "block int, bits binary").toArrow()
    table = np.zeros((blocks, width), np.uint8)
    for block, row in zip(marked["block"].to_pylist(), marked["bits"], strict=True):
        table[block] = np.frombuffer(row.as_buffer(), np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, stop, texts in chunks(batch.column("text")):
                grams, begins = shingle_sets(texts)
                node = set_ids(grams, begins)
                slot = mix(node.view(np.uint64)) % np.uint64(width * 8)
                byte = shared.value[node % blocks, slot >> np.uint64(3)]
                on = (byte >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                rows = []
                for row in np.flatnonzero(on & (np.diff(begins) > 0)):
                    if int(node[row]) not in seen:
                        seen.add(int(node[row]))
                        rows.append(row)
                if rows:
                    part = batch.column("text").slice(start, stop - start).take(pa.array(rows))
                    yield pa.record_batch([pa.array(node[rows]), part], ["node", "text"])

    return documents.select("text").mapInArrow(select, "node long, text string")


def _incidence(grams: np.ndarray, of: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Slices of the matrix that says which of ``n`` sets hold which n-grams."""
    order = np.argsort(grams, kind="stable")
    grams, of = grams[order], of[order]
    number = np.cumsum(np.append(True, grams[1:] != grams[:-1])[: len(grams)]) - 1
    # An n-gram of one set only adds to no overlap.
    several = np.bincount(number)[number] > 1
    of, number = of[several], np.unique(number[several], return_inverse=True)[1]
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + 1 + SLICE_GRAMS, SLICE_GRAMS))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        slice_ = np.zeros((n, SLICE_GRAMS), np.float32)
        slice_[of[low:high], number[low:high] % SLICE_GRAMS] = 1
        yield slice_


def block_links(nodes: np.ndarray, sets: list[np.ndarray], split: int) -> np.ndarray:
    """Edges that connect the sets before ``split`` and the similar ones from it on as all their pairs do."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    overlap = np.zeros((split, n - split), np.float32)
    turns = int(sizes.sum() // SORTED_GRAMS + 1)
    bounds = np.arange(1, turns, dtype=np.uint64) * np.uint64((2**64 - 1) // turns)
    cuts = np.stack([np.concatenate(([0], np.searchsorted(s, bounds), [len(s)])) for s in sets])
    for turn in range(turns):
        low, high = cuts[:, turn], cuts[:, turn + 1]
        grams = np.concatenate([s[i:j] for s, i, j in zip(sets, low, high, strict=True)])
        for slice_ in _incidence(grams, np.repeat(np.arange(n), high - low), n):
            overlap += slice_[:split] @ slice_[split:].T
    roots = np.arange(n)
    for a, row in enumerate(overlap):
        similar = (100 + MIN_PERCENT) * row.astype(np.int64) >= MIN_PERCENT * (sizes[a] + sizes[split:])
        met = roots[split:][similar]
        apart = met[met != roots[a]]
        if len(apart):
            roots[np.isin(roots, apart)] = roots[a]
    joined = np.flatnonzero(roots != np.arange(n))
    return np.stack((nodes[joined], nodes[roots[joined]]), axis=1)


def _near_pivot(members: DataFrame) -> DataFrame:
    """``root, node, near``: whether each member of a block is similar to the set in ``pivot``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, pivot = None, np.zeros(0, np.uint64)
        for batch in batches:
            roots, near = batch.column("root").to_pylist(), []
            for start, stop, texts in chunks(batch.column("text")):
                grams, begins = shingle_sets(texts)
                for k in range(stop - start):
                    if roots[start + k] != root:
                        root = roots[start + k]
                        (_, _, text), = chunks(batch.column("pivot").slice(start + k, 1))
                        pivot = shingle_sets(text)[0]
                    own = grams[begins[k] : begins[k + 1]]
                    both = len(np.intersect1d(own, pivot, assume_unique=True))
                    near.append((100 + MIN_PERCENT) * both >= MIN_PERCENT * (len(own) + len(pivot)))
            yield pa.record_batch([batch.column("root"), batch.column("node"), pa.array(near, pa.bool_())], ["root", "node", "near"])

    return members.select("root", "node", "text", "pivot").mapInArrow(compare, "root long, node long, near boolean")


def _links(rows: DataFrame) -> DataFrame:
    """Edges ``a, b`` of all blocks, given ``root, i, j, side, node, text`` with each block's rows together, side 0 first."""

    def solve(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if held:
            side, nodes, sets = zip(*held, strict=True)
            pairs = block_links(np.array(nodes), list(sets), side.count(0))
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("root", "i", "j", "side", "node")), strict=True))
            for start, stop, texts in chunks(batch.column("text")):
                grams, begins = shingle_sets(texts)
                for k, (*key, side, node) in enumerate(rows[start:stop]):
                    if key != block:
                        yield from solve(held)
                        block, held = key, []
                    # A copy, so that the n-grams of the other texts can be freed.
                    held.append((side, node, grams[begins[k] : begins[k + 1]].copy()))
        yield from solve(held)

    return rows.mapInArrow(links, "a long, b long")


def similar_sets(members: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect the sets of each block as all pairs of similar ones do.

    ``members`` has ``root, node, text``, where ``root`` is a node of the block.
    All sets are compared with that one first. Those similar to it need no
    comparison among each other, so only the rest meets the whole block, part
    by part. A large group of copies of one text costs one comparison for each.
    """
    pivots = members.where("node = root").select("root", F.col("text").alias("pivot"))
    met = stored(_near_pivot(salted_join(members.where("node <> root"), pivots, "root", spread_by="node")), "near_pivots")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias(name))

    far = met.where("not near").select("root", "node")
    sizes = parts(far, "i_parts").join(parts(met, "j_parts"), "root")
    left = salted_join(members, sizes, "root", spread_by="node")

    def part(of: str) -> Column:
        return F.pmod(F.hash("node"), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    rest = left.join(far, ["root", "node"], "left_semi").select(
        "root", part("i_parts").alias("i"), every("j_parts").alias("j"), F.lit(0).alias("side"), "node", "text"
    )
    whole = left.select("root", every("i_parts").alias("i"), part("j_parts").alias("j"), F.lit(1).alias("side"), "node", "text")
    order = ["root", "i", "j"]
    dealt = rest.union(whole).repartition(key_blocks(members.sparkSession) // 4, *order).sortWithinPartitions(*order, "side")
    return _links(dealt).union(met.where("near").select("node", "root"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row ``doc_id, n_shingles, component_id`` for each document.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word n-grams is at least 0.8; A-Z counts as lower case. The component
    is the smallest ``doc_id`` that links lead to, its own included. Null and
    empty texts have no n-grams and stand alone. Rows that repeat an id are
    compared each by its own text.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in chunks(batch.column("text")):
                grams, begins = shingle_sets(texts)
                sizes = np.diff(begins)
                ids = pa.array(set_ids(grams, begins), mask=sizes == 0)
                yield pa.record_batch([batch.column("doc_id").slice(start, stop - start), pa.array(sizes), ids], ["doc_id", "n_shingles", "node"])

    texts = documents.select("doc_id", "text")
    measured = stored(texts.mapInArrow(measure, extended(texts.select("doc_id"), "n_shingles long, node long")), "shingles")
    blocks = stored(connected(candidate_edges(texts)), "candidate_blocks")
    members = stored(sets_in(texts, blocks).join(blocks, "node").dropDuplicates(["node"]), "candidate_sets")
    roots = connected(similar_sets(members)).withColumnRenamed("root", "linked")

    grouped = measured.join(roots, "node", "left").withColumn("linked", F.coalesce("linked", "node"))
    grouped = stored(grouped, "linked_documents")
    smallest = grouped.where("linked is not null").groupBy("linked").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("_n"))
    smallest = stored(smallest.where("_n > 1").drop("_n"), "components")
    return grouped.join(smallest, "linked", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    A null id comes after all others. Of rows with the same id in one group, one
    is kept; rows in different groups are kept whether or not their ids differ.
    """
    # Rows with equal ids and texts share a key, which takes less room than a copy of the texts.
    name = unused(documents, "key")
    text = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    keyed = documents.withColumn(name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *text))
    groups = near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"))
    kept = groups.where("component_id = doc_id").groupBy(F.col("doc_id").alias(name)).agg(
        ((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("several")
    )
    kept = stored(kept, "kept_documents")
    once = keyed.join(kept.where("not several"), name, "left_semi")
    repeated = keyed.join(kept.where("several"), name, "left_semi").dropDuplicates([name])
    return once.union(repeated).drop(name)

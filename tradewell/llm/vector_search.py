"""Nearest neighbours by cosine over balanced posting lists.

A bounded sample is bisected until its parts are of like size; the parts' centres
head the posting lists.  A vector near a border goes to every list whose centre is
almost as near as the nearest one, so its neighbours across the border find it.
A query reads the lists whose centres are not much farther than its nearest one.

Lists of near centres stand on one shelf.  A vector travels once to each shelf that
has a list for it, so what is moved grows with the shelves and not with the lists.
A task holds the vectors of a shelf while its queries pass by in batches, and keeps
only the nearest, so it never holds all queries or scores.  What is farther from a query than
the nearest vectors of the sample is passed over at once.

Of equal vectors only the smallest ids are posted, which is all a result can name,
and a full shelf is read in blocks, so no task depends on how often one vector
occurs or on how full a shelf is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewell.workspace import new_location

#: Vectors that the lists' centres are learned from, at most.
SAMPLE = 100_000
#: Vectors that a list is meant to hold, lists at most, and vectors of a shelf that a task reads at once.
LIST, LISTS, BLOCK = 400, 4096, 600_000
#: Shelves at most, which is also the most lists of a shelf, as a number's bits name them.
SHELVES = 64
#: Lists that hold a vector at most, and how much farther than the nearest centre theirs may be.
COPIES, BORDER = 2, 1.04
#: The same for the lists that a query reads.
PROBES, REACH = 640, 1.35
#: More than single precision can be off in a cosine.
SLACK = 1e-5


@dataclass
class Centres:
    """The centres of all posting lists, as unit vectors; neighbours in number are near each other."""

    points: np.ndarray

    @staticmethod
    def learned(sample: np.ndarray, lists: int, seed: int = 7) -> Centres:
        """Bisect the unit vectors of ``sample`` into ``lists`` parts of like size."""
        rng, points = np.random.default_rng(seed), []

        def bisect(part: np.ndarray, lists: int) -> None:
            if lists < 2 or len(part) < 2:
                points.append(part.mean(0))
                return
            ends, cut = part[rng.choice(len(part), 2, replace=False)], max(1, len(part) * (lists // 2) // lists)
            for _ in range(6):
                side = np.argsort(part @ (ends[0] - ends[1]), kind="stable")
                ends = np.stack([part[side[cut:]].mean(0), part[side[:cut]].mean(0)])
            bisect(part[side[:cut]], lists // 2)
            bisect(part[side[cut:]], lists - lists // 2)

        bisect(sample, lists)
        found = np.stack(points)
        return Centres((found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)).astype(np.float32))

    def lists(self, unit: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``unit`` and a list: its ``width`` nearest, at most ``ratio`` times as far as the nearest one."""
        near = unit.astype(np.float32) @ self.points.T
        most = near.max(1)
        edge = np.minimum(1 - (ratio * np.sqrt(np.maximum(2 - 2 * most, 0)) + 1e-3) ** 2 / 2, most)
        row, found = np.divmod(np.flatnonzero(near >= edge[:, None]), len(self.points))
        order = np.lexsort((-near[row, found], row))
        row, found = row[order], found[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < width
        return row[kept], found[kept]

    def shelves(self, unit: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same lists by row and shelf, as the bits of a number."""
        size = -(-len(self.points) // SHELVES)
        row, found = self.lists(unit, width, ratio)
        places, at = np.unique(row * SHELVES + found // size, return_inverse=True)
        lists = np.zeros(len(places), np.int64)
        np.bitwise_or.at(lists, at, np.int64(1) << (found % size))
        return *np.divmod(places, SHELVES), lists


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares of very large or small components stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 1024) for batch in batches for at in range(0, len(batch), 1024))


def _rows(part: pa.RecordBatch, row: np.ndarray, shelf: np.ndarray, block: np.ndarray, lists: np.ndarray, edge: pa.Array) -> pa.RecordBatch:
    at = pa.array(row)
    return pa.RecordBatch.from_pydict({"shelf": pa.array(shelf, pa.int32()), "block": pa.array(block, pa.int32()), "lists": pa.array(lists),
                                       "edge": edge, "id": part["id"].take(at), "vector": part["vector"].take(at)})


def _posted(centres: Centres, blocks: np.ndarray) -> Callable:
    """Each vector once for every shelf that has lists for it, in one block of the shelf."""
    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            row, shelf, lists = centres.shelves(_unit(_matrix(part["vector"])), COPIES, BORDER)
            yield _rows(part, row, shelf, part["entry"].to_numpy()[row] % blocks[shelf], lists, pa.nulls(len(row), pa.float32()))

    return posted


def _asked(centres: Centres, blocks: np.ndarray, sample: np.ndarray, k: int) -> Callable:
    """Each query once for every block of the shelves that it reads, with the least cosine its ``k`` nearest can have."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            unit = _unit(_matrix(part["vector"]))
            row, shelf, lists = centres.shelves(unit, PROBES, REACH)
            times = blocks[shelf]
            block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            edge = np.full(len(unit), -2, np.float32)
            if len(sample) >= k:  # k parts of the sample have a vector each that is as near as the least of their nearest
                edge = np.min([(unit.astype(np.float32) @ x.T).max(1) for x in np.array_split(sample, k)], axis=0) - SLACK
            row, shelf, lists = (np.repeat(x, times) for x in (row, shelf, lists))
            yield _rows(part, row, shelf, block, lists, pa.array(edge[row], pa.float32()))

    return asked


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best of every query are, each id once and ties by id."""
    order = np.lexsort((ids, -np.round(score, 12), query))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[fresh]
    return order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]


def _search(held: dict[int, tuple[np.ndarray, np.ndarray]], asked: pa.RecordBatch, k: int, most: int = 1_000_000) -> pa.RecordBatch:
    """The ``k`` nearest for each query among the ids and vectors of the lists that it reads."""
    reads, edge, asking = asked["lists"].to_numpy(), asked["edge"].to_numpy().copy(), _unit(_matrix(asked["vector"]))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def shortened(found: list[tuple[np.ndarray, ...]]) -> list[tuple[np.ndarray, ...]]:
        query, ids, score = (np.concatenate(x) for x in zip(*found))
        kept = _best(query, ids, score, k)
        last = kept[k - 1:][query[kept[k - 1:]] == query[kept[:max(len(kept) - k + 1, 0)]]]
        edge[query[last]] = np.maximum(edge[query[last]], score[last] - SLACK)
        return [(query[kept], ids[kept], score[kept])]

    for n, (ids, vectors) in held.items():
        readers = np.flatnonzero(reads >> n & 1)
        own = _unit(vectors) if len(readers) else vectors
        rough, step = own.astype(np.float32).T, max(1, 2 * most // len(ids))
        for some in (readers[at:at + step] for at in range(0, len(readers), step)):
            row, col = np.divmod(np.flatnonzero(asking[some].astype(np.float32) @ rough >= edge[some, None]), len(ids))
            for at in range(0, len(row), 65_536):
                q, c = some[row[at:at + 65_536]], col[at:at + 65_536]
                found.append((q, ids[c], (asking[q] * own[c]).sum(1)))
            if sum(len(f[0]) for f in found[1:]) > most:
                found = shortened(found)
    query, ids, score = shortened(found)[0]
    return pa.RecordBatch.from_pydict({"entry": asked["id"].take(pa.array(query)), "vec_id": pa.array(ids), "score": pa.array(score)})


def _closest(k: int) -> Callable:
    """The ``k`` nearest vectors for each query of a block; rows come by block, its vectors before its queries."""
    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pieces, held = None, {}, {}
        for batch in batches:
            kinds = np.stack([batch["shelf"].to_numpy(), batch["block"].to_numpy(), batch["edge"].is_valid().to_numpy(zero_copy_only=False)])
            cuts = [0, *(np.flatnonzero((np.diff(kinds) != 0).any(0)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, (shelf, block, asks) = batch.slice(start, end - start), kinds[:, start].tolist()
                if place != (shelf, block):
                    place, pieces, held = (shelf, block), {}, {}
                if asks:
                    while pieces:
                        n, found = pieces.popitem()
                        held[n] = tuple(np.concatenate(x) for x in zip(*found))
                    yield _search(held, part, k)
                    continue
                lists, ids, vectors = part["lists"].to_numpy(), part["id"].to_numpy(), _matrix(part["vector"])
                for n in range(SHELVES):
                    if len(at := np.flatnonzero(lists >> n & 1)):
                        pieces.setdefault(n, []).append((ids[at], vectors[at]))

    return closest


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows ask.  A
    row never finds its own id; ties go to the smaller id; with fewer candidates all
    are found.  Vectors that are null, zero or not finite take no part, nor do null
    ids and vectors shorter or longer than most.  Of rows that repeat an id, the
    smallest vector counts.
    """
    spark = vectors.sparkSession

    def written(table: DataFrame) -> DataFrame:
        path = new_location(spark, "vectors")
        table.write.parquet(path)
        return spark.read.parquet(path)

    vector = F.col("embedding")
    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    keys = [F.xxhash64("vector").alias("entry"), F.size("vector").alias("size")]
    known = written(rows.select("vec_id", *keys))
    if not known.groupBy("vec_id").count().where("count > 1").isEmpty():
        rows = written(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))
        known = written(rows.select("vec_id", *keys))
    sizes = known.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = sizes[0]
    known, rows = known.where(F.col("size") == size), rows.select("*", *keys).where(F.col("size") == size)

    last = known.select("entry").distinct().orderBy("entry").limit(SAMPLE).agg(F.max("entry")).first()[0]
    sample = rows.where(F.col("entry") <= last).dropDuplicates(["entry"]).orderBy("entry").select("vector").toArrow()["vector"]
    sample = _unit(_matrix(sample.combine_chunks())).astype(np.float32)
    centres = Centres.learned(sample, min(LISTS, count // LIST + 1))
    held = np.zeros(SHELVES)
    for at in range(0, len(sample), 1024):
        held += np.bincount(centres.shelves(sample[at:at + 1024], COPIES, BORDER)[1], minlength=SHELVES)
    blocks = 1 + (held / len(sample) * count / BLOCK).astype(np.int64)

    # A result names k ids of one vector at most, and its own id is passed over.
    least = Window.partitionBy("entry").orderBy("vec_id")
    beyond = written(known.select("entry", "vec_id", F.row_number().over(least).alias("n")).where(F.col("n") <= k + 2)
                     .where(F.col("n") == k + 2).select("entry", F.col("vec_id").alias("beyond")))
    few = rows if beyond.isEmpty() else rows.join(beyond, "entry", "left").where("beyond IS NULL OR vec_id < beyond")
    asking = rows.where(queries).dropDuplicates(["entry"])
    shape = f"shelf int, block int, lists long, edge float, id long, vector {rows.schema['vector'].dataType.simpleString()}"
    posted = few.select(F.col("vec_id").alias("id"), "entry", "vector").mapInArrow(
        _posted(centres, blocks), shape)
    asked = asking.select(F.col("entry").alias("id"), "entry", "vector").mapInArrow(
        _asked(centres, blocks, sample, k + 1), shape)
    # Vectors have no edge, and nulls come first.
    together = posted.union(asked).repartition("shelf", "block").sortWithinPartitions("shelf", "block", "edge")
    pairs = together.mapInArrow(_closest(k + 1), "entry long, vec_id long, score double")
    # A vector found on several shelves counts once; scores are rounded where only the order of additions differs.
    once = pairs.repartition("entry").groupBy("entry", "vec_id").agg(F.max("score").alias("score"))
    order = [F.desc(F.round("score", 12)), F.col("vec_id")]
    best = once.withColumn("n", F.row_number().over(Window.partitionBy("entry").orderBy(*order))).where(F.col("n") <= k + 1)
    named = known.where(queries).select(F.col("vec_id").alias("query_id"), "entry")
    found = named.join(best, "entry").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Join documents whose sets of word n-grams are alike, by vertical partitioning.

Texts with the same set are one node.  Nodes that agree in one of many bands
of set minima form groups; at the least Jaccard similarity that counts, two sets
miss each other in all bands less than once in a billion times.  Within a group the
overlap of every pair is counted exactly: the global order of n-grams is cut into
vertical fragments, each fragment gives partial overlaps of all pairs as one
product of matrices, and the parts are summed per pair.

A large group is dealt out as pairs of blocks with a bounded number of n-grams,
so no task holds a whole group, and a block reports at most one link for each
node, so pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradewell.operators.graph import components
from tradewell.llm.shingles import minima, mixed, shingle_set
from tradewell.workspace import new_location

WIDTH, PERCENT = 4, 85
#: Minima in a band, and how often at most two sets of the least similarity that counts miss each other in all bands.
ROWS, MISSED = 6, 1e-9
#: N-grams and nodes in one block of a group.
BLOCK_GRAMS, BLOCK_NODES = 1_000_000, 400
#: N-grams whose partial overlaps are counted at once.
FRAGMENT = 4096

_SEEN = "doc_id long, text_key long, n_shingles long, node long, bands array<long>"


def _nodes(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document the size of its set, the set's hash as ``node``, and the hashes of its bands."""
    count = ceil(log(MISSED) / log(1 - (percent / 100) ** ROWS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(count, dtype=np.uint64)
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in batch.column(2).cast(pa.binary()):
                grams = shingle_set(text.as_py() or b"", width)
                sizes.append(len(grams))
                nodes.append(xxh3_64_intdigest(grams.tobytes()) - 2**63 if len(grams) else None)
                if not len(grams):
                    bands.append(None)
                    continue
                key = salt
                for row in minima(grams, count * ROWS).reshape(ROWS, count):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "node", "bands"])

    path = new_location(documents.sparkSession, "shingle-sets")
    documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(scan, _SEEN).write.parquet(path)
    return documents.sparkSession.read.schema(_SEEN).parquet(path)


def _groups(seen: DataFrame) -> DataFrame:
    """``node`` and ``group`` of the nodes that share a band with another one."""
    banded = seen.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top")
    edges = banded.join(shared, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(edges).withColumnRenamed("component", "group")


def _units(members: DataFrame, percent: int) -> DataFrame:
    """Deal each group out to ``unit``s so that every two members that can be alike meet in one.

    Members are sorted into classes by the power of two below their size; a class
    has as many blocks as bound its n-grams and nodes.  A member meets all blocks of its
    own class, and those of a neighbouring class if its size is near enough.
    """
    members = members.withColumn("class", F.floor(F.log2("n_shingles")).cast("int"))
    blocks = members.groupBy("group", "class").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_NODES)).cast("int").alias("blocks"))
    above = blocks.select("group", (F.col("class") - 1).alias("class"), F.col("blocks").alias("above"))
    below = blocks.select("group", (F.col("class") + 1).alias("class"), F.col("blocks").alias("below"))
    blocks = blocks.join(above, ["group", "class"], "left").join(below, ["group", "class"], "left")
    dealt = members.join(blocks, ["group", "class"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    each = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    unit = lambda low, i, kind, j: F.struct(low.alias("class"), i.alias("i"), F.lit(kind).alias("kind"), j.alias("j"))
    level, block, size = F.col("class"), F.col("block"), F.col("n_shingles")
    same = F.transform(each(F.col("blocks")), lambda j: unit(level, F.least(block, j), 0, F.greatest(block, j)))
    up = F.when(size * 100 >= percent * F.pow(F.lit(2), level + 1), F.col("above"))
    down = F.when(size * percent <= 100 * F.pow(F.lit(2), level), F.col("below"))
    larger = F.transform(each(up), lambda j: unit(level, block, 1, j))
    smaller = F.transform(each(down), lambda j: unit(level - 1, j, 1, block))
    return dealt.select("node", "text", "group", F.explode(F.concat(same, larger, smaller)).alias("unit"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of every two different sets, summed over vertical fragments of the order of all elements."""
    order, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    by = np.argsort(order, kind="stable")
    order, owner = order[by], owner[by]
    column = np.cumsum(np.r_[False, order[1:] != order[:-1]])
    shared = np.bincount(column)[column] > 1  # an element of one set adds to no pair
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    total = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        start, end = np.searchsorted(column, [first, first + FRAGMENT])
        part = np.zeros((len(sets), min(FRAGMENT, int(column[-1]) + 1 - first)), np.float32)
        part[owner[start:end], column[start:end] - first] = 1
        total += (part @ part.T).astype(np.int64)
    return total


def stars(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others."""
    size = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def _linked(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component`` of every row; no component without words."""
    seen = _nodes(documents, width, percent)
    groups = _groups(seen)
    # One document stands for each node; its set is made again from its text.
    one = seen.where("node is not null").groupBy("node").agg(
        F.min(F.struct("text_key", "doc_id")).alias("one"), F.first("n_shingles").alias("n_shingles"))
    chosen = one.join(groups, "node").select("node", "group", "n_shingles", "one.*")
    texts = documents.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("key"))
    members = texts.join(chosen, (texts["key"] == chosen["text_key"]) & texts["id"].eqNullSafe(chosen["doc_id"]))

    def link(unit: pa.Table) -> pa.Table:
        found = dict(zip(unit["node"].to_pylist(), unit["text"].cast(pa.binary())))
        nodes = sorted(found)
        star = stars([shingle_set(found[n].as_py(), width) for n in nodes], percent)
        links = [(n, nodes[k]) for n, k in zip(nodes, star) if n != nodes[k]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = _units(members, percent).groupBy("group", "unit").applyInArrow(link, "a long, b long")
    return seen.join(components(links), "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component"))


def similar_documents(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (doc_id, text, ...).

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    ``doc_id`` reachable by links.  A document without words, or a null text, has an
    empty set and is linked with nothing.  Repeated rows are copies like any
    others.  A null id names a component only if no member has an id.
    """
    linked = _linked(documents, width, percent)
    names = linked.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return linked.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_copies(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group of linked documents: the one with the smallest id.

    Rows without words all stay.  Of rows that repeat both id and text, one stays.
    """
    linked = _linked(documents, width, percent).where("component is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = linked.groupBy("component").agg(F.min(row).alias("first"))
    rows = linked.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n")).join(first, "component")
    stays = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    rows = rows.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n", stays.alias("stays"))
    # The whole row is one column here, so no name of the input can clash.
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    kept = docs.join(rows.where("not stays"), same, "left_anti")
    repeated = rows.where("stays and n > 1")
    if not repeated.isEmpty():
        again = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
        kept = kept.join(repeated, same, "left_anti").unionByName(again)
    return kept.select("row.*")

"""A Merkle manifest of documents: one root digest for a dataset, and a proof for every row.

Each language has a tree over its rows, and one more tree joins the roots of all
languages.  A parent is the digest of its two children, or of one where the last
has no neighbour.

Trees are built in tasks that each take a bounded run of neighbouring nodes up
several levels.  Proofs come from pointer jumping: every node first holds its
sibling and points to its parent; then a node takes over the siblings and the
pointer of the node it points to, which doubles the distance each time, until all
leaves point to the root.  Nodes between the landings of later jumps are dropped,
so the looked-up side shrinks much faster than the distance grows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradewell.operators.ordering import number_within
from tradewell.workspace import new_location

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that one task builds from a run of 2 ** LEVELS neighbouring nodes.
LEVELS = 10

_NODES = "tree string, height int, level int, nth long, digest string, sibling binary"
_SCHEMA = pa.schema([("tree", pa.string()), ("height", pa.int32()), ("level", pa.int32()), ("nth", pa.int64()),
                     ("digest", pa.string()), ("sibling", pa.binary())])
# What a step of a proof does with its digest: the sibling stands left, right, or there is none.
_LEFT, _RIGHT, _ALONE = b"<", b">", b"="
_STEP = 33


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over all values in turn: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [F.col(v) if isinstance(v, str) else v for v in values]
    texts = [t.cast("string") for t in texts]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _siblings(pair: list[str]) -> list[bytes]:
    if len(pair) == 1:
        return [_ALONE + bytes(32)]
    return [_RIGHT + bytes.fromhex(pair[1]), _LEFT + bytes.fromhex(pair[0])]


def _upwards(nodes: pa.Table, levels: int) -> pa.Table:
    """Neighbouring nodes of one level with their siblings, and what stands above them for up to ``levels`` levels.

    Nodes of the last level have no sibling yet.
    """
    nodes = nodes.sort_by("nth")
    tree, height, level, first = (nodes.column(c)[0].as_py() for c in ("tree", "height", "level", "nth"))
    row, last = nodes.column("digest").to_pylist(), min(height, level + levels)
    rows = []
    while level < last:
        pairs = [row[k:k + 2] for k in range(0, len(row), 2)]
        steps = [step for pair in pairs for step in _siblings(pair)]
        rows += [(tree, height, level, first + k, *node) for k, node in enumerate(zip(row, steps))]
        row, first, level = [_digest(*pair) for pair in pairs], first // 2, level + 1
    rows += [(tree, height, level, first + k, digest, None) for k, digest in enumerate(row)]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def _built(leaves: DataFrame) -> tuple[DataFrame, int]:
    """All nodes of the trees over ``leaves`` (tree, nth from 0, digest), and the height of the tallest tree."""
    spark, path = leaves.sparkSession, new_location(leaves.sparkSession, "merkle-nodes")
    size = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    height = F.when(F.col("n") == 1, 0).otherwise(F.length(F.bin(F.col("n") - 1)))
    # Written, so that Spark knows how small the table is and leaves the leaves where they are.
    size.select("tree", height.cast("int").alias("height")).write.parquet(sizes := new_location(spark, "merkle-heights"))
    size = spark.read.parquet(sizes)
    tallest = size.agg(F.max("height")).first()[0] or 0
    levels = LEVELS  # a value of this process, which the tasks get
    open_, level = leaves.join(size, "tree").select("tree", "height", F.lit(0).alias("level"), "nth", "digest"), 0
    while True:
        # Dealt out by run: a tree that holds most rows is built by many tasks.
        runs = open_.withColumn("run", F.shiftright("nth", levels)).repartition("tree", "run").groupBy("tree", "run")
        runs.applyInArrow(lambda nodes: _upwards(nodes, levels), _NODES).write.parquet(f"{path}/from={level}")
        level += levels
        if level >= tallest:
            break
        done = spark.read.schema(_NODES).parquet(f"{path}/from={level - levels}")
        open_ = done.where((F.col("level") == level) & (F.col("height") > level)).drop("sibling")
    nodes = spark.read.schema(_NODES).parquet(path)
    return nodes.where(F.col("sibling").isNotNull() | (F.col("level") == F.col("height"))), tallest


def _jumped(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the pointer and the siblings of the node that each one points to; roots stay the target."""
    landed = above.select("tree", F.col("level").alias("up_level"), F.col("nth").alias("up_nth"), F.col("path").alias("more"),
                          F.col("up_level").alias("far_level"), F.col("up_nth").alias("far_nth"))
    return nodes.join(landed, ["tree", "up_level", "up_nth"], "left").select(
        "tree", "level", "nth", F.coalesce("far_level", "up_level").alias("up_level"), F.coalesce("far_nth", "up_nth").alias("up_nth"),
        F.concat("path", F.coalesce("more", F.lit(b""))).alias("path"))


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path`` of every leaf (tree, nth) up to its root, and ``root`` of every tree."""
    spark = leaves.sparkSession
    nodes, tallest = _built(leaves)
    held = nodes.select("tree", "level", "nth", (F.col("level") + 1).alias("up_level"), F.shiftright("nth", 1).alias("up_nth"),
                        F.coalesce("sibling", F.lit(b"")).alias("path"))
    proofs = held.where("level = 0")
    above, distance = held.where((F.col("level") > 0) & (F.col("level") < nodes["height"])), 1
    while distance < tallest:
        # The lookups of each jump are a small table of their own, which Spark broadcasts once its size allows.
        path = new_location(spark, "merkle-jumps")
        above.write.parquet(path)
        above = spark.read.schema(above.schema).parquet(path)
        proofs = _jumped(proofs, above)
        distance *= 2
        above = _jumped(above.where(F.col("level") % distance == 0), above)
    roots = nodes.where(F.col("level") == F.col("height")).select("tree", F.col("digest").alias("root"))
    return proofs.select("tree", "nth", "path"), roots


def manifest(documents: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row of ``documents``, with the columns ``carried``.

    A leaf is the digest of the row's FIELDS.  Leaves are ordered by ``doc_id``
    within a language, nulls first and repeated ids by digest, and languages by
    name, the null one first.  ``path`` is the proof: one step for each level, which ``folded_root`` follows.
    A row that is its language's only one is its subroot.  An empty table gives no rows.
    """
    # A sign before the name keeps the null language apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    keep = F.struct("doc_id", *(F.col(c) for c in carried)).alias("kept")
    rows = documents.select(tree.alias("tree"), "doc_id", leaf_digest(*FIELDS).alias("digest"), keep)
    rows = number_within(rows, ["tree"], ["doc_id", "digest"], "nth").withColumn("nth", F.col("nth") - 1)
    proofs, subroots = _proofs(rows.select("tree", "nth", "digest"))
    tops = number_within(subroots.withColumnRenamed("tree", "name"), [], ["name"], "nth")
    tops = tops.select(F.lit("").alias("tree"), F.col("nth") - 1, "name", F.col("root").alias("digest")).toDF("tree", "nth", "name", "digest")
    upper, root = _proofs(tops.drop("name"))
    tops = tops.join(upper, ["tree", "nth"]).join(root, "tree").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper"))
    return rows.join(proofs, ["tree", "nth"]).join(tops, "tree").select(
        "kept.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "upper").alias("path"))


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, path: pa.Array) -> pa.Array:
    """The root that a leaf digest gives when it follows a proof; the manifest's own root only for an unchanged row."""
    out = []
    for digest, steps in zip(leaf.to_pylist(), path.to_pylist()):
        for at in range(0, len(steps), _STEP):
            side, sibling = steps[at:at + 1], steps[at + 1:at + _STEP].hex()
            digest = _digest(digest) if side == _ALONE else _digest(sibling, digest) if side == _LEFT else _digest(digest, sibling)
        out.append(digest)
    return pa.array(out, pa.string())


@F.arrow_udf(StringType())
def proof_digest(path: pa.Array) -> pa.Array:
    """One digest over all siblings of a proof, from the leaf up."""
    return pa.array([_digest(*(steps[at + 1:at + _STEP].hex() for at in range(0, len(steps), _STEP) if steps[at:at + 1] != _ALONE))
                     for steps in path.to_pylist()], pa.string())

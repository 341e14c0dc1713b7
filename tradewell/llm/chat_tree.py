"""Format conversations as prefix trees, so that shared first turns are trained on once.

Conversations that begin with the same turns share them as one path of a tree.
Sorted by their paths, conversations come in depth-first order: each one adds a
branch with the turns that none before it had.  A branch holds token ids, the
position at which they continue their conversation, and the intervals of earlier
branches that they attend to besides themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewell.llm import tokens
from tradewell.operators.ordering import number_within
from tradewell.workspace import new_location

#: Control strings around the role and the text of a turn.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
#: The role whose texts are learned.
LEARNED = "assistant"
_TURN = re.compile(re.escape(ROLE) + r"(.*?)" + re.escape(TEXT) + r"(.*?)" + re.escape(END), re.S)


def escaped(text: str) -> str:
    """Keep control strings out of ``text``: after this, no ``<`` stands before a ``|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


_CHAIN = "conv_id long, depth int, node binary, step long, position long, length long, ids binary, learned array<long>"


def _chain(conversations: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """Every turn with its tokens and a hash of all turns up to it."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_dir)
        current = None
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current:
                    current, node, depth, position = conv, b"", 0, 0
                head, body = encoder.encode(ROLE + escaped(role) + TEXT), encoder.encode(escaped(text))
                ids = head + body + encoder.encode(END)
                node = hashlib.blake2b(node + hashlib.blake2b(ids).digest(), digest_size=16).digest()
                learned = [position + len(head) // 4, position + (len(head) + len(body)) // 4] if role == LEARNED else None
                rows.append((conv, depth, node, int.from_bytes(node[:8], "little", signed=True), position, len(ids) // 4, ids, learned))
                depth, position = depth + 1, position + len(ids) // 4
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROWS)], schema=_ROWS)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *text)
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(chain, _CHAIN)


_ROWS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("step", pa.int64()),
                   ("position", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("learned", pa.list_(pa.int64()))])


def prefix_trees(conversations: DataFrame, tokenizer_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Branches of the trees, and where each conversation runs through them.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are empty, rows without ``conv_id`` are left out, and rows that repeat a
    turn are turns of their own.

    Branches are numbered depth-first: ``branch``, ``input_ids`` (little-endian
    unsigned 32-bit), ``position`` of the first token (the others count on), ``learned``
    (intervals of positions under the loss mask) and ``attends`` (``branch``, ``start``,
    ``end``: positions of earlier branches that are ancestors).  The second table has
    ``conv_id`` and ``path``, the intervals that make up the conversation.
    """
    # A turn goes through the shuffle by conversation; the result is written before it is used again.
    chained = _written(_chain(conversations, tokenizer_dir), "chat-turns")
    paths = chained.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "step"))).alias("steps"))
    paths = number_within(paths.select("conv_id", F.col("steps.step").alias("steps")), [], ["steps", "conv_id"], "branch")
    numbered = chained.join(paths.select("conv_id", "branch"), "conv_id")
    nodes = numbered.groupBy("node").agg(F.min("branch").alias("owner"))
    placed = _written(numbered.join(nodes, "node").select("conv_id", "branch", "owner", "position", "length", "ids", "learned"), "chat-nodes")
    runs = placed.groupBy("conv_id", "branch", "owner").agg(
        F.min("position").alias("start"), F.max(F.col("position") + F.col("length")).alias("end"))
    interval = F.struct("start", "end", F.col("owner").alias("branch"))
    through = runs.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(interval)).alias("path"))
    own = placed.where("branch = owner").groupBy("branch").agg(
        F.sort_array(F.collect_list(F.struct("position", "ids", "learned"))).alias("turns"))
    branches = own.join(through, "branch").select(
        "branch", F.aggregate("turns", F.lit(b""), lambda ids, t: F.concat(ids, t["ids"])).alias("input_ids"),
        F.element_at("turns", 1)["position"].alias("position"),
        F.filter(F.col("turns.learned"), F.isnotnull).alias("learned"),
        F.filter("path", lambda p: p["branch"] != F.col("branch")).alias("attends"))
    return branches, through.select("conv_id", "path")


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_location(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_back(branches: DataFrame, through: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``conv_id``, ``formatted`` and ``learned``, the formatted text and the texts under the loss mask, from the trees."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_dir)
        for batch in batches:
            formatted, learned = [], []
            for row in batch.select(["parts"]).to_pylist():
                parts = sorted(row["parts"], key=lambda p: p["start"])
                ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4")
                formatted.append(encoder.decode(ids))
                masks = sorted(m for p in parts for m in p["learned"] if p["start"] <= m[0] < p["end"])
                learned.append([unescaped(encoder.decode(ids[a:b])) for a, b in masks])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(formatted, pa.string()), pa.array(learned, pa.list_(pa.string()))],
                ["conv_id", "formatted", "learned"])

    parts = through.select("conv_id", F.explode("path").alias("p")).select("conv_id", "p.*").join(
        branches.select("branch", "input_ids", "position", "learned"), "branch")
    cut = F.substring("input_ids", (4 * (F.col("start") - F.col("position")) + 1).cast("int"), (4 * (F.col("end") - F.col("start"))).cast("int"))
    whole = parts.groupBy("conv_id").agg(F.collect_list(F.struct("start", "end", cut.alias("ids"), "learned")).alias("parts"))
    return whole.mapInArrow(decode, "conv_id long, formatted string, learned array<string>")

"""Group documents whose SimHash fingerprints differ in few bits, by covering locality-sensitive hashing.

Ordinary locality-sensitive hashing misses some close pairs by chance.  Covering
hashing misses none: every bit position gets a short binary vector, and each mask
keeps the positions whose vector is odd against one fixed vector.  Positions in
which two close fingerprints differ never span all vectors, so some mask leaves
all of them out, and under that mask the two are equal.

Fingerprints that agree under a mask share a bucket and are compared there.  A
bucket too large for that is dealt out again by masks over the bits that its own
mask left out.  After a few such steps so few bits are left that no bucket can be
large, so buckets are bounded without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradewell.operators.graph import components
from tradewell.llm.shingles import LOWER
from tradewell.workspace import new_location

WIDTH, RADIUS, SEED = 3, 2, 42
BITS = 64
#: Fingerprints that are compared with each other at once; a fuller bucket is dealt out again.
BUCKET = 1000
#: With so many bits left out by every mask, a bucket holds at most 2 ** FEW_BITS fingerprints.
FEW_BITS = 8
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 15


def fingerprint(text: bytes, width: int = WIDTH, seed: int = SEED) -> int:
    """Bits that are set in more than half of the XXH64 hashes of all word shingles, repeats included.

    Words are separated by white space and A-Z count as a-z.  Fewer words than
    ``width`` are one shingle; without words no bit is set.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    n = max(1, len(words) - width + 1)
    stops = (ends[-n:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for first in range(0, n, _BLOCK):
        cuts = zip(starts[first:min(first + _BLOCK, n)].tolist(), stops[first:first + _BLOCK])
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in cuts], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, taken: int = 0) -> list[int]:
    """Masks over the bits outside ``taken``, one of which avoids any ``radius`` of those bits."""
    free = [k for k in range(BITS) if not taken >> k & 1]
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for nth, bit in enumerate(free) if (nth % vectors + 1 & odd).bit_count() % 2)
            for odd in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def stars(members: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one it reaches over steps of at most ``radius`` bits."""
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= radius
    label = np.arange(len(members))
    while True:
        new = np.where(near, label[None, :], len(members)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (``print``) within ``radius`` bits, directly or through others."""
    spark = prints.sparkSession

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def compared(buckets: pa.Array) -> pa.Array:
        out = []
        for bucket in buckets:
            members = np.sort(bucket.values.to_numpy(zero_copy_only=False))
            star = members[stars(members.view(np.uint64), radius)]
            out.append([{"a": int(a), "b": int(b)} for a, b in zip(members, star) if a != b])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    each = 2 ** (radius + 1) - 1
    masks, dealt, found = [0], prints.select("print", F.lit(0).alias("table")), None
    while True:
        masks = [taken | mask for taken in masks for mask in covering_masks(radius, taken)]
        table = F.explode(F.sequence(F.col("table") * each, F.col("table") * each + (each - 1)))
        mask = F.element_at(F.lit(np.array([_signed(m) for m in masks])), F.col("table") + 1)
        tables = dealt.select("print", table.alias("table")).withColumn("key", F.col("print").bitwiseAND(mask))
        path = new_location(spark, "fingerprint-buckets")
        tables.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").write.parquet(path)
        sizes = spark.read.parquet(path)
        bounded = max(BITS - mask.bit_count() for mask in masks) <= FEW_BITS
        is_small = F.lit(bounded) | (F.col("n") <= BUCKET)
        small = tables.join(sizes.where(is_small), ["table", "key"])
        pairs = small.groupBy("table", "key").agg(F.collect_list("print").alias("bucket")).select(F.inline(compared("bucket")))
        found = pairs if found is None else found.union(pairs)
        large = sizes.where(~is_small)
        if bounded or large.isEmpty():
            return found
        dealt = tables.join(large, ["table", "key"]).select("print", "table")


def near_duplicates(documents: DataFrame, radius: int = RADIUS, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents`` (doc_id, text, ...).

    Rows link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Null and empty texts
    have fingerprint zero and link like any others.  Repeated rows are copies.  A
    null id names a component only if no member has an id.  Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", width) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    spark, schema = documents.sparkSession, "doc_id long, print long"
    path = new_location(spark, "fingerprints")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema).write.parquet(path)
    seen = spark.read.schema(schema).parquet(path)
    prints = seen.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = components(links(prints, radius)).withColumnRenamed("node", "print")
    grouped = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("print", "component_id")
    return seen.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are compared as sequences of words.  Every run of ``window`` words of a
benchmark item is a pattern; an item with fewer words is one pattern as a whole.
The search moves a window over the document and looks at its last block of two
words only: a shift table says how far the window can jump because no pattern
has that block nearer to its end, so most words are never looked at.  Where the
shift is zero, a bucket keyed by the block lists the patterns that end in it and
a direct comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

WINDOW = 13
#: Characters of benchmark text whose patterns one search holds in memory. A larger benchmark is searched in blocks.
BLOCK_CHARS = 16_000_000

FOUND = (StructType().add("n_words", "long").add("hits", ArrayType(StructType().add("start", "integer").add("end", "integer")))
         .add("items", ArrayType(StringType())))
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])
#: A-Z become a-z; every other ASCII character that is neither a letter nor a digit becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 ``text``: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class PatternSearch:
    """Shift tables and suffix buckets for patterns of each length."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        patterns: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            w = words(text.encode())
            for i in range(max(1, len(w) - window + 1) if w else 0):
                patterns[tuple(w[i:i + window])].add(item)
        by_length = defaultdict(dict)
        for pattern, owners in patterns.items():
            by_length[len(pattern)][pattern] = owners
        self.tables = [(n, *self._tables(n, found)) for n, found in sorted(by_length.items())]

    @staticmethod
    def _tables(length: int, patterns: dict) -> tuple[int, dict, dict]:
        block = min(2, length)
        furthest = length - block + 1
        shift: dict[tuple[bytes, ...], int] = {}
        buckets = defaultdict(list)
        for pattern, owners in patterns.items():
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                shift[key] = min(shift.get(key, furthest), length - end)
            buckets[pattern[-block:]].append((list(pattern), owners))
        return furthest, shift, buckets

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) of all occurrences, and the items they belong to."""
        ranges, found = [], set()
        for length, furthest, shift, buckets in self.tables:
            block, at, n = min(2, length), length, len(text)
            while at <= n:
                key = tuple(text[at - block:at])
                jump = shift.get(key, furthest)
                if jump:
                    at += jump
                    continue
                for pattern, owners in buckets[key]:
                    if text[at - length:at] == pattern:
                        ranges.append((at - length, at))
                        found |= owners
                at += 1
        return ranges, found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as sorted ranges that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _searcher(items: list[tuple[str, str]], window: int):
    tables: list[PatternSearch] = []

    @F.arrow_udf(FOUND)
    def search(text: pa.Array, before: pa.Array) -> pa.Array:
        if not tables:
            tables.append(PatternSearch(items, window))
        out = []
        for doc, earlier in zip(text.cast(pa.binary()), before, strict=True):
            w = words(doc.as_py() or b"")
            ranges, found = tables[0].find(w)
            if (old := earlier.as_py()) is not None:
                ranges += [(h["start"], h["end"]) for h in old["hits"]]
                found |= set(old["items"])
            hits = [{"start": s, "end": e} for s, e in merged(ranges)]
            out.append({"n_words": len(w), "hits": hits, "items": sorted(found)})
        return pa.array(out, _FOUND)

    return search


def benchmark_passages(text: Column, benchmark: DataFrame, window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> Column:
    """For each text: its number of words, the word ranges taken from a benchmark, and the items found.

    ``benchmark`` has ``item_id`` and ``text``; rows where either is null, and
    items without a word, match nothing; repeated rows count once.  A null or
    empty text has no words and no hits.  The patterns travel to the executors
    with the function.  Their size is checked: a benchmark of more than
    ``block_chars`` characters is cut into blocks that are searched one after
    the other, each adding to what the earlier ones found.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text")).dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    found = F.lit(None).cast(FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _searcher([tuple(r) for r in part.collect()], window)(text, found)
    return found


def hit_words(found: Column) -> Column:
    """Number of words inside benchmark passages."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])


def contaminated(found: Column, share: int = 20) -> Column:
    """True where at least one word in ``share`` was taken from a benchmark."""
    return (hit_words(found) > 0) & (hit_words(found) * share >= found["n_words"])

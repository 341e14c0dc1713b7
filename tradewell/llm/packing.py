"""Pack pieces of documents into training sequences of a fixed size.

Two packers decide by the histogram of piece lengths alone, of which there are at
most as many as a sequence has tokens, however many documents there are.  Their
plan says how many sequences of which make-up to build.  Each piece then finds
its own place: pieces of one length are numbered across all tasks, and the number
falls in a run of equal places.  No piece is moved for that.

``linear_grouping`` rounds the large lengths up to a few sizes, solves the packing
of those sizes by linear programming over whole configurations, puts the actual
lengths back in their places and best-fits the small ones into what is left.  Sequences
that stay too empty are taken apart and filled anew.
``best_fit_decreasing`` puts the lengths, largest first, where they fit tightest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewell.workspace import new_location

#: Sizes that large lengths are rounded up to, and the share of a sequence from which a length is large.
SIZES, LARGE = 24, 0.2


@dataclass
class Bins:
    """``count`` sequences of the same make-up: parts of (length, repeats), and the room left."""

    count: int
    parts: list[tuple[int, int]] = field(default_factory=list)
    free: int = 0

    def filled(self, count: int, length: int, repeats: int) -> Bins:
        return Bins(count, [*self.parts, (length, repeats)], self.free - length * repeats)


class FreeSpace:
    """Open sequences by the room left in them, with a segment tree over the rooms that finds the tightest fit."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.bins: dict[int, list[Bins]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.bins[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, bins: Bins) -> None:
        if bins.count:
            self.bins[bins.free].append(bins)
            self._mark(bins.free)

    def take(self, length: int) -> Bins:
        """Sequences with the least room that holds ``length``; new ones if there are none."""
        node = length + self.leaves
        while node > 1 and not self.any[node]:
            while node > 1 and node % 2:  # a right child: nothing further right below this parent
                node //= 2
            if node <= 1:
                return Bins(0, [], self.size)
            node += 1
        if node <= 1:
            return Bins(0, [], self.size)
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        bins = self.bins[room].pop()
        self._mark(room)
        return bins

    def best_fit(self, length: int, count: int) -> None:
        """Put ``count`` pieces of one length where they fit tightest.

        A sequence that took one stays the tightest while another fits, so each is
        filled up before the next.
        """
        while count:
            bins = self.take(length)
            each = bins.free // length
            if not bins.count:
                bins = Bins(-(-count // each), [], self.size)
            full = min(bins.count, count // each)
            self.add(bins.filled(full, length, each))
            count -= full * each
            rest = bins.count - full
            if rest and count:
                self.add(bins.filled(1, length, count))
                rest, count = rest - 1, 0
            if rest and bins.parts:
                self.add(Bins(rest, bins.parts, bins.free))

    def all(self) -> list[Bins]:
        return [b for room in sorted(self.bins) for b in self.bins[room]]


def best_fit_decreasing(histogram: dict[int, int], size: int) -> list[Bins]:
    """Sequences for ``histogram[length]`` pieces of each length."""
    space = FreeSpace(size)
    for length in sorted(histogram, reverse=True):
        space.best_fit(length, histogram[length])
    return space.all()


def configurations(sizes: list[int], demand: list[int], size: int) -> list[tuple[list[int], int]]:
    """How many sequences of which make-up hold ``demand`` pieces of a few ``sizes``, rounded down.

    Solves the linear programme over all make-ups by column generation: the dual
    prices of the sizes name the make-up worth adding, found as a knapsack.
    """
    n = len(sizes)
    basis = np.diag([float(size // s) for s in sizes])
    amount = np.array(demand, float) / np.diag(basis)
    for _ in range(60 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        worth, last = np.zeros(size + 1), np.full(size + 1, -1)
        for room in range(1, size + 1):
            worth[room], last[room] = worth[room - 1], -1
            for k, s in enumerate(sizes):
                if s <= room and worth[room - s] + price[k] > worth[room] + 1e-12:
                    worth[room], last[room] = worth[room - s] + price[k], k
        if worth[size] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), size
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        amount -= step * change
        amount[out] = step
        basis[:, out] = column
    return [([round(x) for x in basis[:, k]], int(amount[k] + 1e-6)) for k in range(n) if amount[k] >= 1]


def linear_grouping(histogram: dict[int, int], size: int, sizes: int = SIZES, large: float = LARGE) -> list[Bins]:
    """Sequences for ``histogram[length]`` pieces of each length."""
    space = FreeSpace(size)
    left = Counter(histogram)
    space.add(Bins(left.pop(size, 0), [(size, 1)], 0))
    big = sorted(n for n in left if n > large * size)
    share = sum(left[n] for n in big) / sizes
    groups, held = [[]], 0
    for length in big:
        if groups[-1] and held + left[length] / 2 >= share * len(groups):
            groups.append([])
        groups[-1].append(length)
        held += left[length]
    if big:
        plans = configurations([g[-1] for g in groups], [sum(left[n] for n in g) for g in groups], size)
        for make_up, count in plans:
            # Actual lengths take the places of their group, largest first; each change of a length begins a new run.
            runs = [Bins(count, [], size)]
            for group, places in zip(groups, make_up):
                for _ in range(places):
                    runs = [new for run in runs for new in _substituted(run, group, left)]
            for run in runs:
                space.add(run)
    for length in sorted(left, reverse=True):
        space.best_fit(length, left[length])
    return min((_tightened(space.all(), size, room) for room in (-1, 0, 1, 2, 4, 8, 16, 32, 64, size)),
               key=lambda bins: sum(b.count for b in bins))


def _tightened(bins: list[Bins], size: int, room: int) -> list[Bins]:
    """The sequences with more than ``room`` left are taken apart and their pieces best-fitted anew."""
    space, loose = FreeSpace(size), Counter()
    for b in bins:
        if b.free <= room:
            space.add(b)
        else:
            for length, repeats in b.parts:
                loose[length] += b.count * repeats
    for length in sorted(loose, reverse=True):
        space.best_fit(length, loose[length])
    return space.all()


def _substituted(run: Bins, group: list[int], left: Counter) -> list[Bins]:
    out, open_ = [], run.count
    for length in reversed(group):
        if taken := min(open_, left[length]):
            out.append(Bins(taken, run.parts, run.free).filled(taken, length, 1))
            left[length] -= taken
            open_ -= taken
    if open_:
        out.append(Bins(open_, run.parts, run.free))
    return out


def places(bins: list[Bins]) -> np.ndarray:
    """Runs of places, sorted by length and first number: length, first, repeats, sequence, offset."""
    taken: Counter = Counter()
    runs, sequence = [], 0
    for b in bins:
        offset = 0
        for length, repeats in b.parts:
            runs.append((length, taken[length], repeats, sequence, offset))
            taken[length] += b.count * repeats
            offset += length * repeats
        sequence += b.count
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


PLACE = StructType().add("sequence_id", "long").add("offset", "long")


#: Full pieces have sequences of their own, numbered by task and place in it from here on.
FULL = 40


def packed(pieces: DataFrame, size: int, pack=linear_grouping) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have ``length``, ``task`` and ``nth``.

    Sequences are filled from offset 0 without gaps.  ``nth`` numbers a task's pieces of
    one length.  Without pieces the result is empty.  A piece that fills a sequence stays
    where it is; shorter ones learn from a table of counts which number they have.
    """
    spark = pieces.sparkSession
    short = pieces.where(F.col("length") < size)
    counts = short.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Written, so that Spark knows how small it is and moves no piece for it.
    path = new_location(spark, "piece-counts")
    starts.write.parquet(path)
    starts = spark.read.parquet(path)
    histogram = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = places(pack(histogram, size))
    keys = (runs[:, 0] << 44) + runs[:, 1]

    @F.arrow_udf(PLACE)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        _, first, repeats, sequence, offset = runs[np.searchsorted(keys, (length.astype(np.int64) << 44) + number, "right") - 1].T
        row, again = np.divmod(number - first, repeats)
        return pa.StructArray.from_arrays([pa.array(sequence + row), pa.array(offset + again * length)], ["sequence_id", "offset"])

    at = place(F.col("length"), F.col("before") + F.col("nth"))
    columns = ["doc_id", "piece", "start", F.col("length").cast("long"), "ids"]
    placed = short.join(starts.drop("n"), ["length", "task"]).withColumn("place", at).select(*columns, "place.sequence_id", "place.offset")
    own = F.shiftleft(F.col("task").cast("long") + 1, FULL) + F.col("nth")
    full = pieces.where(F.col("length") == size).select(*columns, own.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)


def id_matrix(pieces: DataFrame, size: int, pad: int = 0) -> DataFrame:
    """One row for each sequence of packed ``pieces``: the row of the id matrix and what attention needs.

    ``input_ids`` holds ``size`` little-endian unsigned 32-bit ids, padded with
    ``pad``; ``cumulative_lengths`` runs from 0 over the ends of the segments;
    ``position_ids``, integers of the same form, restart at 0 in each segment and
    end with the last; ``doc_ids`` names the segments' documents.  Pieces that fill a sequence aren't shuffled.
    """
    part = F.struct("offset", "length", "doc_id", "ids")
    full = F.col("length") == size
    whole = pieces.where(full).select("sequence_id", F.array(part).alias("parts"))
    shared = pieces.where(~full).groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda row, p: F.concat(row, p["ids"]))
    ends = F.transform("parts", lambda p: (p["offset"] + p["length"]).cast("int"))
    # Each segment's positions are the beginning of one constant row.
    row = F.lit(np.arange(size, dtype="<u4").tobytes())
    positions = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, F.substring(row, F.lit(1), (4 * p["length"]).cast("int"))))
    empty = F.lit(int(pad).to_bytes(4, "little") * size)
    used = F.element_at(ends, -1)
    return whole.unionByName(shared).select(
        "sequence_id",
        F.when(used == size, ids).otherwise(F.concat(ids, F.substring(empty, 1, 4 * (size - used)))).alias("input_ids"),
        F.concat(F.array(F.lit(0)), ends).alias("cumulative_lengths"),
        positions.alias("position_ids"),
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
    )

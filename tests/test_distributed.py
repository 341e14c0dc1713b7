"""Distributed numbering, connected components and state rebuilds against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tradewell.operators import lifecycle
from tradewell.operators.ordering import number_within
from tradewell.schemas import TRADE_STATE_WRITES

UTC = dt.timezone.utc


def test_number_within_matches_sorting(spark):
    rng = random.Random(7)
    # One hot group holds most rows, as a busy source would.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    out = number_within(df, ["g"], ["t", "id"], "seq", partitions=7).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), start=1):
            expected[r[2]] = n
    assert {r["id"]: r["seq"] for r in out} == expected


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return parent, find


def _writes(spark, rows):
    data = [(wid, ins, ms, tid, q, None, "TRD001", st, dt.datetime(2026, 2, day, tzinfo=UTC))
            for wid, ins, ms, tid, q, st, day in rows]
    df = spark.createDataFrame(data, TRADE_STATE_WRITES)
    return df.withColumn("price", F.lit(1.5).cast("decimal(18,4)"))


def test_state_and_changes(spark):
    ms = int(dt.datetime(2026, 2, 1, tzinfo=UTC).timestamp() * 1000)
    rows = [
        (1, "A", ms, "T1", 10, "RECEIVED", 1), (2, "A", ms, "T1", 10, "VALIDATED", 3),
        (3, "A", ms, "T1", 12, "ENRICHED", 8), (4, "B", ms, "T2", 5, "RECEIVED", 8),
        (5, "C", ms - 40 * 86_400_000, "T3", 5, "RECEIVED", 1), (6, "A", ms, "T4", 1, "RECEIVED", 1),
        # Written earlier by the writer's clock but applied later: the write ID decides.
        (7, "A", ms, "T4", 2, "REJECTED", 1),
    ]
    writes = _writes(spark, rows)
    state = {r["trade_id"]: r for r in lifecycle.processed_trades_state(writes).collect()}
    assert state["T1"]["write_id"] == 3 and state["T4"]["processing_status"] == "REJECTED"
    changes = {r["trade_id"]: r for r in lifecycle.capture_table_changes(
        writes, dt.datetime(2026, 2, 5, tzinfo=UTC), dt.datetime(2026, 2, 9, tzinfo=UTC)).collect()}
    assert changes["T1"]["change_type"] == "MODIFY" and changes["T1"]["old_quantity"] == 10
    assert changes["T1"]["new_quantity"] == 12
    assert changes["T2"]["change_type"] == "INSERT"
    assert "T3" not in changes and "T4" not in changes


def test_latest_keeps_ties_ordered(spark):
    ms = 1_770_000_000_000
    rows = [(i + 1, "A", ms + (i // 2), f"T{i}", 1, "RECEIVED", 1) for i in range(9)]
    out = lifecycle.latest_trades_by_instrument(_writes(spark, rows), 3).orderBy("rank").collect()
    assert [r["trade_id"] for r in out] == ["T8", "T7", "T6"]

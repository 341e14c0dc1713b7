"""Streaming jobs: incremental runs equal a full recompute, restarts repeat nothing, windows match batch."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from test_brute_force import expected
from tradewell.operators import analytics, quality
from tradewell.operators import trades as T
from tradewell.plans import streams
from tradewell.schemas import BUS_EVENTS, RAW_TRADES
from tradewell.sources import landing
from tradewell.sources.tables import read_table
from tradewell.streaming import jobs
from tradewell.streaming.runner import land_by_date, read_landed_stream


def _stream(spark, path):
    return spark.readStream.schema(landing.landed_schema(RAW_TRADES)).parquet(path).drop(*landing.PARTITION_COLUMNS)


def test_incremental_summary_over_several_runs(spark, sf001, scratch):
    trades = read_table(spark, sf001, "raw_trades")
    cut = F.lit("2026-02-20").cast("timestamp")
    landed = f"{scratch}/landed"
    args = (f"{scratch}/staging", f"{scratch}/summary", f"{scratch}/checkpoint")
    landing.land(trades.where(F.col("ingested_at") < cut), landed, "ingested_at")
    jobs.incremental_daily_summary(_stream(spark, landed), *args)
    first = spark.read.parquet(f"{scratch}/summary").count()
    landing.land(trades.where(F.col("ingested_at") >= cut), landed, "ingested_at")
    jobs.incremental_daily_summary(_stream(spark, landed), *args)
    jobs.incremental_daily_summary(_stream(spark, landed), *args)  # nothing new: no change
    got = spark.read.parquet(f"{scratch}/summary")
    want = analytics.daily_instrument_summary(T.with_trade_time(trades))
    cols = want.columns
    assert first > 0
    same_rows(got.select(*cols).collect(), [tuple(r) for r in want.select(*cols).collect()], cols)


def test_incremental_scan_reads_each_file_once(spark, sf001, scratch):
    trades = read_table(spark, sf001, "raw_trades")
    cut = F.lit("2026-02-20").cast("timestamp")
    landed = f"{scratch}/landed"
    landing.land(trades.where(F.col("ingested_at") < cut), landed, "ingested_at")
    b1 = jobs.scan_incremental(_stream(spark, landed), f"{scratch}/read", f"{scratch}/checkpoint")
    landing.land(trades.where(F.col("ingested_at") >= cut), landed, "ingested_at")
    b2 = jobs.scan_incremental(_stream(spark, landed), f"{scratch}/read", f"{scratch}/checkpoint")
    b3 = jobs.scan_incremental(_stream(spark, landed), f"{scratch}/read", f"{scratch}/checkpoint")
    assert b1 and b2 and not b3
    got = spark.read.parquet(f"{scratch}/read").drop("batch_id")
    assert got.exceptAll(trades).count() == 0 and trades.exceptAll(got).count() == 0


def test_stream_volume_equals_batch(spark, sf001):
    got = streams.stream_trading_volume(spark, sf001)
    events = read_table(spark, sf001, "bus_events")
    from tradewell.operators import validation as V
    from tradewell.functions import json as J

    ok = V.with_validation(events.dropDuplicates(["event_id"])).where(F.col("validation") == "SUCCESS")
    trades = ok.select("event_time", J.string_field(F.col(V.PAYLOAD), "instrument").alias("instrument"),
                       J.number_field(F.col(V.PAYLOAD), "quantity").alias("quantity"))
    want = jobs.volume_windows(trades, "5 minutes")
    cols = want.columns
    same_rows(got.select(*cols).collect(), [tuple(r) for r in want.collect()], cols)


def test_stream_health_equals_batch(spark, sf001):
    got = streams.stream_health_alarms(spark, sf001)
    want = quality.health_alarms(read_table(spark, sf001, "delivery_attempts"))
    cols = want.columns
    same_rows(got.select(*cols).collect(), [tuple(r) for r in want.collect()], cols)


def test_stream_dedupe_and_routes(spark, sf001):
    events = read_table(spark, sf001, "bus_events")
    unique = streams.stream_deduplicate(spark, sf001)
    assert unique.count() == events.select("event_id").distinct().count()
    assert unique.groupBy("event_id").count().where("count > 1").count() == 0
    from tradewell.plans import events as event_jobs

    routed = streams.stream_route_events(spark, sf001)
    assert routed.exceptAll(event_jobs.route_events(spark, sf001)).count() == 0
    assert event_jobs.route_events(spark, sf001).exceptAll(routed).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrichment_delays_match_a_plain_search(spark, data_root, scale):
    root, executed, answers = os.path.join(data_root, scale), {}, defaultdict(list)
    for e in pq.read_table(f"{root}/bus_events.parquet").to_pylist():
        status = expected("TradeExecuted", e["detail"])[0]
        if e["detail_type"] == "TradeExecuted" and status == "SUCCESS":
            executed[e["event_id"]] = (json.loads(e["detail"])["trade_id"], e["event_time"])
        elif e["detail_type"] == "TradeEnriched" and status != "ERROR":
            payload = json.loads(e["detail"] or "{}")
            if isinstance(payload, dict) and isinstance(payload.get("trade_id"), str):
                answers[payload["trade_id"]].append(e["event_time"])
    want = {}
    for event, (trade, at) in executed.items():
        first = min((t for t in answers[trade] if at <= t <= at + dt.timedelta(days=14)), default=None)
        want[event] = (trade, first and (first - at) // dt.timedelta(milliseconds=1))
    got = streams.stream_enrichment_delays(spark, root).collect()
    assert {r["event_id"]: (r["trade_id"], r["delay_ms"]) for r in got} == want and len(got) == len(want)
    assert any(v[1] is None for v in want.values()) and any(v[1] for v in want.values())


def test_delays_over_runs_with_a_stop_between_them(spark, scratch):
    trade = lambda n: json.dumps({"trade_id": f"TRD{n:010}", "instrument": "A", "quantity": 1, "price": 1, "trader_id": "TRD001", "direction": "BUY"})
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    event = lambda name, day, kind, n: (name, at(day), "s", kind, trade(n), "b", None)
    runs = [
        [event("a", 1, "TradeExecuted", 1), event("a", 1, "TradeExecuted", 1), event("b", 1, "TradeExecuted", 2), event("c", 2, "TradeExecuted", 3)],
        [event("x", 3, "TradeEnriched", 1), event("y", 9, "TradeEnriched", 2)],  # the second answer comes too late
        [event("d", 9, "TradeExecuted", 1), event("x", 9, "TradeEnriched", 3)],
    ]
    frames = []
    for rows in runs:
        frames.append(spark.createDataFrame(rows, BUS_EVENTS))
        land_by_date(frames[-1], f"{scratch}/events", "event_time")
        query = jobs.stream_enrichment_delays(read_landed_stream(spark, f"{scratch}/events", BUS_EVENTS), f"{scratch}/answers",
                                              f"{scratch}/checkpoint", "3 days")
    answers = spark.read.parquet(f"{scratch}/answers").select(*jobs.ANSWER_COLUMNS)
    # Trades that can't be answered any more have left the state by themselves.
    assert {r["event_id"] for r in answers.collect()} == {"a", "b", "c"}
    rest = jobs.open_trades(frames[0].union(frames[1]).union(frames[2]), answers, query, "3 days")
    day = 86_400_000
    got = {r["event_id"]: r["delay_ms"] for r in jobs.enrichment_delays(answers.unionByName(rest)).collect()}
    assert got == {"a": 2 * day, "b": None, "c": None, "d": None}


def test_validated_events_are_enriched_or_quarantined(spark, sf001, scratch):
    events, instruments = read_table(spark, sf001, "bus_events"), read_table(spark, sf001, "instruments")
    as_of = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    for part in (F.col("event_time") < "2026-02-10", F.col("event_time") >= "2026-02-10", F.lit(False)):  # a stop after each; nothing new last
        land_by_date(events.where(part), f"{scratch}/events", "event_time")
        jobs.stream_validate_enrich(read_landed_stream(spark, f"{scratch}/events", BUS_EVENTS), instruments, f"{scratch}/out",
                                    f"{scratch}/checkpoint", "run", as_of)
    known = {r["instrument_code"]: r["sector"] for r in instruments.collect()}
    good, bad = [], []
    for r in events.collect():
        status = expected(r["detail_type"], r["detail"])[0]
        if status == "SUCCESS":
            code = json.loads(r["detail"])["instrument"]
            good.append((r["event_id"], code, code in known, known.get(code) or "UNKNOWN"))
        elif status in ("FAILED", "ERROR"):
            bad.append((r["event_id"], status))
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}")
    assert sorted((r["event_id"], r["instrument"], r["matched"], r["instrument_metadata"]["sector"]) for r in read("enriched").collect()) == sorted(good)
    assert sorted((r["event_id"], r["validation"]) for r in read("dead-letter").collect()) == sorted(bad)
    envelopes = read("envelopes").collect()
    assert sorted((r["event_id"], json.loads(r["detail"])["instrument_metadata"]["sector"]) for r in envelopes) == sorted((g[0], g[3]) for g in good)

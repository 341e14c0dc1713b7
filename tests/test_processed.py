"""The processed-trade table, attributes at trade time, rebuilds from the archive, and the release of summaries."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duck, same_rows
from test_brute_force import expected
from tradewell.operators import analytics, history, quality, reports, trade_store
from tradewell.plans import processed
from tradewell.schemas import INSTRUMENT_UPDATES, INSTRUMENTS, RAW_TRADES
from tradewell.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,sql", [
    (processed.backfill_trade_enrichment, history.ENRICH_AS_OF_SQL),
    (processed.build_processed_trades, trade_store.PROCESSED_TRADES_SQL),
    (processed.release_daily_summaries, quality.RELEASE_GATE_SQL),
    (processed.regulatory_trade_reports, reports.REGULATORY_REPORTS_SQL),
    (processed.trader_daily_exposure, reports.DAILY_EXPOSURE_SQL),
], ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    root = os.path.join(data_root, scale)
    df = job(spark, root)
    same_rows(df.collect(), duck(root).execute(sql).fetchall(), df.columns)


def test_attributes_at_trade_time_match_a_plain_search(spark):
    # Made-up versions: many on one day, equal times, gaps of months, nulls that must not be filled.
    rng, start = random.Random(3), dt.datetime(2025, 1, 1, tzinfo=UTC)
    at = lambda: start + dt.timedelta(hours=rng.choice([rng.randrange(30), rng.randrange(9000)]))
    row = lambda code, time, n: (code, rng.choice([None, f"s{n}"]), "usd", None, None, n, time)
    held = [row(c, at(), 10_000 + k) for k, c in enumerate(["A", "B", "a"])]
    puts = [(n, *row(rng.choice(["A", "A", "A", "B", "C "]), at(), n)) for n in range(120)]
    trades = [(rng.choice(["A", "A", "B", "C ", "C", None]), rng.choice([None, at(), at()]), n) for n in range(600)]
    trades += [(p[1], p[-1], n) for n, p in enumerate(puts, 600)]  # at the very moment of a put
    cols = {f.name: f.dataType for f in [*INSTRUMENTS, *INSTRUMENT_UPDATES]}
    fields = ["instrument_code", "sector", "currency", "exchange", "industry", "market_cap", "last_updated"]
    ddl = ", ".join(f"{f} {cols[f].simpleString()}" for f in fields)
    frame = spark.createDataFrame(trades, "instrument string, event_time timestamp, line_no int")
    frame = frame.withColumns({"source_file": F.lit("f"), "trade_id": F.lit("t")})
    got = history.enrich_as_of(frame, spark.createDataFrame(held, ddl), spark.createDataFrame(puts, f"update_id bigint, {ddl}"))
    got = {r["line_no"]: (r["valid_from"], r["market_cap"], r["sector"]) for r in got.withColumn("valid_from", F.unix_micros("valid_from")).collect()}
    versions = [(v[-1], -1, v) for v in held] + [(p[-1], p[0], p[1:]) for p in puts]
    for code, time, n in trades:
        best = max((v for v in versions if time and v[2][0] == code and v[0] <= time), key=lambda v: v[:2], default=None)
        want = (int(best[0].timestamp()) * 10**6, best[2][5], best[2][1] or "UNKNOWN") if best else (None, None, "UNKNOWN")
        assert got[n] == want
    assert len(got) == len(trades)


def test_merging_files_equals_building_at_once(spark, sf001, scratch):
    trades, instruments = read_table(spark, sf001, "raw_trades"), read_table(spark, sf001, "instruments")
    table = lambda: spark.read.parquet(f"{scratch}/trades").select(*processed.PROCESSED_COLUMNS)
    parts = [F.col("ingested_at") < "2026-02-01", F.col("ingested_at").between("2026-01-20", "2026-02-20"), F.col("ingested_at") > "2026-02-10"]
    for n, part in enumerate(parts):  # the parts overlap: some files land twice
        processed.merge_processed_trades(trades.where(part), instruments, scratch, f"b{n}")
    want = duck(sf001).execute(trade_store.PROCESSED_TRADES_SQL).fetchall()
    same_rows(table().collect(), want, processed.PROCESSED_COLUMNS)
    # A made-up correction moves a trade that was alone on its date, and is sent twice.
    line = lambda time, day, n: ("TRD9", "QZV", 1.0, 2.0, None, "BUY", None, time, None, dt.datetime(2026, 5, day, tzinfo=UTC), "new", n)
    for n, row in enumerate([line("2026-05-01T10:00:00Z", 1, 1), *[line("2026-05-02T10:00:00Z", 2, 2)] * 2]):
        processed.merge_processed_trades(spark.createDataFrame([row], RAW_TRADES), instruments, scratch, f"c{n}")
    (moved,) = table().where("trade_id = 'TRD9'").collect()
    assert (moved["trade_date"], moved["versions"]) == (dt.date(2026, 5, 2), 2) and table().count() == len(want) + 1
    rejected = spark.read.parquet(f"{scratch}/rejected").where("reason is null or reason = ''")
    assert rejected.count() == 0


@pytest.mark.parametrize("until", [None, dt.datetime(2026, 2, 10, tzinfo=UTC)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilt_store_matches_a_plain_replay(spark, data_root, scale, until):
    root = os.path.join(data_root, scale)
    latest, named = {}, {"TradeCancelled": set(), "TradeEnriched": set()}
    for e in pq.read_table(f"{root}/bus_events.parquet").to_pylist():
        if until and e["event_time"] > until:
            continue
        status = expected("TradeExecuted", e["detail"])
        payload = json.loads(e["detail"] or "{}") if status[0] in ("SUCCESS", "FAILED") else None
        if e["detail_type"] == "TradeExecuted" and status[0] == "SUCCESS":
            key = (e["event_time"], e["event_id"].encode())
            latest[payload["trade_id"]] = max(latest.get(payload["trade_id"], (key, payload)), (key, payload), key=lambda v: v[0])
        elif e["detail_type"] in named and isinstance(payload, dict) and isinstance(payload.get("trade_id"), str):
            named[e["detail_type"]].add(payload["trade_id"])
    want = {}
    for trade, (_, p) in latest.items():
        status = "CANCELLED" if trade in named["TradeCancelled"] else "ENRICHED" if trade in named["TradeEnriched"] else "VALIDATED"
        want[trade] = (p["instrument"], float(p["quantity"]), float(p["price"]), p["trader_id"], status)
    got = processed.rebuild_trade_store(spark, root, until).collect()
    assert {r["trade_id"]: (r["instrument"], r["quantity"], r["price"], r["trader_id"], r["processing_status"]) for r in got} == want
    assert len(got) == len(want) and all(r["trade_epoch_ms"] is not None for r in got)


def test_blocked_days_keep_their_earlier_summary(spark, sf001, scratch):
    published = lambda: {tuple(r) for r in spark.read.parquet(f"{scratch}/summary").select("trade_date", "instrument", "trade_count").collect()}
    processed.release_daily_summaries(spark, sf001, 1.0, scratch)
    all_days = published()
    whole = duck(sf001).execute(analytics.DAILY_INSTRUMENT_SUMMARY_SQL).fetchall()
    assert all_days == {(r[1], r[0], r[5 + 1]) for r in whole if r[1] is not None}
    gate = processed.release_daily_summaries(spark, sf001, 0.0, scratch).collect()
    blocked = spark.read.parquet(f"{scratch}/blocked").collect()
    assert published() == all_days and 0 < len(blocked) == sum(not r["released"] for r in gate)

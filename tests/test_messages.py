"""Message decoding, enrichment and daily event counts against plain Python versions, on the given tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from test_brute_force import _is_number, _pairs, expected
from tradewell.plans import events, jobs, messages


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def _bodies(folder):
    """(batch_id, position, message_id, payload or None) of every message."""
    for batch in pq.read_table(f"{folder}/message_batches.parquet").to_pylist():
        for position, record in enumerate(batch["records"] or []):
            record = record or {}
            try:
                payload = json.loads(record.get("body") or "", object_pairs_hook=_pairs)
            except ValueError:
                payload = None
            yield batch["batch_id"], position, record.get("message_id"), payload if isinstance(payload, dict) else None


def _text(payload, name):
    value = (payload or {}).get(name)
    return value if isinstance(value, str) else None


def _number(payload, name):
    value = (payload or {}).get(name)
    return float(value) if _is_number(value) else None


def test_decoded_messages(spark, folder):
    texts, numbers = ["trade_id", "instrument", "trader_id", "direction", "timestamp"], ["quantity", "price"]
    want = Counter((b, p, m, d is not None, *(_text(d, n) for n in texts), *(_number(d, n) for n in numbers))
                   for b, p, m, d in _bodies(folder))
    columns = ["batch_id", "position", "message_id", "parsed", *texts]
    got = Counter((*(r[c] for c in columns), *(None if r[n] is None else float(r[n]) for n in numbers))
                  for r in messages.decode_message_batches(spark, folder).collect())
    assert got == want


def test_enriched_messages_and_their_outcomes(spark, folder, scratch):
    known = {r["instrument_code"]: r for r in pq.read_table(f"{folder}/instruments.parquet").to_pylist()}
    want, outcomes = Counter(), {}
    for batch, position, message, payload in _bodies(folder):
        code = _text(payload, "instrument")
        row = [None] * 5
        if code:
            ref = known.get(code, {})
            row = [ref.get("sector") or "UNKNOWN", ref.get("currency") or "USD", ref.get("exchange") or "UNKNOWN",
                   ref.get("market_cap"), ref.get("industry")]
        status = "ENRICHED" if code else "FAILED"
        want[(batch, position, message, status, _text(payload, "trade_id"), code or None, *row)] += 1
        outcomes.setdefault(batch, Counter())[status] += 1
    got = messages.enrich_trade_messages(spark, folder, output=scratch)
    assert Counter(tuple(r) for r in got.collect()) == want
    counts = {b: (sum(c.values()), c["ENRICHED"], c["FAILED"]) for b, c in outcomes.items()}
    for table in (messages.enrichment_outcomes(spark, folder), spark.read.parquet(f"{scratch}/outcomes")):
        assert {r["batch_id"]: (r["messages"], r["enriched"], r["failed"]) for r in table.collect()} == counts
    envelopes = spark.read.parquet(f"{scratch}/enriched-events")
    assert envelopes.count() == sum(c["ENRICHED"] for c in outcomes.values())


def test_daily_event_counts_and_dead_letters(spark, folder, scratch):
    days, rejected = {}, Counter()
    for e in pq.read_table(f"{folder}/bus_events.parquet").to_pylist():
        status = expected(e["detail_type"], e["detail"])[0]
        days.setdefault(e["event_time"] and e["event_time"].date(), Counter())[status] += 1
        if status in ("FAILED", "ERROR"):
            rejected[e["event_id"]] += 1
    got = {r["event_date"]: Counter(SUCCESS=r["success"], FAILED=r["failed"], SKIPPED=r["skipped"], ERROR=r["error"])
           for r in events.reconcile_trade_counts(spark, folder).collect() if r["balanced"]}
    assert got == days
    jobs.validate_and_route_events(spark, folder, output=scratch)
    for letters in (jobs.quarantine_invalid_events(spark, folder), spark.read.parquet(f"{scratch}/dead-letter")):
        assert Counter(r["event_id"] for r in letters.select("event_id").collect()) == rejected

"""Quality report, schema drift and credit publishing against plain Python versions, on the given tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from test_brute_force import _pairs
from tradewell.plans import publishing, quality

CREDIT_KEYS = ["application_id", "customer_id", "credit_score", "decision", "credit_limit", "timestamp", "risk_category",
               "correlation_id"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_quality_report(spark, folder):
    trades = _table(folder, "raw_trades")
    ids = Counter(t["trade_id"] for t in trades)
    failed = {f"{c}_not_null": sum(t[c] is None for t in trades)
              for c in ("trade_id", "instrument", "quantity", "price", "trader_id", "direction")}
    failed["trade_id_unique"] = sum(n for i, n in ids.items() if i is not None and n > 1)
    failed["price_in_range"] = sum(not (t["price"] is not None and 0 < t["price"] < 1_000_000) for t in trades)
    got = {r["rule"]: (r["checked_rows"], r["failed_rows"], r["passed"])
           for r in quality.data_quality_report(spark, folder).collect()}
    assert got == {rule: (len(trades), n, n == 0) for rule, n in failed.items()}


def _json_type(value):
    for kind, name in ((bool, "boolean"), (int, "integer"), (float, "number"), (str, "string"), (list, "array"), (dict, "object")):
        if isinstance(value, kind):
            return name


@pytest.mark.parametrize("cut", [dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)])
def test_schema_drift(spark, folder, cut):
    seen = (defaultdict(set), defaultdict(set))
    for e in _table(folder, "bus_events"):
        try:
            payload = json.loads(e["detail"] or "", object_pairs_hook=_pairs)
        except ValueError:
            continue
        time = e["event_time"] if e["event_time"].tzinfo else e["event_time"].replace(tzinfo=dt.timezone.utc)
        for name, value in payload.items() if isinstance(payload, dict) else ():
            seen[time >= cut][e["detail_type"], name] |= {_json_type(value)} - {None}
    want = {}
    for field in seen[0].keys() | seen[1].keys():
        before, after = (sorted(s.get(field, ())) for s in seen)
        if field not in seen[0] or field not in seen[1]:
            want[field] = ("added" if field in seen[1] else "removed", before, after)
        elif before != after:
            want[field] = ("retyped", before, after)
    rows = quality.detect_schema_drift(spark, folder, cut).collect()
    assert {(r["detail_type"], r["field"]): (r["change"], r["before_types"], r["after_types"]) for r in rows} == want
    assert all(r["breaking"] == (r["change"] != "added") for r in rows)


def _detail(record):
    values = dict(record, credit_limit=None if record["credit_limit"] is None else float(record["credit_limit"]))
    return tuple((k, values[k]) for k in CREDIT_KEYS)


def test_credit_envelopes(spark, folder):
    want = Counter(_detail(c) for c in _table(folder, "credit_decisions"))
    rows = publishing.build_credit_envelopes(spark, folder, "risk-bus").collect()
    assert Counter(tuple(json.loads(r["detail"]).items()) for r in rows) == want
    assert {(r["source"], r["detail_type"], r["event_bus_name"], *r["resources"]) for r in rows} == {
        ("credit.assessment", "CreditDecisionMade", "risk-bus")}


def _credit_error(record):
    if record["decision"] not in ("APPROVED", "REJECTED", "REVIEW_REQUIRED"):
        return "decision must be APPROVED, REJECTED, or REVIEW_REQUIRED"
    if record["credit_score"] is None or not 300 <= record["credit_score"] <= 850:
        return "credit_score must be between 300 and 850"


def test_published_credit_decisions(spark, folder, scratch):
    records = _table(folder, "credit_decisions")
    got = publishing.publish_credit_decisions(spark, folder, log_path=f"{scratch}/log").collect()
    want = Counter((c["application_id"], _credit_error(c), c["correlation_id"] or None) for c in records)
    sent = {c["correlation_id"] for c in records}
    assert Counter((r["application_id"], r["error"], r["correlation_id"] if r["correlation_id"] in sent else None)
                   for r in got) == want
    assert all(uuid.UUID(r["correlation_id"]) for r in got if r["correlation_id"] not in sent)
    accepted = {r["event_id"]: r for r in got if r["status"] == "ACCEPTED"}
    assert None not in accepted and len(accepted) == sum(r["error"] is None for r in got)
    assert all(r["event_id"] is None for r in got if r["error"])
    log = {r["log_id"]: json.loads(r["detail"]) for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert log.keys() == accepted.keys()
    for event, detail in log.items():
        assert list(detail) == CREDIT_KEYS
        assert (detail["application_id"], detail["correlation_id"]) == (accepted[event]["application_id"], accepted[event]["correlation_id"])

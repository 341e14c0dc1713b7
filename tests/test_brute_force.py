"""The Spark validator against a plain-Python version of the same rules, on the real event tables."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tradewell.plans import events as event_jobs

REQUIRED = ["trade_id", "instrument", "quantity", "price", "trader_id", "direction"]


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _failing_keys(d):
    bad = []
    checks = {
        "trade_id": lambda v: isinstance(v, str) and re.match(r"^TRD[0-9]{10}$", v) is not None,
        "instrument": lambda v: isinstance(v, str) and 1 <= len(v) <= 10,
        "quantity": lambda v: _is_number(v) and v >= 1,
        "price": lambda v: _is_number(v) and v >= 0.01,
        "trader_id": lambda v: isinstance(v, str) and re.match(r"^TRD[0-9]{3}$", v) is not None,
        "direction": lambda v: isinstance(v, str) and v in ("BUY", "SELL"),
        "exchange": lambda v: isinstance(v, str),
        "timestamp": lambda v: isinstance(v, str),
    }
    for key, ok in checks.items():
        if key in d and not ok(d[key]):
            bad.append(key)
    return sorted(bad)


def expected(detail_type, detail):
    if detail_type != "TradeExecuted":
        return ("SKIPPED", 200, None, None)
    try:
        payload = json.loads("{}" if detail is None else detail, object_pairs_hook=_pairs,
                             parse_constant=_reject_constant)
    except ValueError:
        return ("ERROR", 500, None, None)
    if not isinstance(payload, dict):
        return ("FAILED", 400, (), "UNKNOWN")
    ref = payload.get("trade_id") if isinstance(payload.get("trade_id"), str) else "UNKNOWN"
    if any(k not in payload for k in REQUIRED):
        return ("FAILED", 400, (), ref)
    bad = _failing_keys(payload)
    if bad:
        return ("FAILED", 400, (bad[0],), ref)
    return ("SUCCESS", 200, None, ref)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_events_matches_python_rules(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(root, "bus_events.parquet"), columns=["event_id", "detail_type", "detail"])
    want = {}
    for eid, dtype, detail in zip(*(table.column(c).to_pylist() for c in ("event_id", "detail_type", "detail"))):
        want.setdefault(eid, set()).add(expected(dtype, detail))
    got = {}
    for r in event_jobs.validate_events(spark, root).collect():
        path = tuple(r["path"]) if r["path"] is not None else None
        got.setdefault(r["event_id"], set()).add((r["validation"], r["status_code"], path, r["ref_id"]))
    want = {k: {(a, b, tuple(c) if c is not None else None, d) for a, b, c, d in v} for k, v in want.items()}
    mismatched = [k for k in want if want[k] != got.get(k, set())]
    assert not mismatched, [(k, want[k], got.get(k)) for k in mismatched[:5]]


class _Int(str):
    pass


class _Num(str):
    pass


def _json_type(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, _Int):
        return "integer"
    if isinstance(v, _Num):
        return "number"
    return "string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_discovery_matches_python(spark, data_root, scale):
    from collections import Counter

    from tradewell.plans import quality as quality_jobs

    root = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(root, "bus_events.parquet"), columns=["detail_type", "detail"])
    seen, payloads = Counter(), Counter()
    for dtype, detail in zip(table.column("detail_type").to_pylist(), table.column("detail").to_pylist()):
        if detail is None:
            continue
        try:
            payload = json.loads(detail, object_pairs_hook=_pairs, parse_constant=_reject_constant,
                                 parse_int=_Int, parse_float=_Num)
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        payloads[dtype] += 1
        for key, value in payload.items():
            seen[(dtype, key, _json_type(value))] += 1
    want = {k + (n, payloads[k[0]]) for k, n in seen.items()}
    got = {tuple(r) for r in quality_jobs.discover_event_schemas(spark, root).collect()}
    assert got == want


def _contract_paths(d):
    """Violation paths of the published trade contract, one per failed rule, sorted."""
    allowed = ["trade_id", "instrument", "quantity", "price", "trader_id", "direction", "exchange", "timestamp",
               "correlation_id", "instrument_metadata"]
    paths = ["" for r in REQUIRED + ["timestamp"] if r not in d]
    paths += ["" for k in d if k not in allowed]

    def string_rule(key, extra=None):
        if key not in d:
            return
        v = d[key]
        if not isinstance(v, str):
            paths.append(key)
        elif extra:
            paths.extend(key for _ in range(extra(v)))

    string_rule("trade_id", lambda v: re.search(r"^TRD[0-9]{10}$", v) is None)
    string_rule("instrument", lambda v: (len(v) < 1) + (len(v) > 10))
    string_rule("trader_id", lambda v: re.search(r"^TRD[0-9]{3}$", v) is None)
    string_rule("exchange")
    string_rule("timestamp")
    string_rule("correlation_id")
    if "direction" in d:
        v = d["direction"]
        paths += ["direction"] * ((not isinstance(v, str)) + (not (isinstance(v, str) and v in ("BUY", "SELL"))))
    for key, low in (("quantity", 1), ("price", 0.01)):
        if key in d:
            v = d[key]
            number = _is_number(v)
            paths += [key] * ((not number) + (number and float(v) < low))
    if "instrument_metadata" in d:
        m = d["instrument_metadata"]
        if not isinstance(m, dict):
            paths.append("instrument_metadata")
        else:
            for k in ("sector", "currency", "exchange"):
                if k in m and not isinstance(m[k], str):
                    paths.append(f"instrument_metadata -> {k}")
            if isinstance(m.get("currency"), str) and re.search(r"^[A-Z]{3}$", m["currency"]) is None:
                paths.append("instrument_metadata -> currency")
    return sorted(paths)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_contract_matches_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(root, "bus_events.parquet"), columns=["event_id", "detail_type", "detail"])
    want = {}
    for eid, dtype, detail in zip(*(table.column(c).to_pylist() for c in ("event_id", "detail_type", "detail"))):
        if dtype not in ("TradeExecuted", "TradeEnriched") or detail is None:
            continue
        try:
            payload = json.loads(detail, object_pairs_hook=_pairs, parse_constant=_reject_constant)
        except ValueError:
            continue
        if isinstance(payload, dict):
            want.setdefault(eid, set()).add(tuple(_contract_paths(payload)))
    got = {}
    for r in event_jobs.validate_trade_contract(spark, root).collect():
        got.setdefault(r["event_id"], set()).add(tuple(r["error_paths"]))
    assert got == want

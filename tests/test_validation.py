"""Validation of bus events, schema error listings and field-set checks on hand-built payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from tradewell.operators import validation as V
from tradewell.schemas import BUS_EVENTS

T0 = dt.datetime(2026, 2, 13, 10, 30, tzinfo=dt.timezone.utc)
# A made-up trade payload for the tests; each case below breaks one part of it.
GOOD = ('{"trade_id":"TRD0000000777","instrument":"WXY","quantity":36,"price":71.5,'
        '"trader_id":"TRD870","direction":"SELL","exchange":"XLON","timestamp":"2026-01-20T08:15:00Z"}')


def events(spark, rows):
    data = [(f"e{i}", T0, "investment.trading", dt_, detail, "trading-events", []) for i, (dt_, detail) in enumerate(rows)]
    return spark.createDataFrame(data, BUS_EVENTS)


CASES = [
    ("TradeExecuted", GOOD, "SUCCESS", 200, None, "TRD0000000777"),
    ("TradeExecuted", GOOD.replace("TRD0000000777", "TRD0000000777\\n"), "SUCCESS", 200, None, "TRD0000000777\n"),
    ("TradeExecuted", GOOD.replace("TRD0000000777", "TRD0000000777\\r"), "FAILED", 400, ["trade_id"], "TRD0000000777\r"),
    ("TradeExecuted", GOOD.replace('"quantity":36', '"quantity":"100"'), "FAILED", 400, ["quantity"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"quantity":36', '"quantity":true'), "FAILED", 400, ["quantity"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"quantity":36', '"quantity":0.5'), "FAILED", 400, ["quantity"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"price":71.5', '"price":0.001'), "FAILED", 400, ["price"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"price":71.5', '"price":0.01'), "SUCCESS", 200, None, "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"exchange":"XLON"', '"exchange":null'), "FAILED", 400, ["exchange"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"instrument":"WXY"', '"instrument":""'), "FAILED", 400, ["instrument"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"instrument":"WXY"', '"instrument":"ABCDEFGHIJ"'), "SUCCESS", 200, None, "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"instrument":"WXY"', '"instrument":"ABCDEFGHIJK"'), "FAILED", 400, ["instrument"], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"instrument":"WXY",', ''), "FAILED", 400, [], "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"direction":"SELL"', '"direction":"sell"').replace('"quantity":36', '"quantity":-1'),
     "FAILED", 400, ["direction"], "TRD0000000777"),
    ("TradeExecuted", GOOD[:-1] + ',"desk":"D1"}', "SUCCESS", 200, None, "TRD0000000777"),
    ("TradeExecuted", GOOD.replace('"trade_id":"TRD0000000777"', '"trade_id":777'), "FAILED", 400, ["trade_id"], "UNKNOWN"),
    ("TradeExecuted", GOOD[:-1], "ERROR", 500, None, None),
    ("TradeExecuted", GOOD + " junk", "ERROR", 500, None, None),
    ("TradeExecuted", GOOD + GOOD, "ERROR", 500, None, None),
    ("TradeExecuted", GOOD + "," + GOOD, "ERROR", 500, None, None),
    ("TradeExecuted", GOOD + "]", "ERROR", 500, None, None),
    ("TradeExecuted", GOOD + "],[" + GOOD, "ERROR", 500, None, None),
    ("TradeExecuted", '{"trade_id":"TRD0000000777","trade_id":"TRD0000000778"}', "ERROR", 500, None, None),
    ("TradeExecuted", "[1,2]", "FAILED", 400, [], "UNKNOWN"),
    ("TradeExecuted", "null", "FAILED", 400, [], "UNKNOWN"),
    ("TradeExecuted", None, "FAILED", 400, [], "UNKNOWN"),
    ("TradeCancelled", GOOD, "SKIPPED", 200, None, None),
    ("TradeCancelled", "{bad", "SKIPPED", 200, None, None),
]


def test_validate_events_outcomes(spark):
    rows = V.validate_events(events(spark, [(c[0], c[1]) for c in CASES])).orderBy("event_id").collect()
    by_id = {r["event_id"]: r for r in rows}
    for i, (_, _, validation, code, path, ref) in enumerate(CASES):
        r = by_id[f"e{i}"]
        assert (r["validation"], r["status_code"], r["path"], r["ref_id"]) == (validation, code, path, ref), (i, r)
        assert (r["error"] is not None) == (validation in ("FAILED", "ERROR")), (i, r)


def test_all_errors_sorted_and_joined(spark):
    bad = ('{"trade_id":"X","instrument":"","quantity":"7","price":0,"trader_id":"TRD1",'
           '"direction":"HOLD","extra":1}')
    df = V.validate_all_errors(events(spark, [("TradeExecuted", bad), ("TradeExecuted", GOOD)]))
    rows = {r["event_id"]: r for r in df.collect()}
    assert rows["e0"]["error_paths"] == ["direction", "instrument", "price", "quantity", "trade_id", "trader_id"]
    assert rows["e0"]["valid"] is False
    assert rows["e0"]["message"].startswith("direction: ") and "; instrument: " in rows["e0"]["message"]
    assert rows["e1"]["valid"] is True and rows["e1"]["message"] == "" and rows["e1"]["error_paths"] == []


def test_missing_keys_are_root_violations(spark):
    df = V.validate_all_errors(events(spark, [("TradeExecuted", '{"trade_id":"TRD0000000001"}')]))
    assert df.collect()[0]["error_paths"] == ["", "", "", "", ""]


def test_trade_contract(spark):
    enriched = GOOD[:-1] + ',"instrument_metadata":{"currency":"usd","sector":"Tech","other":1},"desk":"D1","notes":"x"}'
    no_ts = GOOD.replace(',"timestamp":"2026-01-20T08:15:00Z"', "")
    df = V.validate_trade_contract(events(spark, [("TradeEnriched", enriched), ("TradeExecuted", no_ts),
                                                  ("TradeExecuted", GOOD), ("CreditDecisionMade", GOOD)]))
    rows = {r["event_id"]: r for r in df.collect()}
    assert set(rows) == {"e0", "e1", "e2"}
    assert rows["e0"]["error_paths"] == ["", "", "instrument_metadata -> currency"]
    assert rows["e1"]["error_paths"] == [""]
    assert rows["e2"]["valid"] is True


def test_field_set(spark):
    credit = ('{"application_id":"APP0000001234","customer_id":"CUST0001","credit_score":750,'
              '"decision":"APPROVED","credit_limit":null,"risk_category":"LOW"}')
    df = V.check_field_set(events(spark, [("TradeExecuted", GOOD), ("TradeExecuted", '{"trade_id":"T","zz":1}'),
                                          ("CreditDecisionMade", credit), ("CreditDecisionMade", "[]"),
                                          ("TradeCancelled", GOOD)]))
    rows = {r["event_id"]: r for r in df.collect()}
    assert set(rows) == {"e0", "e1", "e2", "e3"}
    assert rows["e0"]["ok"] and rows["e2"]["ok"]
    assert rows["e1"]["missing"] == ["direction", "exchange", "instrument", "price", "quantity", "trader_id"]
    assert rows["e1"]["unknown"] == ["zz"]
    assert rows["e3"]["missing"] is None and rows["e3"]["ok"] is False


def test_unwrap(spark):
    df = V.unwrap_envelopes(events(spark, [("TradeExecuted", None), ("TradeExecuted", "[1]"), ("X", '{"a":1}')]))
    rows = {r["event_id"]: r for r in df.collect()}
    assert rows["e0"]["detail"] == "{}" and rows["e0"]["is_object"] is True
    assert rows["e1"]["is_object"] is False and rows["e2"]["is_object"] is True

"""Trade typing, time parsing, producer rules, summaries and batch chunking on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewell.functions.timestamps import iso_utc_text, parse_iso_utc, utc_date
from tradewell.operators import analytics, events, trades as T, validation as V
from tradewell.schemas import RAW_TRADES

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2026, 2, 13, 12, 0, tzinfo=UTC)


def trade_rows(spark, rows):
    """Landed trade rows made up for the tests: (trade_id, instrument, quantity, price, trader_id, direction, timestamp)."""
    data = [
        (tid, ins, q, p, tr, d, "NASDAQ", ts, None, ARRIVAL, "batch-a", i + 1)
        for i, (tid, ins, q, p, tr, d, ts) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_TRADES)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-02-13T23:30:00-05:00", dt.datetime(2026, 2, 14, 4, 30)),
        ("2026-02-13 10:30:00", dt.datetime(2026, 2, 13, 10, 30)),
        ("2026-02-13T10:30:00.123456Z", dt.datetime(2026, 2, 13, 10, 30, 0, 123456)),
        ("2026-02-13T10:30:00+01:00", dt.datetime(2026, 2, 13, 9, 30)),
        ("2026-02-30T10:00:00Z", None),
        ("2026", None),
        ("N/A", None),
        ("", None),
        (" 2026-02-13T10:30:00Z", None),
        ("2026-02-13T10:30:00Z\n", None),
        (None, None),
    ],
)
def test_parse_iso_utc(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(parse_iso_utc("t").alias("ts"))
    got = df.collect()[0]["ts"]
    assert got == expected


def test_offset_crossing_midnight_moves_the_date(spark):
    df = spark.createDataFrame([("2026-02-13T23:30:00-05:00",)], "t string")
    row = df.select(utc_date(parse_iso_utc("t")).alias("d"), iso_utc_text(parse_iso_utc("t")).alias("s")).collect()[0]
    assert row["d"] == dt.date(2026, 2, 14)
    assert row["s"] == "2026-02-14T04:30:00.000000Z"


def test_session_time_zone_does_not_move_dates(spark):
    df = spark.createDataFrame([("2026-02-13T23:30:00Z",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        d = df.select(utc_date(parse_iso_utc("t")).alias("d")).collect()[0]["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2026, 2, 13)


# Producer rule cases: a valid trade, then one field broken at a time.
RULE_CASES = [
    (("TRD0000001234", "AAPL", 100.0, 150.25, "TRD001", "BUY", "2026-02-13T10:30:00Z"), None),
    (("INVALID", "AAPL", 100.0, 150.25, "TRD001", "BUY", None), "trade_id must start with 'TRD'"),
    (("TRD0000001234", "AAPL", -100.0, 150.25, "TRD001", "BUY", None), "quantity must be positive"),
    (("TRD0000001234", "AAPL", 100.0, 0.0, "TRD001", "BUY", None), "price must be positive"),
    (("TRD0000001234", "AAPL", 100.0, 150.25, "TRD001", "INVALID", None), "direction must be BUY or SELL"),
    (("trd0000001234", "AAPL", 0.0, 0.0, "TRD001", "HOLD", None), "trade_id must start with 'TRD'"),
    (("TRD0000001234\n", "AAPL", 1.0, 1.0, "TRD001", "SELL", None), None),
    (("TRD0000001234", "AAPL", None, 1.0, "TRD001", "SELL", None), "quantity must be positive"),
    (("TRD0000001234", "AAPL", 1.0, 1.0, "TRD001", " SELL", None), "direction must be BUY or SELL"),
    ((None, "AAPL", 1.0, 1.0, "TRD001", "SELL", None), "trade_id must start with 'TRD'"),
    (("TRD0000001234", "AAPL", float("nan"), 1.0, "TRD001", "SELL", None), "quantity must be positive"),
]


def test_producer_rules(spark):
    df = V.check_trade_rules(trade_rows(spark, [c[0] for c in RULE_CASES])).orderBy("line_no")
    for row, (_, expected) in zip(df.collect(), RULE_CASES):
        assert row["error"] == expected
        assert row["valid"] is (expected is None)


def test_credit_rules(spark):
    from tradewell.schemas import CREDIT_DECISIONS

    rows = [("APPROVED", 750), ("REVIEW_REQUIRED", 300), ("REJECTED", 850), ("approved", 700), ("APPROVED", 299),
            ("APPROVED", 851), ("Approved ", 700), (None, 700), ("APPROVED", None), ("PENDING", 100)]
    data = [(f"APP{i:010d}", "CUST1", s, d, None, None, "LOW", None, ARRIVAL) for i, (d, s) in enumerate(rows)]
    out = V.check_credit_rules(spark.createDataFrame(data, CREDIT_DECISIONS)).orderBy("application_id").collect()
    dec, score = V.DECISION_MESSAGE, V.SCORE_MESSAGE
    assert [r["error"] for r in out] == [None, None, None, dec, score, score, dec, dec, score, dec]


def test_typing_and_corrupt_flag(spark):
    rows = [("T1", "A", 100.0, 150.25, "X", "BUY", None), ("T2", "A", 0.5, 1.00005, "X", "BUY", None),
            ("T3", "A", 1e19, 2e14, "X", "BUY", None), ("T4", "A", None, None, "X", "BUY", None)]
    out = T.apply_trade_types(trade_rows(spark, rows)).orderBy("line_no").collect()
    assert (out[0]["quantity"], float(out[0]["price"]), out[0]["corrupt"]) == (100, 150.25, False)
    assert out[1]["quantity"] is None and float(out[1]["price"]) == 1.0001 and out[1]["corrupt"] is True
    assert out[2]["quantity"] is None and out[2]["price"] is None and out[2]["corrupt"] is True
    assert out[3]["corrupt"] is False


def test_normalize_lists_failed_and_lossy_casts(spark):
    rows = [("T1", "A", 1.5, 1.00005, "X", "BUY", "junk"), ("T2", "A", 2.0, 3.0, "X", "BUY", "2026-01-05T00:00:00Z")]
    out = T.normalize_trades(trade_rows(spark, rows)).orderBy("line_no").collect()
    assert out[0]["cast_errors"] == ["quantity", "price", "timestamp"]
    assert out[1]["cast_errors"] == [] and out[1]["timestamp_utc"] == "2026-01-05T00:00:00.000000Z"


def one_day(spark):
    """Twenty-three made-up trades of one instrument on one day; every third is a sale."""
    rows = [(f"TRD{n:010d}", "WXY", 10.0 + n, 40.0, "TRD870", "SELL" if n % 3 == 0 else "BUY", "2026-01-20T08:15:00Z")
            for n in range(23)]
    return trade_rows(spark, rows)


def test_daily_summary_by_hand(spark):
    out = analytics.daily_instrument_summary(T.with_trade_time(one_day(spark))).collect()
    assert len(out) == 1
    r, sold = out[0], sum(10 + n for n in range(0, 23, 3))
    total = sum(10 + n for n in range(23))
    assert (r["total_volume"], r["buy_volume"], r["sell_volume"], r["avg_price"], r["trade_count"]) == (
        total, total - sold, sold, 40.0, 23)


def test_trader_metrics_by_hand(spark):
    # Made-up trades of two traders.
    rows = [("TRD0000000007", "WXY", 3.0, 11.5, "TRD870", "SELL", "2026-01-20T08:15:00Z"),
            ("TRD0000000008", "KLM", 8.0, 2.25, "TRD871", "BUY", "2026-01-20T08:16:00Z"),
            ("TRD0000000009", "KLM", 5.0, 2.5, "TRD870", "BUY", "2026-01-20T08:17:00Z")]
    out = {r["trader_id"]: r for r in analytics.daily_trader_metrics(T.with_trade_time(trade_rows(spark, rows))).collect()}
    assert (out["TRD870"]["trades_count"], out["TRD870"]["total_quantity"], out["TRD870"]["instruments_traded"]) == (2, 8.0, 2)
    assert out["TRD870"]["total_value"] == pytest.approx(47.0)
    assert out["TRD871"]["total_value"] == pytest.approx(18.0)


def test_chunks_of_ten(spark):
    df = one_day(spark)
    chunked = events.chunk_event_batches(df.unionByName(df.limit(3))).orderBy("line_no").collect()
    assert [r["position"] for r in chunked] == list(range(23))
    assert [r["chunk_start"] for r in chunked] == [0] * 10 + [10] * 10 + [20] * 3
    assert {r["correlation_id"] for r in chunked} == {"batch-a-0", "batch-a-10", "batch-a-20"}


def test_trade_envelope_round_trip(spark):
    env = events.build_trade_envelopes(trade_rows(spark, [("TRD1", None, 5.0, 1.5, "TRD001", "BUY", None)])).collect()[0]
    import json

    payload = json.loads(env["detail"])
    assert list(payload) == events.TRADE_PAYLOAD_FIELDS
    assert payload["instrument"] is None and payload["quantity"] == 5 and payload["price"] == 1.5
    assert env["resources"] == [None, "arn:aws:trading:trader:TRD001"]


def test_fill_defaults(spark):
    rows = [("T1", "A", 1.0, 1.0, "X", "BUY", None), ("T2", "A", 1.0, 1.0, "X", "BUY", "")]
    df = trade_rows(spark, rows).withColumn("correlation_id", F.when(F.col("line_no") == 2, F.lit("  ")))
    out = events.fill_event_defaults(df, dt.datetime(2026, 4, 1, 8, 0, tzinfo=UTC)).orderBy("line_no").collect()
    assert out[0]["timestamp"] == "2026-04-01T08:00:00.000000" and out[0]["timestamp_filled"]
    assert out[0]["correlation_filled"] and len(out[0]["correlation_id"]) == 36
    assert out[1]["timestamp"] == "" and not out[1]["timestamp_filled"]
    assert out[1]["correlation_id"] == "  " and not out[1]["correlation_filled"]


def test_credit_decision_summary(spark):
    from tradewell.schemas import CREDIT_DECISIONS
    import decimal

    # Made-up credit decisions for the test.
    rows = [("APPROVED", 700, "LOW", "100.00"), ("approved", 700, "LOW", "50.00"), ("REJECTED", 500, "LOW", None),
            ("APPROVED", 800, None, "25.50")]
    data = [(f"APP{i:010d}", "CUST1", s, d, decimal.Decimal(l) if l else None, None, r, None, ARRIVAL)
            for i, (d, s, r, l) in enumerate(rows)]
    out = {r["risk_category"]: r for r in analytics.credit_decision_summary(
        spark.createDataFrame(data, CREDIT_DECISIONS)).collect()}
    assert (out["LOW"]["decisions"], out["LOW"]["approved"], float(out["LOW"]["approved_limit"])) == (3, 1, 100.0)
    assert out["LOW"]["approval_rate"] == pytest.approx(1 / 3)
    assert out[None]["approved"] == 1 and out[None]["decision_date"] == dt.date(2026, 2, 13)

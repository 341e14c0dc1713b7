"""Each query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from compare import duck, same_rows
from tradewell.operators import analytics, enrichment, events
from tradewell.plans import events as event_jobs
from tradewell.plans import jobs, publishing, trades


def test_instrument_metadata(spark, sf001):
    meta = [F.col(f"instrument_metadata.{c}").cast("string") for c in ("sector", "currency", "exchange", "market_cap", "industry")]
    got = trades.enrich_instruments(spark, sf001).withColumn("instrument_metadata", F.array(*meta))
    same_rows(got.collect(), duck(sf001).execute(enrichment.ENRICH_INSTRUMENTS_SQL).fetchall(), got.columns)


@pytest.mark.parametrize("job", [publishing.chunk_event_batches, publishing.publish_trade_batches])
def test_batch_positions_at_a_larger_scale(spark, data_root, job):
    root = os.path.join(data_root, "sf0.1")
    got = job(spark, root).select("source_file", "line_no", "position", "chunk_start", "correlation_id")
    same_rows(got.collect(), duck(root).execute(events.BATCH_POSITIONS_SQL).fetchall(), got.columns)


def test_aggregation_job_writes_both_summaries_and_counts(spark, sf001, scratch):
    got = jobs.trade_aggregation_job(spark, sf001, output=scratch)
    con = duck(sf001)
    summaries = con.execute(analytics.DAILY_INSTRUMENT_SUMMARY_SQL).fetchall()
    same_rows(got.collect(), summaries, jobs.INSTRUMENT_SUMMARY_COLUMNS)
    metrics = con.execute(analytics.DAILY_TRADER_METRICS_SQL)
    columns, metrics = [c[0] for c in metrics.description], metrics.fetchall()
    same_rows(spark.read.parquet(f"{scratch}/daily_trader_metrics").collect(), metrics, columns)
    read = con.execute("SELECT COUNT(*) FROM raw_trades").fetchone()[0]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/row_counts").collect()] == [(read, len(summaries), len(metrics))]


def test_distinct_traders_within_a_tenth(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    exact = analytics._TRADE_DATES_SQL + "SELECT instrument, trade_date, COUNT(*), COUNT(DISTINCT trader_id) FROM dated GROUP BY 1, 2"
    exact = {r[:2]: r[2:] for r in duck(root).execute(exact).fetchall()}
    got = {(r["instrument"], r["trade_date"]): (r["trades"], r["traders_estimate"]) for r in trades.approx_distinct_traders(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(n == exact[k][0] and abs(estimate - exact[k][1]) <= 0.1 * exact[k][1] for k, (n, estimate) in got.items())


def test_published_trades_follow_the_producer_rules(spark, sf001, scratch):
    checks = event_jobs.check_trade_rules(spark, sf001)
    got = publishing.publish_trade_events(spark, sf001, log_path=f"{scratch}/log").collect()
    accepted = [r for r in got if r["status"] == "ACCEPTED"]
    assert len(got) == checks.count() and all((r["error"] is None) == (r["event_id"] is not None) for r in got)
    assert len({r["event_id"] for r in accepted}) == len(accepted)
    logged = spark.read.parquet(f"{scratch}/log")
    assert sorted(r[0] for r in logged.select("event_id").collect()) == sorted(r["event_id"] for r in accepted)


def test_event_log_holds_each_envelope_once(spark, sf001):
    got = publishing.append_event_log(spark, sf001)
    want = duck(sf001).execute("SELECT COUNT(*) FROM (SELECT DISTINCT source, detail_type, detail FROM bus_events)").fetchone()[0]
    assert got.count() == want == got.select("log_id").distinct().count()


def test_landed_files_and_their_manifest(spark, sf001):
    by_day = "SELECT '{}', year(t), month(t), day(t), COUNT(*) FROM (SELECT timezone('UTC', {}) AS t FROM {}) GROUP BY ALL"
    con = duck(sf001)
    want = con.execute(by_day.format("trades", "ingested_at", "raw_trades")).fetchall()
    want += con.execute(by_day.format("credit", "submitted_at", "credit_decisions")).fetchall()
    got = jobs.land_raw_events(spark, sf001)
    same_rows(got.collect(), want, got.columns)


def test_partner_reports(spark, sf001):
    sql = analytics._TRADE_DATES_SQL + """
        SELECT exchange, trade_date, COUNT(*), SUM(quantity) FILTER (WHERE price IS NOT NULL), SUM(quantity * price)
        FROM dated WHERE exchange IS NOT NULL AND trade_date IS NOT NULL GROUP BY 1, 2"""
    got = jobs.export_partner_reports(spark, sf001)
    same_rows(got.collect(), duck(sf001).execute(sql).fetchall(), got.columns)

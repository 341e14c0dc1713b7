"""Physical plans: broadcast lookups, pushed filters, pruned partitions and no Python in the hot path."""

from __future__ import annotations

import pytest

from tradewell.plans import events, jobs, quality, state, trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [trades.daily_instrument_summary, trades.enrich_instruments, trades.sector_daily_summary, events.validate_events,
     events.route_events, events.replay_archive, state.latest_trades_by_instrument, quality.classify_delivery_attempts,
     quality.discover_event_schemas, quality.profile_columns],
    ids=lambda j: j.__name__,
)
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reference_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(trades.enrich_instruments(spark, sf001))
    assert "BroadcastHashJoin" in _plan(trades.enrich_traders(spark, sf001))


def test_price_filter_reaches_the_scan(spark, sf001):
    plan = _plan(events.scan_high_value_trades(spark, sf001))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,1000000.0)]" in plan


def test_month_scan_prunes_partitions(spark, sf001):
    df = jobs.scan_pruned_partitions(spark, sf001, 2026, 2)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    assert df.count() > 0


def test_top_n_per_key_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(state.latest_trades_by_instrument(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(trades.top_instrument_days(spark, sf001))

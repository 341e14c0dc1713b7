"""Processed-trade state, history and retention.

The processed-trade store is rebuilt from its write log: per key, the write
applied last (greatest ``write_id``) wins.  ``max_by`` keeps one small struct
per key during partial aggregation, so a hot instrument never needs its rows
in one task.  Snapshots at a time filter the log first, and changes between
two snapshots come from one full outer join on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions.timestamps import epoch_ms_to_timestamp
from tradewell.operators.analytics import rank_within

STATE_KEY = ["instrument", "trade_epoch_ms", "trade_id"]
STATE_VALUES = ["write_id", "quantity", "price", "trader_id", "processing_status", "written_at"]
TTL_DAYS = 30


def current_state(writes: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key: the write with the greatest ``write_id``, whatever ``written_at`` says."""
    key = key or STATE_KEY
    others = [c for c in writes.columns if c not in key]
    latest = F.max_by(F.struct(*others), F.col("write_id"))
    return writes.groupBy(*key).agg(latest.alias("__w")).select(*key, *[F.col(f"__w.{c}").alias(c) for c in others])


def processed_trades_state(writes: DataFrame, key: list[str] | None = None) -> DataFrame:
    return current_state(writes, key).select(
        "instrument", "trade_epoch_ms", "trade_id", "write_id", "quantity", "price", "trader_id",
        "processing_status", "written_at",
    )


def latest_trades_by_instrument(writes: DataFrame, n: int = 5) -> DataFrame:
    """Latest ``n`` current trades per instrument, newest first, ties by trade ID descending."""
    state = current_state(writes)
    ranked = rank_within(state, ["instrument"], [F.col("trade_epoch_ms").desc(), F.col("trade_id").desc()], n)
    return ranked.select(
        "instrument", "rank", "trade_epoch_ms", "trade_id", "quantity", "price", "trader_id", "processing_status"
    )


def recent_trader_activity(writes: DataFrame, n: int = 10, since_ms: int | None = None) -> DataFrame:
    """Latest ``n`` current trades per trader, optionally only those at or after ``since_ms``."""
    state = current_state(writes)
    if since_ms is not None:
        state = state.where(F.col("trade_epoch_ms") >= F.lit(since_ms))
    ranked = rank_within(state, ["trader_id"], [F.col("trade_epoch_ms").desc(), F.col("trade_id").desc()], n)
    return ranked.select(
        "trader_id", "rank", "trade_epoch_ms", "trade_id", "instrument", "quantity", "price", "processing_status"
    )


def _as_ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def expire_by_ttl(writes: DataFrame, as_of, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Rows whose trade time is strictly later than ``as_of`` minus the TTL."""
    cutoff = _as_ts(as_of) - F.make_interval(days=F.lit(ttl_days))
    return writes.where(epoch_ms_to_timestamp("trade_epoch_ms") > cutoff)


def snapshot(writes: DataFrame, at, ttl_days: int = TTL_DAYS) -> DataFrame:
    """The store as it stood at ``at``: writes up to ``at``, last write wins, expired keys removed."""
    t = _as_ts(at)
    visible = writes.where(F.col("written_at") <= t)
    state = current_state(visible)
    return state.where(epoch_ms_to_timestamp("trade_epoch_ms") > t - F.make_interval(days=F.lit(ttl_days)))


def capture_table_changes(writes: DataFrame, t1, t2, ttl_days: int = TTL_DAYS) -> DataFrame:
    """INSERT, REMOVE and MODIFY rows between the snapshots at ``t1`` and ``t2``."""
    cols = ["quantity", "price", "trader_id", "processing_status"]
    old = snapshot(writes, t1, ttl_days).select(*STATE_KEY, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("o_in"))
    new = snapshot(writes, t2, ttl_days).select(*STATE_KEY, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("n_in"))
    both = old.join(new, STATE_KEY, "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("o_in").isNull(), "INSERT")
        .when(F.col("n_in").isNull(), "REMOVE")
        .when(differs, "MODIFY")
    )
    return (
        both.withColumn("change_type", change)
        .where(F.col("change_type").isNotNull())
        .select(
            *STATE_KEY, "change_type",
            F.col("o_processing_status").alias("old_status"), F.col("n_processing_status").alias("new_status"),
            F.col("o_quantity").alias("old_quantity"), F.col("n_quantity").alias("new_quantity"),
            F.col("o_price").alias("old_price"), F.col("n_price").alias("new_price"),
        )
    )


# Retention bounds: hot below 30 days (14 for the archive), warm below 90 days,
# cold until 7 years after arrival, then expired.
RETENTION_PROFILES = {"storage": 30, "archive": 14}
WARM_DAYS = 90
COLD_YEARS = 7


def classify_retention(df: DataFrame, as_of, arrival_col: str = "ingested_at", profile: str = "storage",
                       held: list[str] | None = None, held_col: str = "source_file") -> DataFrame:
    """Label rows hot, warm, cold or expired by age; held rows are never expired (cold instead)."""
    if profile not in RETENTION_PROFILES:
        raise ValueError(f"unknown retention profile {profile!r}")
    now = _as_ts(as_of)
    arrival = F.col(arrival_col)
    hot_until = arrival + F.make_interval(days=F.lit(RETENTION_PROFILES[profile]))
    warm_until = arrival + F.make_interval(days=F.lit(WARM_DAYS))
    cold_until = arrival + F.make_interval(years=F.lit(COLD_YEARS))
    is_held = F.col(held_col).isin(list(held)) if held else F.lit(False)
    tier = (
        F.when(now < hot_until, "hot")
        .when(now < warm_until, "warm")
        .when((now < cold_until) | is_held, "cold")
        .otherwise("expired")
    )
    return df.withColumn("tier", tier)


def conflicting_trade_versions(trades: DataFrame) -> DataFrame:
    """Trade IDs landed with two or more distinct contents (corrections or changed re-sends).

    Distinct contents are counted from a hash of the content columns that
    treats nulls as values, after a first aggregation on (trade ID, content),
    so no trade's rows are collected together.
    """
    content = ["instrument", "quantity", "price", "trader_id", "direction", "exchange", "timestamp", "correlation_id"]
    digest = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in content])), 256)
    per_version = (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id", digest.alias("__content"))
        .agg(F.count(F.lit(1)).alias("__rows"), F.min("ingested_at").alias("__first"), F.max("ingested_at").alias("__last"))
    )
    return (
        per_version.groupBy("trade_id")
        .agg(
            F.sum("__rows").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("__first").alias("first_ingested_at"),
            F.max("__last").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
    )


def upsert_reference_data(current: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply whole-item puts: per code the latest put (last_updated, then update_id) replaces the item."""
    cols = ["instrument_code", "sector", "currency", "exchange", "industry", "market_cap", "last_updated"]
    others = cols[1:]
    latest = puts.groupBy("instrument_code").agg(
        F.max_by(F.struct(*others), F.struct("last_updated", "update_id")).alias("__p")
    ).select("instrument_code", *[F.col(f"__p.{c}").alias(c) for c in others])
    kept = current.select(*cols).join(latest.select("instrument_code"), "instrument_code", "left_anti")
    return kept.unionByName(latest)


# Reference SQL (DuckDB) for the store state and the reference upsert.
PROCESSED_TRADES_STATE_SQL = """
SELECT instrument, trade_epoch_ms, trade_id, MAX(write_id) AS write_id,
  arg_max(quantity, write_id) AS quantity, arg_max(price, write_id) AS price,
  arg_max(trader_id, write_id) AS trader_id, arg_max(processing_status, write_id) AS processing_status,
  arg_max(written_at, write_id) AS written_at
FROM trade_state_writes GROUP BY instrument, trade_epoch_ms, trade_id
"""

UPSERT_REFERENCE_DATA_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_code ORDER BY last_updated DESC, update_id DESC) AS rn
    FROM instrument_updates) WHERE rn = 1)
SELECT instrument_code, sector, currency, exchange, industry, market_cap, last_updated FROM latest
UNION ALL
SELECT i.instrument_code, i.sector, i.currency, i.exchange, i.industry, i.market_cap, i.last_updated
FROM instruments i ANTI JOIN latest l ON i.instrument_code = l.instrument_code
"""

# Reference SQL (DuckDB) for the latest trades, retention and changed trades.
LATEST_TRADES_BY_INSTRUMENT_SQL = f"""
SELECT instrument, CAST(rn AS INTEGER) AS "rank", trade_epoch_ms, trade_id, quantity, price, trader_id, processing_status
FROM (SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY trade_epoch_ms DESC, trade_id DESC) AS rn
      FROM ({PROCESSED_TRADES_STATE_SQL})) WHERE rn <= 5
"""

RECENT_TRADER_ACTIVITY_SQL = f"""
SELECT trader_id, CAST(rn AS INTEGER) AS "rank", trade_epoch_ms, trade_id, instrument, quantity, price, processing_status
FROM (SELECT *, row_number() OVER (PARTITION BY trader_id ORDER BY trade_epoch_ms DESC, trade_id DESC) AS rn
      FROM ({PROCESSED_TRADES_STATE_SQL})) WHERE rn <= 10
"""

EXPIRE_BY_TTL_SQL = """
SELECT * FROM trade_state_writes
WHERE trade_epoch_ms > epoch_ms(TIMESTAMP '2026-03-15 00:00:00') - 30 * CAST(86400000 AS BIGINT)
"""

CLASSIFY_RETENTION_SQL = """
SELECT source_file, line_no, ingested_at,
  CASE WHEN age < INTERVAL 30 DAY THEN 'hot' WHEN age < INTERVAL 90 DAY THEN 'warm' ELSE 'cold' END AS tier
FROM (SELECT *, TIMESTAMPTZ '2026-04-20 00:00:00+00' - ingested_at AS age FROM raw_trades)
"""

CONFLICTING_TRADE_VERSIONS_SQL = """
SELECT trade_id, CAST(SUM(n) AS BIGINT) AS "rows", COUNT(*) AS versions, MIN(first) AS first_ingested_at, MAX(last) AS last_ingested_at
FROM (SELECT trade_id, COUNT(*) AS n, MIN(ingested_at) AS first, MAX(ingested_at) AS last FROM raw_trades
      WHERE trade_id IS NOT NULL
      GROUP BY trade_id, instrument, quantity, price, trader_id, direction, exchange, "timestamp", correlation_id)
GROUP BY trade_id HAVING COUNT(*) >= 2
"""

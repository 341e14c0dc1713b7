"""Enrichment of trades with instrument and trader reference data.

Reference tables are small, so Spark broadcasts them by their size in bytes and
never shuffles the trades; a reference that outgrows that limit is joined by a
shuffle, where adaptive execution splits a hot instrument.
Keys match exactly: case and spaces matter and a null key matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.schemas import METADATA_DEFAULTS

_REF = "__ref"


def metadata_struct(sector: Column, currency: Column, exchange: Column, market_cap: Column,
                    industry: Column) -> Column:
    """The instrument metadata struct with defaults for missing or null attributes."""
    return F.struct(
        F.coalesce(sector, F.lit(METADATA_DEFAULTS["sector"])).alias("sector"),
        F.coalesce(currency, F.lit(METADATA_DEFAULTS["currency"])).alias("currency"),
        F.coalesce(exchange, F.lit(METADATA_DEFAULTS["exchange"])).alias("exchange"),
        market_cap.cast("bigint").alias("market_cap"),
        industry.alias("industry"),
    )


def _instrument_ref(instruments: DataFrame) -> DataFrame:
    return instruments.select(
        F.col("instrument_code").alias(f"{_REF}_code"),
        F.col("sector").alias(f"{_REF}_sector"),
        F.col("currency").alias(f"{_REF}_currency"),
        F.col("exchange").alias(f"{_REF}_exchange"),
        F.col("market_cap").alias(f"{_REF}_market_cap"),
        F.col("industry").alias(f"{_REF}_industry"),
    )


def attach_instruments(trades: DataFrame, instruments: DataFrame, key: str | Column = "instrument") -> DataFrame:
    """Left lookup adding ``matched`` and ``instrument_metadata``; the row count never changes.

    ``instruments`` must hold each code once.
    """
    ref = (_instrument_ref(instruments))
    k = F.col(key) if isinstance(key, str) else key
    joined = trades.join(ref, k == F.col(f"{_REF}_code"), "left")
    meta = metadata_struct(
        F.col(f"{_REF}_sector"), F.col(f"{_REF}_currency"), F.col(f"{_REF}_exchange"),
        F.col(f"{_REF}_market_cap"), F.col(f"{_REF}_industry"),
    )
    return (
        joined.withColumn("matched", F.col(f"{_REF}_code").isNotNull())
        .withColumn("instrument_metadata", meta)
        .drop(*[c for c in joined.columns if c.startswith(_REF)])
    )


def enrich_instruments(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every trade with its instrument metadata, defaults on a miss; the trade's exchange is kept."""
    return attach_instruments(trades, instruments).select(
        "source_file", "line_no", "trade_id", "instrument", "exchange", "matched", "instrument_metadata"
    )


def find_unknown_instruments(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades whose non-empty instrument code has no reference row (an anti join)."""
    codes = (instruments.select(F.col("instrument_code").alias(f"{_REF}_code")))
    named = trades.where(F.col("instrument").isNotNull() & (F.col("instrument") != ""))
    return named.join(codes, F.col("instrument") == F.col(f"{_REF}_code"), "left_anti").select(
        "source_file", "line_no", "trade_id", "instrument", "ingested_at"
    )


def split_missing_instrument(trades: DataFrame) -> DataFrame:
    """Label each trade ``missing`` (null or empty instrument) or ``lookup``."""
    missing = F.coalesce(F.col("instrument"), F.lit("")) == ""
    return trades.select(
        "source_file", "line_no", "trade_id", "instrument",
        F.when(missing, "missing").otherwise("lookup").alias("branch"),
    )


def attach_traders(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Left lookup adding trader team, level and limit, the trade value and the over-limit flag."""
    ref = (
        traders.select(
            F.col("trader_id").alias(f"{_REF}_trader"),
            F.col("team"),
            F.col("authorization_level"),
            F.col("max_trade_limit"),
        )
    )
    value = F.col("quantity").cast("double") * F.col("price").cast("double")
    return (
        trades.join(ref, F.col("trader_id") == F.col(f"{_REF}_trader"), "left")
        .withColumn("matched", F.col(f"{_REF}_trader").isNotNull())
        .withColumn("trade_value", value)
        .withColumn("over_limit", F.col("trade_value") > F.col("max_trade_limit").cast("double"))
        .drop(f"{_REF}_trader")
    )


def enrich_traders(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Every trade with its trader's team, level and limit, and whether its value exceeds the limit."""
    return attach_traders(trades, traders).select(
        "source_file", "line_no", "trade_id", "trader_id", "matched", "team",
        "authorization_level", "max_trade_limit", "trade_value", "over_limit",
    )


# Reference SQL (DuckDB) for the unknown-instrument report.
FIND_UNKNOWN_INSTRUMENTS_SQL = """
SELECT t.source_file, t.line_no, t.trade_id, t.instrument, t.ingested_at
FROM raw_trades t ANTI JOIN instruments i ON t.instrument = i.instrument_code
WHERE t.instrument IS NOT NULL AND t.instrument <> ''
"""

# Reference SQL (DuckDB) for the enriched trades.
ENRICH_INSTRUMENTS_SQL = """
SELECT t.source_file, t.line_no, t.trade_id, t.instrument, t.exchange, i.instrument_code IS NOT NULL AS matched,
  [coalesce(i.sector, 'UNKNOWN'), coalesce(i.currency, 'USD'), coalesce(i.exchange, 'UNKNOWN'),
   CAST(i.market_cap AS VARCHAR), i.industry] AS instrument_metadata
FROM raw_trades t LEFT JOIN instruments i ON t.instrument = i.instrument_code
"""

ENRICH_TRADERS_SQL = """
SELECT t.source_file, t.line_no, t.trade_id, t.trader_id, r.trader_id IS NOT NULL AS matched, r.team,
  r.authorization_level, r.max_trade_limit, t.quantity * t.price AS trade_value,
  t.quantity * t.price > CAST(r.max_trade_limit AS DOUBLE) AS over_limit
FROM raw_trades t LEFT JOIN traders r ON t.trader_id = r.trader_id
"""

SPLIT_MISSING_INSTRUMENT_SQL = """
SELECT source_file, line_no, trade_id, instrument,
  CASE WHEN instrument IS NULL OR instrument = '' THEN 'missing' ELSE 'lookup' END AS branch
FROM raw_trades
"""

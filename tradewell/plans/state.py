"""Jobs over the processed-trade store, the reference tables and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradewell.operators import lifecycle as L
from tradewell.sources import trader_layout
from tradewell.sources.tables import read_table
from tradewell.workspace import new_location

UTC = dt.timezone.utc


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_state_writes")


def processed_trades_state(spark: SparkSession, root: str, key: list[str] | None = None) -> DataFrame:
    return L.processed_trades_state(_writes(spark, root), key)


def latest_trades_by_instrument(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return L.latest_trades_by_instrument(_writes(spark, root), n)


def recent_trader_activity(spark: SparkSession, root: str, n: int = 10, since_ms: int | None = None) -> DataFrame:
    return L.recent_trader_activity(_writes(spark, root), n, since_ms)


def index_trades_by_trader(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Lay out the current trades for lookups by trader; returns the range of traders in each file."""
    out = output or new_location(spark, "trades-by-trader")
    trader_layout.write_by_trader(L.current_state(_writes(spark, root)), out)
    return trader_layout.file_ranges(spark, out)


def expire_by_ttl(spark: SparkSession, root: str, as_of=dt.datetime(2026, 3, 15, tzinfo=UTC),
                  ttl_days: int = L.TTL_DAYS) -> DataFrame:
    return L.expire_by_ttl(_writes(spark, root), as_of, ttl_days)


def capture_table_changes(spark: SparkSession, root: str, t1=dt.datetime(2026, 2, 2, tzinfo=UTC),
                          t2=dt.datetime(2026, 2, 9, tzinfo=UTC)) -> DataFrame:
    return L.capture_table_changes(_writes(spark, root), t1, t2)


def classify_retention(spark: SparkSession, root: str, as_of=dt.datetime(2026, 4, 20, tzinfo=UTC),
                       profile: str = "storage", held: list[str] | None = None) -> DataFrame:
    trades = read_table(spark, root, "raw_trades")
    return L.classify_retention(trades, as_of, "ingested_at", profile, held).select(
        "source_file", "line_no", "ingested_at", "tier"
    )


def conflicting_trade_versions(spark: SparkSession, root: str) -> DataFrame:
    return L.conflicting_trade_versions(read_table(spark, root, "raw_trades"))


def upsert_reference_data(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply the instrument puts and write the result as a new snapshot; returns the snapshot."""
    out = output or new_location(spark, "instruments-snapshot")
    result = L.upsert_reference_data(read_table(spark, root, "instruments"), read_table(spark, root, "instrument_updates"))
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

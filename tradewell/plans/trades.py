"""Jobs over landed trades: typing, daily summaries, reports and enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.operators import analytics, enrichment, trades as T
from tradewell.sources.tables import read_table


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_trades")


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return T.with_trade_time(_trades(spark, root))


def scan_json_trades(spark: SparkSession, root: str) -> DataFrame:
    """Landed trades read with the declared schema, numbers typed, misfits marked ``corrupt``."""
    return T.apply_trade_types(_trades(spark, root))


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    return T.normalize_trades(_trades(spark, root))


def derive_trade_date(spark: SparkSession, root: str) -> DataFrame:
    return T.derive_trade_date(_trades(spark, root))


def daily_instrument_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_instrument_summary(_timed(spark, root))


def daily_trader_metrics(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_trader_metrics(_timed(spark, root))


def top_instrument_days(spark: SparkSession, root: str, year: int = 2026, month: int = 2,
                        top: int = 100) -> DataFrame:
    return analytics.top_instrument_days(spark, _timed(spark, root), year, month, top)


def late_trade_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_trade_arrivals(_timed(spark, root))


def approx_distinct_traders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_traders(_timed(spark, root))


def enrich_instruments(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.enrich_instruments(_trades(spark, root), read_table(spark, root, "instruments"))


def find_unknown_instruments(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.find_unknown_instruments(_trades(spark, root), read_table(spark, root, "instruments"))


def split_missing_instrument(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.split_missing_instrument(_trades(spark, root))


def enrich_traders(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.enrich_traders(_trades(spark, root), read_table(spark, root, "traders"))


def sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrichment.attach_instruments(_timed(spark, root), read_table(spark, root, "instruments"))
    return analytics.sector_daily_summary(enriched)


def trader_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    checked = enrichment.attach_traders(_timed(spark, root), read_table(spark, root, "traders"))
    return analytics.trader_limit_breaches(checked)


def risk_heatmap(spark: SparkSession, root: str, high_price_bound: float = 1_000_000.0) -> DataFrame:
    checked = enrichment.attach_traders(_timed(spark, root), read_table(spark, root, "traders"))
    return analytics.risk_heatmap(checked, high_price_bound)


def credit_decision_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.credit_decision_summary(read_table(spark, root, "credit_decisions"))

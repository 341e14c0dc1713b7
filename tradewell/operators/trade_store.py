"""The processed-trade table: built from landed lines, or rebuilt from the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewell.functions import json as J
from tradewell.functions.timestamps import parse_iso_utc
from tradewell.operators import enrichment, trades as T, validation as V
from tradewell.operators.analytics import _TRADE_DATES_SQL
from tradewell.schemas import TRADE_CANCELLED, TRADE_ENRICHED, TRADE_EXECUTED

TRADE_COLUMNS = ["event_time", "trade_date", "instrument", "quantity", "price", "trader_id", "direction", "exchange"]
NO_TIME_MESSAGE = "timestamp must be an ISO 8601 time"


def checked_lines(trades: DataFrame) -> DataFrame:
    """Each landed line once, with its trade time and ``reason``, which is null for a valid line.

    Rows with the same file and line number are copies.
    """
    rule = V.trade_rule_checks(F.col("trade_id"), F.col("quantity"), F.col("price"), F.col("direction"))
    timed = T.with_trade_time(trades.dropDuplicates(["source_file", "line_no"]))
    return timed.withColumn("reason", F.coalesce(rule, F.when(F.col("event_time").isNull(), NO_TIME_MESSAGE)))


def processed_trades(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row for each trade of valid ``lines``: its latest version with sector and currency, and how many there are."""
    latest = F.max_by(F.struct(*TRADE_COLUMNS), F.struct("ingested_at", "source_file", "line_no"))
    kept = lines.groupBy("trade_id").agg(latest.alias("t"), F.count("*").alias("versions")).select("trade_id", "t.*", "versions")
    return enrichment.attach_instruments(kept, instruments).select(
        "trade_id", *TRADE_COLUMNS, "instrument_metadata.sector", "instrument_metadata.currency", "versions")


def rebuilt_store(events: DataFrame, until=None) -> DataFrame:
    """The processed-trade store as the archived ``events`` tell it, as of ``until`` where given.

    A trade's values come from its latest valid execution.  It is cancelled or
    enriched if any such event names it, whatever their order.  Redelivered events
    change nothing.  All events of a trade are combined in one pass.
    """
    if until is not None:
        events = events.where(F.col("event_time") <= F.lit(until).cast("timestamp"))
    payload, kind = F.col(V.PAYLOAD), F.col("detail_type")
    object_ = J.object_or_null(payload)
    told = V.with_validation(events.where(kind.isin(TRADE_EXECUTED, TRADE_ENRICHED, TRADE_CANCELLED)))
    time = F.coalesce(parse_iso_utc(J.string_field(payload, "timestamp")), F.col("event_time"))
    told = told.select(
        J.string_field(object_, "trade_id").alias("trade_id"), "detail_type",
        # Only valid executions have an order, so only they can give a trade its values.
        F.when((kind == TRADE_EXECUTED) & (F.col("validation") == "SUCCESS"), F.struct("event_time", "event_id")).alias("nth"),
        F.struct(
            J.string_field(payload, "instrument").alias("instrument"),
            F.floor(F.unix_micros(time) / 1000).alias("trade_epoch_ms"),
            J.number_field(payload, "quantity").alias("quantity"), J.number_field(payload, "price").alias("price"),
            J.string_field(payload, "trader_id").alias("trader_id")).alias("values"))
    status = (F.when(F.max(kind == TRADE_CANCELLED), "CANCELLED").when(F.max(kind == TRADE_ENRICHED), "ENRICHED").otherwise("VALIDATED"))
    trades = told.where("trade_id is not null").groupBy("trade_id").agg(
        F.max_by("values", "nth").alias("v"), F.max("nth").alias("nth"), status.alias("processing_status"))
    return trades.where("nth is not null").select("trade_id", "v.*", "processing_status")


# Reference SQL (DuckDB) for the processed-trade table.
PROCESSED_TRADES_SQL = _TRADE_DATES_SQL + """, lines AS (
  SELECT * FROM dated WHERE starts_with(trade_id, 'TRD') AND quantity > 0 AND NOT isnan(quantity) AND price > 0 AND NOT isnan(price)
    AND direction IN ('BUY', 'SELL') AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
), latest AS (
  SELECT *, COUNT(*) OVER (PARTITION BY trade_id) AS versions FROM lines
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1)
SELECT t.trade_id, t.event_time, t.trade_date, t.instrument, t.quantity, t.price, t.trader_id, t.direction, t.exchange,
  coalesce(i.sector, 'UNKNOWN') AS sector, coalesce(i.currency, 'USD') AS currency, t.versions
FROM latest t LEFT JOIN instruments i ON t.instrument = i.instrument_code
"""

"""Reports built on valid trades: what the regulator gets each day, and what each trader is exposed to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewell.functions.timestamps import utc_date
from tradewell.operators.trade_store import PROCESSED_TRADES_SQL, TRADE_COLUMNS

#: Positions this near to zero are closed.
CLOSED = 1e-6
#: What a report states besides the trade's date, which follows from its time.
REPORTED = [c for c in TRADE_COLUMNS if c != "trade_date"]


def regulatory_reports(lines: DataFrame) -> DataFrame:
    """New and amended trades by ``report_date``, the UTC date on which valid ``lines`` arrived.

    A trade's last line of a day counts.  It is reported unless it says what the day
    before it in that trade's history said, so later arrivals never change an earlier report.
    """
    latest = F.max_by(F.struct(*TRADE_COLUMNS), F.struct("ingested_at", "source_file", "line_no"))
    days = lines.groupBy("trade_id", utc_date("ingested_at").alias("report_date")).agg(latest.alias("t"))
    days = days.select("report_date", "trade_id", "t.*")
    # One row for each day is left of a trade, however often it was sent.
    history = Window.partitionBy("trade_id").orderBy("report_date")
    said = F.struct(*REPORTED)
    days = days.withColumns({"nth": F.row_number().over(history), "before": F.lag(said).over(history)})
    told = days.where((F.col("nth") == 1) | ~said.eqNullSafe(F.col("before")))
    return told.select(
        "report_date", "trade_id", F.when(F.col("nth") == 1, "NEW").otherwise("AMEND").alias("action"),
        F.row_number().over(history).alias("revision"), *TRADE_COLUMNS)


def _by_day(changes: DataFrame, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Repeat what each row of ``keys`` and ``trade_date`` says on every ``as_of_date`` of the period until the next row."""
    following = F.lead("trade_date").over(Window.partitionBy(*keys).orderBy("trade_date"))
    start, end = F.greatest("trade_date", F.lit(first)), F.least(F.date_sub(F.coalesce("next", F.date_add(F.lit(last), 1)), 1), F.lit(last))
    within = changes.withColumn("next", following).withColumns({"start": start, "end": end}).where("start <= end")
    return within.withColumn("as_of_date", F.explode(F.sequence("start", "end"))).drop("next", "start", "end", "trade_date")


def daily_exposure(processed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Open positions of every trader and currency on each day from ``first`` to ``last``.

    Trades are summed to one change for each trader, instrument and date before
    anything is carried forward, so the work follows the positions, not the trades.
    """
    trades = processed.where("instrument is not null and trader_id is not null").where(F.col("trade_date") <= F.lit(last))
    bought = F.when(F.col("direction") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    changes = trades.groupBy("trader_id", "currency", "instrument", "trade_date").agg(F.sum(bought).alias("bought"))
    account = ["trader_id", "currency", "instrument"]
    held = F.sum("bought").over(Window.partitionBy(*account).orderBy("trade_date"))
    positions = _by_day(changes.withColumn("position", held).drop("bought"), account, first, last)
    prices = trades.groupBy("instrument", "trade_date").agg(F.max_by("price", F.struct("event_time", "trade_id")).alias("price"))
    prices = _by_day(prices, ["instrument"], first, last)
    value = F.col("position") * F.col("price")
    valued = positions.where(F.abs("position") > CLOSED).join(prices, ["instrument", "as_of_date"])
    totals = valued.groupBy("trader_id", "currency", "as_of_date").agg(
        F.count("*").alias("open_positions"), F.sum(F.when(value > 0, value).otherwise(0.0)).alias("long_value"),
        F.sum(F.when(value < 0, -value).otherwise(0.0)).alias("short_value"))
    days = _by_day(trades.groupBy("trader_id", "currency").agg(F.min("trade_date").alias("trade_date")), ["trader_id", "currency"], first, last)
    none = {"open_positions": 0, "long_value": 0.0, "short_value": 0.0}
    return days.join(totals, ["trader_id", "currency", "as_of_date"], "left").fillna(none)


# Reference SQL (DuckDB) for both reports.
_LINES_SQL = PROCESSED_TRADES_SQL[:PROCESSED_TRADES_SQL.index(", latest AS")]

REGULATORY_REPORTS_SQL = _LINES_SQL + """, days AS (
  SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS report_date FROM lines
  QUALIFY row_number() OVER (PARTITION BY trade_id, report_date ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
), told AS (
  SELECT *, row_number() OVER w AS nth,
    lag([event_time::VARCHAR, instrument, quantity::VARCHAR, price::VARCHAR, trader_id, direction, exchange]) OVER w
      IS DISTINCT FROM [event_time::VARCHAR, instrument, quantity::VARCHAR, price::VARCHAR, trader_id, direction, exchange] AS differs
  FROM days WINDOW w AS (PARTITION BY trade_id ORDER BY report_date))
SELECT report_date, trade_id, CASE WHEN nth = 1 THEN 'NEW' ELSE 'AMEND' END AS action,
  CAST(row_number() OVER (PARTITION BY trade_id ORDER BY report_date) AS INTEGER) AS revision,
  event_time, trade_date, instrument, quantity, price, trader_id, direction, exchange
FROM told WHERE differs
"""

DAILY_EXPOSURE_SQL = f"""
WITH t AS (SELECT * FROM ({PROCESSED_TRADES_SQL}) WHERE instrument IS NOT NULL AND trader_id IS NOT NULL),
days AS (SELECT CAST(range AS DATE) AS as_of_date FROM range(DATE '2026-01-05', DATE '2026-03-30', INTERVAL 1 DAY)),
positions AS (
  SELECT trader_id, currency, instrument, as_of_date, SUM(CASE direction WHEN 'BUY' THEN quantity ELSE -quantity END) AS position
  FROM t JOIN days ON trade_date <= as_of_date GROUP BY ALL),
prices AS (
  SELECT instrument, as_of_date, price FROM t JOIN days ON trade_date <= as_of_date
  QUALIFY row_number() OVER (PARTITION BY instrument, as_of_date ORDER BY event_time DESC, trade_id DESC) = 1)
SELECT trader_id, currency, as_of_date, COUNT(*) FILTER (WHERE abs(position) > 0.000001) AS open_positions,
  coalesce(SUM(position * price) FILTER (WHERE position > 0.000001), 0) AS long_value,
  coalesce(SUM(-position * price) FILTER (WHERE position < -0.000001), 0) AS short_value
FROM positions JOIN prices USING (instrument, as_of_date) GROUP BY trader_id, currency, as_of_date
"""

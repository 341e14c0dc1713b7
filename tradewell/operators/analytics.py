"""Daily summaries and reports over trades.

All aggregations group on explicit keys so Spark combines partial results on
the map side before shuffling; a hot instrument or trader therefore costs one
partial row per task rather than one task holding all of its trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.functions.timestamps import utc_date, utc_hour


def daily_instrument_summary(trades: DataFrame, *more: Column) -> DataFrame:
    """Per instrument and trade date: volumes, unweighted mean, high, low and count, and the aggregates ``more``.

    ``trades`` needs ``instrument``, ``trade_date``, ``quantity``, ``price`` and
    ``direction``.  Buy and sell volume take the quantity of rows whose direction
    is exactly BUY or SELL and 0 otherwise, so they come from the same pass.
    """
    q = F.col("quantity").cast("double")
    p = F.col("price").cast("double")
    return trades.groupBy("instrument", "trade_date").agg(
        F.sum(q).alias("total_volume"),
        F.avg(p).alias("avg_price"),
        F.max(p).alias("high_price"),
        F.min(p).alias("low_price"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.when(F.col("direction") == "BUY", q).otherwise(F.lit(0.0))).alias("buy_volume"),
        F.sum(F.when(F.col("direction") == "SELL", q).otherwise(F.lit(0.0))).alias("sell_volume"),
        *more,
    )


def daily_trader_metrics(trades: DataFrame) -> DataFrame:
    """Per trader and trade date: trades, total quantity, traded value and distinct instruments."""
    q = F.col("quantity").cast("double")
    return trades.groupBy("trader_id", "trade_date").agg(
        F.count(F.lit(1)).alias("trades_count"),
        F.sum(q).alias("total_quantity"),
        F.sum(q * F.col("price").cast("double")).alias("total_value"),
        F.countDistinct("instrument").alias("instruments_traded"),
    )


_PAIR = ["instrument", "trader_id", "trade_date"]


def daily_pair_totals(trades: DataFrame) -> DataFrame:
    """Totals of each instrument and trader on a date, from which both daily summaries follow."""
    q, p = F.col("quantity").cast("double"), F.col("price").cast("double")
    side = lambda d: F.sum(F.when(F.col("direction") == d, q).otherwise(F.lit(0.0)))
    return trades.groupBy(*_PAIR).agg(
        F.count("*").alias("n"), F.sum(q).alias("quantity"), F.sum(q * p).alias("value"), F.sum(p).alias("price"), F.count(p).alias("priced"),
        F.max(p).alias("high"), F.min(p).alias("low"), side("BUY").alias("bought"), side("SELL").alias("sold"))


def instrument_summary_of(totals: DataFrame) -> DataFrame:
    """``daily_instrument_summary`` from ``daily_pair_totals``."""
    return totals.groupBy("instrument", "trade_date").agg(
        F.sum("quantity").alias("total_volume"), F.try_divide(F.sum("price"), F.sum("priced")).alias("avg_price"),
        F.max("high").alias("high_price"), F.min("low").alias("low_price"), F.sum("n").alias("trade_count"),
        F.sum("bought").alias("buy_volume"), F.sum("sold").alias("sell_volume"))


def trader_metrics_of(totals: DataFrame) -> DataFrame:
    """``daily_trader_metrics`` from ``daily_pair_totals``, in which a trader's instruments are distinct already."""
    return totals.groupBy("trader_id", "trade_date").agg(
        F.sum("n").alias("trades_count"), F.sum("quantity").alias("total_quantity"), F.sum("value").alias("total_value"),
        F.count("instrument").alias("instruments_traded"))


TOP_INSTRUMENT_DAYS_SQL = """
SELECT CAST(rn AS INT) AS `rank`, instrument, trade_date, total_volume, avg_price
FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY total_volume DESC NULLS LAST,
                                     instrument ASC NULLS LAST, trade_date ASC) AS rn,
         instrument, trade_date, total_volume, avg_price
  FROM (
    SELECT instrument, trade_date, SUM(quantity) AS total_volume, AVG(price) AS avg_price
    FROM {trades}
    WHERE trade_date >= make_date(:year, :month, 1)
      AND trade_date < add_months(make_date(:year, :month, 1), 1)
      AND price > 100
    GROUP BY instrument, trade_date
  )
)
WHERE rn <= :top
"""


def top_instrument_days(spark: SparkSession, trades: DataFrame, year: int = 2026, month: int = 2,
                        top: int = 100) -> DataFrame:
    """Ad-hoc report: the ``top`` instrument-days of one month by volume, price above 100.

    Written as SQL over the trades; the ranking filter lets Spark keep only the
    best ``top`` rows of each task before the final ordering.
    """
    return spark.sql(
        TOP_INSTRUMENT_DAYS_SQL,
        args={"year": year, "month": month, "top": top},
        trades=trades.select(
            "instrument", "trade_date",
            F.col("quantity").cast("double").alias("quantity"),
            F.col("price").cast("double").alias("price"),
        ),
    ).orderBy("rank")


def sector_daily_summary(enriched: DataFrame) -> DataFrame:
    """Per sector, currency and trade date of enriched trades (defaults included)."""
    q = F.col("quantity").cast("double")
    return (
        enriched.where(F.col("trade_date").isNotNull())
        .groupBy(
            F.col("instrument_metadata.sector").alias("sector"),
            F.col("instrument_metadata.currency").alias("currency"),
            "trade_date",
        )
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum(q).alias("total_volume"),
            F.sum(q * F.col("price").cast("double")).alias("total_value"),
            F.countDistinct("instrument").alias("instruments"),
        )
    )


def trader_limit_breaches(checked: DataFrame) -> DataFrame:
    """Per trader and trade date with at least one over-limit trade: breaches, value, largest excess.

    ``checked`` holds trades with ``trade_date``, ``trade_value``,
    ``max_trade_limit`` and ``over_limit`` (see ``enrichment.enrich_traders``).
    """
    over = F.coalesce(F.col("over_limit"), F.lit(False))
    return (
        checked.groupBy("trader_id", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(over).alias("breaches"),
            F.sum(F.when(over, F.col("trade_value"))).alias("breach_value"),
            F.max(F.when(over, F.col("trade_value") - F.col("max_trade_limit").cast("double"))).alias("max_excess"),
            F.max("max_trade_limit").alias("max_trade_limit"),
        )
        .where(F.col("breaches") > 0)
    )


def late_trade_arrivals(trades: DataFrame) -> DataFrame:
    """Per trade date: trades, trades that arrived after the day ended, last arrival, largest delay."""
    arrival = utc_date("ingested_at")
    delay = F.datediff(arrival, F.col("trade_date"))
    late = arrival > F.col("trade_date")
    return (
        trades.where(F.col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(late).alias("late_trades"),
            F.max("ingested_at").alias("last_arrival"),
            F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
        )
    )


def approx_distinct_traders(trades: DataFrame, log_size: int = 14) -> DataFrame:
    """Per instrument and trade date: exact trades and a HyperLogLog estimate of distinct traders.

    The sketch keeps a fixed-size buffer per group, so memory does not grow
    with the number of traders.
    """
    return trades.groupBy("instrument", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("trader_id", log_size)), F.lit(0)).cast("double").alias("traders_estimate"),
    )


def risk_heatmap(flagged: DataFrame, high_price_bound: float = 1_000_000.0) -> DataFrame:
    """Flagged trades per instrument and UTC hour: high price or over the trader's limit.

    ``flagged`` holds trades with ``event_time``, ``price`` and ``over_limit``.
    """
    high = F.coalesce(F.col("price").cast("double") > F.lit(high_price_bound), F.lit(False))
    over = F.coalesce(F.col("over_limit"), F.lit(False))
    return (
        flagged.where(F.col("event_time").isNotNull() & (high | over))
        .groupBy("instrument", utc_hour("event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flagged_trades"),
            F.count_if(high).alias("high_price_trades"),
            F.count_if(over).alias("over_limit_trades"),
        )
    )


def rank_within(df: DataFrame, partition: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition by ``order``, numbered 1..n.

    Spark plans the ``row_number() <= n`` filter as a per-task group limit before
    the shuffle, so a hot partition key sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# daily summaries return; the tests compare the operators with it.
_TRADE_DATES_SQL = r"""
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp",
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                            ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_time
  FROM raw_trades
), dated AS (
  SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS trade_date FROM timed
)
"""

DAILY_INSTRUMENT_SUMMARY_SQL = _TRADE_DATES_SQL + """
SELECT instrument, trade_date,
  SUM(quantity) AS total_volume, AVG(price) AS avg_price, MAX(price) AS high_price, MIN(price) AS low_price,
  COUNT(*) AS trade_count,
  SUM(CASE WHEN direction = 'BUY' THEN quantity ELSE 0 END) AS buy_volume,
  SUM(CASE WHEN direction = 'SELL' THEN quantity ELSE 0 END) AS sell_volume
FROM dated GROUP BY instrument, trade_date
"""

DAILY_TRADER_METRICS_SQL = _TRADE_DATES_SQL + """
SELECT trader_id, trade_date, COUNT(*) AS trades_count, SUM(quantity) AS total_quantity,
  SUM(quantity * price) AS total_value, COUNT(DISTINCT instrument) AS instruments_traded
FROM dated GROUP BY trader_id, trade_date
"""


APPROVED = "APPROVED"


def credit_decision_summary(credits: DataFrame) -> DataFrame:
    """Per UTC submission date and risk category: decisions, approvals, approval rate and approved limit.

    Decisions and risk categories are compared exactly, so ``approved`` or a
    padded value is not an approval; rows with a null risk category form their
    own group.
    """
    approved = F.col("decision") == APPROVED
    return (
        credits.groupBy(utc_date("submitted_at").alias("decision_date"), "risk_category")
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.count_if(approved).alias("approved"),
            F.sum(F.when(approved, F.col("credit_limit"))).cast("decimal(28,2)").alias("approved_limit"),
            F.avg(F.col("credit_score").cast("double")).alias("avg_score"),
        )
        .withColumn("approval_rate", F.col("approved") / F.col("decisions"))
    )


# Reference SQL (DuckDB) for the reports.
TOP_INSTRUMENT_DAYS_REFERENCE_SQL = _TRADE_DATES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY SUM(quantity) DESC NULLS LAST, instrument NULLS LAST, trade_date) AS INTEGER) AS "rank",
  instrument, trade_date, SUM(quantity) AS total_volume, AVG(price) AS avg_price
FROM dated WHERE price > 100 AND trade_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
GROUP BY instrument, trade_date ORDER BY 1 LIMIT 100
"""

SECTOR_DAILY_SUMMARY_SQL = _TRADE_DATES_SQL + """
SELECT coalesce(i.sector, 'UNKNOWN') AS sector, coalesce(i.currency, 'USD') AS currency, trade_date,
  COUNT(*) AS trades, SUM(quantity) AS total_volume, SUM(quantity * price) AS total_value,
  COUNT(DISTINCT instrument) AS instruments
FROM dated LEFT JOIN instruments i ON instrument = i.instrument_code
WHERE trade_date IS NOT NULL GROUP BY ALL
"""

_LIMITS_SQL = _TRADE_DATES_SQL + """, checked AS (
  SELECT d.*, t.max_trade_limit, quantity * price AS trade_value,
    coalesce(quantity * price > CAST(t.max_trade_limit AS DOUBLE), false) AS over_limit
  FROM dated d LEFT JOIN traders t ON d.trader_id = t.trader_id)
"""

TRADER_LIMIT_BREACHES_SQL = _LIMITS_SQL + """
SELECT trader_id, trade_date, COUNT(*) AS trades, COUNT(*) FILTER (WHERE over_limit) AS breaches,
  SUM(trade_value) FILTER (WHERE over_limit) AS breach_value,
  MAX(trade_value - CAST(max_trade_limit AS DOUBLE)) FILTER (WHERE over_limit) AS max_excess,
  MAX(max_trade_limit) AS max_trade_limit
FROM checked GROUP BY trader_id, trade_date HAVING bool_or(over_limit)
"""

RISK_HEATMAP_SQL = _LIMITS_SQL + """
SELECT instrument, CAST(date_part('hour', timezone('UTC', event_time)) AS INTEGER) AS hour, COUNT(*) AS flagged_trades,
  COUNT(*) FILTER (WHERE price > 1000000) AS high_price_trades, COUNT(*) FILTER (WHERE over_limit) AS over_limit_trades
FROM checked WHERE event_time IS NOT NULL AND (price > 1000000 OR over_limit) GROUP BY ALL
"""

LATE_TRADE_ARRIVALS_SQL = _TRADE_DATES_SQL + """
SELECT trade_date, COUNT(*) AS trades, COUNT(*) FILTER (WHERE days > 0) AS late_trades,
  MAX(ingested_at) AS last_arrival, CAST(greatest(coalesce(MAX(days), 0), 0) AS INTEGER) AS max_delay_days
FROM (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) - trade_date AS days FROM dated)
WHERE trade_date IS NOT NULL GROUP BY trade_date
"""

CREDIT_DECISION_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS decision_date, risk_category, COUNT(*) AS decisions,
  COUNT(*) FILTER (WHERE decision = 'APPROVED') AS approved,
  SUM(credit_limit) FILTER (WHERE decision = 'APPROVED') AS approved_limit, AVG(credit_score) AS avg_score,
  COUNT(*) FILTER (WHERE decision = 'APPROVED') / COUNT(*) AS approval_rate
FROM credit_decisions GROUP BY 1, 2
"""

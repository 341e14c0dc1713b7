"""Publishing jobs: build envelopes, apply the producer rules and append to the event log.

A publish assigns each accepted record a fresh event ID.  The outcome table
(every record with status, error and event ID) is written first and read
back, so the IDs returned and the IDs in the log are the same values even if
a task is retried; the log append then reads the accepted rows from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.timestamps import iso_utc_text
from tradewell.operators import events as E
from tradewell.operators.validation import check_trade_rules, credit_rule_checks, trade_rule_checks
from tradewell.sources import event_log
from tradewell.sources.tables import read_table
from tradewell.schemas import CREDIT_DECISION_MADE, CREDIT_SOURCE, TRADE_EXECUTED, TRADING_SOURCE
from tradewell.workspace import new_location

DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_trade_envelopes(spark: SparkSession, root: str, event_bus_name: str = E.DEFAULT_BUS) -> DataFrame:
    return E.build_trade_envelopes(read_table(spark, root, "raw_trades"), event_bus_name)


def build_credit_envelopes(spark: SparkSession, root: str, event_bus_name: str = E.DEFAULT_BUS) -> DataFrame:
    return E.build_credit_envelopes(read_table(spark, root, "credit_decisions"), event_bus_name)


def fill_event_defaults(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return E.fill_event_defaults(read_table(spark, root, "raw_trades"), run_ts).select(
        "source_file", "line_no", "trade_id", "correlation_id", "timestamp", "correlation_filled", "timestamp_filled"
    )


def chunk_event_batches(spark: SparkSession, root: str, size: int = E.CHUNK_SIZE) -> DataFrame:
    return E.chunk_event_batches(read_table(spark, root, "raw_trades"), size).select(
        "source_file", "line_no", "trade_id", "position", "chunk_no", "chunk_start", "correlation_id"
    )


def publish_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return E.publish_outcomes(read_table(spark, root, "publish_entries"))


def publish_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Lost and needless publishes of every landed file."""
    checked = check_trade_rules(read_table(spark, root, "raw_trades"))
    return E.publish_reconciliation(checked, read_table(spark, root, "file_publishes"))


def append_event_log(spark: SparkSession, root: str, log_path: str | None = None, times: int = 2) -> DataFrame:
    """Append the archive's envelopes to an event log ``times`` times and return the log."""
    path = log_path or new_location(spark, "event-log")
    envelopes = read_table(spark, root, "bus_events")
    for _ in range(times):
        event_log.append_event_log(envelopes, path)
    return spark.read.parquet(path).select(*event_log.LOG_COLUMNS)


def publish_trades(trades: DataFrame, run_ts, log_path: str, work_path: str,
                   event_bus_name: str = E.DEFAULT_BUS) -> DataFrame:
    """Publish single trades; returns every trade's outcome with its event ID when accepted."""
    filled = E.fill_event_defaults(trades, run_ts)
    error = trade_rule_checks(F.col("trade_id"), F.col("quantity"), F.col("price"), F.col("direction"))
    outcomes = filled.withColumns(
        {
            "status": F.when(error.isNull(), "ACCEPTED").otherwise("REJECTED"),
            "error": error,
            "event_id": F.when(error.isNull(), F.expr("uuid()")),
        }
    )
    saved = _materialise(outcomes, f"{work_path}/outcomes")
    accepted = saved.where(F.col("status") == "ACCEPTED").select(
        "event_id",
        F.lit(TRADING_SOURCE).alias("source"),
        F.lit(TRADE_EXECUTED).alias("detail_type"),
        E.trade_payload().alias("detail"),
        F.lit(event_bus_name).alias("event_bus_name"),
        E.trade_resources().alias("resources"),
    )
    event_log.append_published(accepted, log_path)
    return saved


def publish_trade_events(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, log_path: str | None = None) -> DataFrame:
    work = new_location(spark, "publish-trades")
    out = publish_trades(read_table(spark, root, "raw_trades"), run_ts, log_path or f"{work}/event-log", work)
    return out.select("source_file", "line_no", "trade_id", "status", "error", "correlation_id", "event_id")


def publish_batches(trades: DataFrame, run_ts, log_path: str, work_path: str, size: int = E.CHUNK_SIZE,
                    event_bus_name: str = E.DEFAULT_BUS) -> DataFrame:
    """Publish each landed file as an ordered batch in chunks of ``size``.

    Every row gets the chunk correlation ID; an invalid row is rejected alone
    and never stops its batch.  Writes the per-chunk report beside the outcomes.
    """
    chunked = E.chunk_event_batches(trades, size)
    filled = chunked.withColumn(
        "timestamp",
        F.coalesce(F.col("timestamp"), iso_utc_text(F.lit(run_ts).cast("timestamp"), zone_suffix="")),
    )
    error = trade_rule_checks(F.col("trade_id"), F.col("quantity"), F.col("price"), F.col("direction"), names=True)
    outcomes = filled.withColumns(
        {
            "status": F.when(error.isNull(), "ACCEPTED").otherwise("REJECTED"),
            "error": error,
            "event_id": F.when(error.isNull(), F.expr("uuid()")),
        }
    )
    saved = _materialise(outcomes, f"{work_path}/outcomes")
    accepted = saved.where(F.col("status") == "ACCEPTED").select(
        "event_id",
        F.lit(TRADING_SOURCE).alias("source"),
        F.lit(TRADE_EXECUTED).alias("detail_type"),
        E.trade_payload().alias("detail"),
        F.lit(event_bus_name).alias("event_bus_name"),
        F.array().cast("array<string>").alias("resources"),
    )
    event_log.append_published(accepted, log_path)
    report = E.publish_outcomes(
        saved.select(
            F.col("source_file").alias("batch_id"), "chunk_start", "position", "event_id",
            F.when(F.col("status") == "REJECTED", F.col("error")).alias("error_code"),
        )
    )
    report.write.mode("overwrite").parquet(f"{work_path}/chunk-report")
    return saved


def publish_trade_batches(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, log_path: str | None = None,
                          size: int = E.CHUNK_SIZE) -> DataFrame:
    work = new_location(spark, "publish-batches")
    out = publish_batches(read_table(spark, root, "raw_trades"), run_ts, log_path or f"{work}/event-log", work, size)
    return out.select(
        "source_file", "line_no", "position", "chunk_start", "correlation_id", "status", "error", "event_id"
    )


def publish_credits(credits: DataFrame, run_ts, log_path: str, work_path: str,
                    event_bus_name: str = E.DEFAULT_BUS) -> DataFrame:
    """Publish credit decisions; returns every record's outcome with its event ID when accepted."""
    filled = E.fill_event_defaults(credits, run_ts)
    error = credit_rule_checks(F.col("decision"), F.col("credit_score"))
    outcomes = filled.withColumns(
        {
            "status": F.when(error.isNull(), "ACCEPTED").otherwise("REJECTED"),
            "error": error,
            "event_id": F.when(error.isNull(), F.expr("uuid()")),
        }
    )
    saved = _materialise(outcomes, f"{work_path}/outcomes")
    accepted = saved.where(F.col("status") == "ACCEPTED").select(
        "event_id",
        F.lit(CREDIT_SOURCE).alias("source"),
        F.lit(CREDIT_DECISION_MADE).alias("detail_type"),
        E.credit_payload().alias("detail"),
        F.lit(event_bus_name).alias("event_bus_name"),
        F.array().cast("array<string>").alias("resources"),
    )
    event_log.append_published(accepted, log_path)
    return saved


def publish_credit_decisions(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                             log_path: str | None = None) -> DataFrame:
    work = new_location(spark, "publish-credit")
    out = publish_credits(read_table(spark, root, "credit_decisions"), run_ts, log_path or f"{work}/event-log", work)
    return out.select("application_id", "submitted_at", "status", "error", "correlation_id", "event_id")

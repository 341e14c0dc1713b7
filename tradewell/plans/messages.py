"""Enricher jobs over queued message batches.

A message fails when its body is not a JSON object or lacks a top-level
instrument (absent, null or empty); every other message is enriched, a
lookup miss included, with instrument metadata and its defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions import json as J
from tradewell.operators import enrichment
from tradewell.operators import events as E
from tradewell.sources import messages
from tradewell.sources.tables import read_table
from tradewell.workspace import new_location

DEFAULT_RUN_ID = "enrichment-run"
DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def enrich_messages(batches: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per message with ``status`` (ENRICHED or FAILED) and metadata for enriched ones."""
    decoded = messages.explode_messages(batches)
    body = F.col(messages.BODY)
    # Any value but null and the empty string names an instrument, also a number.
    instrument = F.try_variant_get(body, J.path_of("instrument"), "string")
    failed = body.isNull() | (F.coalesce(instrument, F.lit("")) == "")
    keyed = decoded.withColumns(
        {
            "status": F.when(failed, "FAILED").otherwise("ENRICHED"),
            "trade_id": J.string_field(body, "trade_id"),
            "instrument": F.when(~failed, instrument),
        }
    )
    enriched = enrichment.attach_instruments(keyed, instruments, "instrument")
    meta = F.col("instrument_metadata")
    ok = F.col("status") == "ENRICHED"
    return enriched.withColumn("instrument_metadata", F.when(ok, meta)).drop(messages.BODY)


def _flat(enriched: DataFrame) -> DataFrame:
    m = F.col("instrument_metadata")
    return enriched.select(
        "batch_id", "position", "message_id", "status", "trade_id", "instrument",
        m["sector"].alias("sector"), m["currency"].alias("currency"), m["exchange"].alias("exchange"),
        m["market_cap"].alias("market_cap"), m["industry"].alias("industry"),
    )


def outcome_counts(enriched: DataFrame) -> DataFrame:
    """Messages, enriched and failed per batch."""
    return enriched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == "ENRICHED").alias("enriched"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )


def decode_message_batches(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode_message_batches(read_table(spark, root, "message_batches"))


def enrich_trade_messages(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS,
                          output: str | None = None) -> DataFrame:
    """Enricher job: enrich, publish TradeEnriched envelopes and report counts per batch."""
    out = output or new_location(spark, "enricher")
    enriched = enrich_messages(read_table(spark, root, "message_batches"), read_table(spark, root, "instruments"))
    enriched.write.mode("overwrite").parquet(f"{out}/messages")
    saved = spark.read.parquet(f"{out}/messages")
    E.build_enriched_envelopes(saved.where(F.col("status") == "ENRICHED"), run_id, run_ts).write.mode(
        "overwrite"
    ).parquet(f"{out}/enriched-events")
    outcome_counts(saved).write.mode("overwrite").parquet(f"{out}/outcomes")
    return _flat(saved)


def enrichment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrich_messages(read_table(spark, root, "message_batches"), read_table(spark, root, "instruments"))
    return outcome_counts(enriched)


def build_enriched_envelopes(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS,
                             event_bus_name: str = E.DEFAULT_BUS) -> DataFrame:
    enriched = enrich_messages(read_table(spark, root, "message_batches"), read_table(spark, root, "instruments"))
    return E.build_enriched_envelopes(enriched.where(F.col("status") == "ENRICHED"), run_id, run_ts, event_bus_name)

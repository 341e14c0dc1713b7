"""Streaming jobs run over the tables as bounded replays.

Each job lands its input table as files in a fresh folder, a few weeks at a time
as an archive grows.  After each part the streaming query resumes from its
checkpoint and runs until the landed files are consumed; the job returns what
the sinks hold.  Windowed jobs close their last windows from
the input once it is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradewell.operators import analytics, trades as T
from tradewell.schemas import BUS_EVENTS, DELIVERY_ATTEMPTS, RAW_TRADES
from tradewell.sources import landing
from tradewell.sources.tables import read_table
from tradewell.streaming import jobs
from tradewell.streaming.runner import read_landed_stream, replay_in_order
from tradewell.workspace import new_location

#: Landed files that one batch of a stream reads at most.
FILES_PER_BATCH = 1000
DEFAULT_RUN_ID = "stream-enrichment"
DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _replay_events(spark: SparkSession, root: str, work: str, run: Callable[[DataFrame], StreamingQuery | None]):
    """Replay the event archive in order: ``run`` gets a stream over what has landed, again after every stretch."""
    stream = lambda: run(read_landed_stream(spark, f"{work}/archive", BUS_EVENTS))
    return replay_in_order(read_table(spark, root, "bus_events"), f"{work}/archive", "event_time", stream)


def stream_validate_enrich(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID,
                           run_ts=DEFAULT_RUN_TS) -> DataFrame:
    work = new_location(spark, "stream-validate-enrich")
    instruments = read_table(spark, root, "instruments")
    _replay_events(spark, root, work, lambda events: jobs.stream_validate_enrich(
        events, instruments, f"{work}/out", f"{work}/checkpoint", run_id, run_ts))
    return spark.read.parquet(f"{work}/out/enriched").select(*jobs.ENRICHED_COLUMNS)


def stream_route_events(spark: SparkSession, root: str) -> DataFrame:
    work = new_location(spark, "stream-route")
    _replay_events(spark, root, work, lambda events: jobs.stream_route_events(events, f"{work}/routes", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/routes").select("event_id", "detail_type", "target")


def stream_deduplicate(spark: SparkSession, root: str) -> DataFrame:
    work = new_location(spark, "stream-dedupe")
    _replay_events(spark, root, work, lambda events: jobs.stream_deduplicate(events, f"{work}/unique", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/unique").select(*BUS_EVENTS.fieldNames())


def stream_trading_volume(spark: SparkSession, root: str, width: str = "5 minutes") -> DataFrame:
    work = new_location(spark, "stream-volume")
    query = _replay_events(spark, root, work, lambda events: jobs.stream_trading_volume(
        events, f"{work}/volume", f"{work}/checkpoint", width))
    rest = jobs.close_volume_windows(read_table(spark, root, "bus_events"), query, width)
    rest.write.parquet(f"{work}/volume/batch_id={jobs.CLOSED}")
    return spark.read.parquet(f"{work}/volume").drop("batch_id")


def stream_enrichment_delays(spark: SparkSession, root: str, max_delay: str = jobs.MAX_DELAY) -> DataFrame:
    """How long each executed trade waited for its enriched event, with those that never got one."""
    work = new_location(spark, "stream-delays")
    query = _replay_events(spark, root, work, lambda events: jobs.stream_enrichment_delays(
        events, f"{work}/answers", f"{work}/checkpoint", max_delay))
    answers = spark.read.parquet(f"{work}/answers").select(*jobs.ANSWER_COLUMNS)
    rest = jobs.open_trades(read_table(spark, root, "bus_events"), answers, query, max_delay)
    rest.write.parquet(f"{work}/answers/batch_id={jobs.CLOSED}")
    return jobs.enrichment_delays(spark.read.parquet(f"{work}/answers"))


def stream_health_alarms(spark: SparkSession, root: str) -> DataFrame:
    work = new_location(spark, "stream-health")
    attempts = read_table(spark, root, "delivery_attempts")
    query = replay_in_order(attempts, f"{work}/attempts", "attempt_time", lambda: jobs.stream_health_alarms(
        read_landed_stream(spark, f"{work}/attempts", DELIVERY_ATTEMPTS), f"{work}/health", f"{work}/checkpoint"))
    jobs.close_health_windows(attempts, query).write.parquet(f"{work}/health/batch_id={jobs.CLOSED}")
    return spark.read.parquet(f"{work}/health").drop("batch_id")


def _landed_trades_stream(spark: SparkSession, path: str) -> DataFrame:
    schema = landing.landed_schema(RAW_TRADES)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path).drop(*landing.PARTITION_COLUMNS)


def incremental_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Land the trades, run the incremental summary twice (the second run finds nothing new)."""
    work = new_location(spark, "incremental-summary")
    landing.land(read_table(spark, root, "raw_trades"), f"{work}/landed", "ingested_at")
    for _ in range(2):
        jobs.incremental_daily_summary(_landed_trades_stream(spark, f"{work}/landed"), f"{work}/staging",
                                       f"{work}/summary", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/summary").select(
        "instrument", "trade_date", "total_volume", "avg_price", "high_price", "low_price", "trade_count",
        "buy_volume", "sell_volume",
    )


def scan_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Land the trades and read them incrementally in two runs; returns what both runs read."""
    work = new_location(spark, "incremental-scan")
    landing.land(read_table(spark, root, "raw_trades"), f"{work}/landed", "ingested_at")
    batches: list[int] = []
    for _ in range(2):
        batches += jobs.scan_incremental(_landed_trades_stream(spark, f"{work}/landed"), f"{work}/read", f"{work}/checkpoint")
    if not batches:
        return spark.createDataFrame([], RAW_TRADES)
    return spark.read.parquet(*[f"{work}/read/batch_id={b}" for b in batches]).select(*RAW_TRADES.fieldNames())

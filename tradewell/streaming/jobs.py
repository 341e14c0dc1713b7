"""The streaming jobs: validate and enrich, route, deduplicate, live volume, health and daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions import json as J
from tradewell.functions.timestamps import utc_hour_start
from tradewell.operators import analytics, enrichment, events as E, quality, routing, trades as T, validation as V
from tradewell.schemas import ENRICHMENT_SOURCE, TRADE_ENRICHED, TRADE_EXECUTED
from tradewell.streaming.runner import final_watermark, run_available

ENRICHED_COLUMNS = ["event_id", "event_time", "trade_id", "instrument", "matched", "instrument_metadata"]


def validate_enrich_batch(validated: DataFrame, instruments: DataFrame, run_id: str, run_ts) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(enriched trades, TradeEnriched envelopes, dead letters) of one batch of validated bus events."""
    payload = F.col(V.PAYLOAD)
    ok = validated.where(F.col("validation") == "SUCCESS").withColumns(
        {
            "trade_id": J.string_field(payload, "trade_id"),
            "instrument": J.string_field(payload, "instrument"),
            "body": F.col("detail"),
        }
    )
    enriched = enrichment.attach_instruments(ok, instruments, "instrument")
    envelopes = enriched.select(
        "event_id",
        F.lit(ENRICHMENT_SOURCE).alias("source"),
        F.lit(TRADE_ENRICHED).alias("detail_type"),
        E.enriched_payload(payload, F.col("instrument_metadata"), run_id, run_ts).alias("detail"),
        F.col("event_bus_name"),
        F.array().cast("array<string>").alias("resources"),
    )
    dead = V.quarantine_invalid_events(validated, run_ts)
    return enriched.select(*ENRICHED_COLUMNS), envelopes, dead


def stream_validate_enrich(events: DataFrame, instruments: DataFrame, output: str, checkpoint: str,
                           run_id: str, run_ts) -> None:
    """Validate a stream of bus events, enrich valid trades and write enriched trades,
    TradeEnriched envelopes and dead letters.  Each batch overwrites only its own
    ``batch_id`` partition, so a replayed batch after a restart repeats nothing."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = V.with_validation(batch).persist()
        try:
            for name, df in zip(("enriched", "envelopes", "dead-letter"), validate_enrich_batch(validated, instruments, run_id, run_ts)):
                df.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
        finally:
            validated.unpersist()

    run_available(events.writeStream.foreachBatch(write_batch), checkpoint)


def stream_route_events(events: DataFrame, output: str, checkpoint: str) -> None:
    """Route a live stream: one row per (event, target) in a file sink partitioned by target."""
    routes = routing.route_events(V.with_validation(events))
    run_available(routes.writeStream.format("parquet").option("path", output).partitionBy("target"), checkpoint)


def stream_deduplicate(events: DataFrame, output: str, checkpoint: str, delay: str = "1 day") -> None:
    """Drop redelivered events by ID; state is kept only while events are within ``delay`` of the watermark."""
    unique = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["event_id"])
    run_available(unique.writeStream.format("parquet").option("path", output), checkpoint)


def successful_trades(events: DataFrame, delay: str) -> DataFrame:
    """Distinct, successfully validated trade events with their payload instrument and quantity."""
    unique = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["event_id"])
    validated = V.with_validation(unique)
    payload = F.col(V.PAYLOAD)
    return validated.where(F.col("validation") == "SUCCESS").select(
        "event_id", "event_time",
        J.string_field(payload, "instrument").alias("instrument"),
        J.number_field(payload, "quantity").alias("quantity"),
    )


#: The partition of a sink that holds the windows closed at the end of a bounded input.
CLOSED = -1


def _batch_writer(output: str):
    """Write each batch to its own partition, so that one replayed after a restart repeats nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def volume_windows(trades: DataFrame, width: str) -> DataFrame:
    return trades.groupBy(F.window("event_time", width).alias("w"), "instrument").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume")
    ).select("instrument", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trades", "volume")


def stream_trading_volume(events: DataFrame, output: str, checkpoint: str, width: str = "5 minutes",
                          delay: str = "10 minutes"):
    """Volume and trade count per instrument in tumbling event-time windows.

    Append mode emits each window once the watermark passes its end, i.e.
    once it can no longer change.  Returns the query, whose final watermark
    tells which windows are still open.
    """
    windows = volume_windows(successful_trades(events, delay), width)
    return run_available(windows.writeStream.foreachBatch(_batch_writer(output)).outputMode("append"), checkpoint)


def close_volume_windows(archive: DataFrame, query, width: str = "5 minutes") -> DataFrame:
    """Windows still open when a bounded input ends, computed from the input itself.

    Once the input is complete no window can change, so the windows the
    stream has not emitted (ending after its final watermark) are computed
    directly from the rows of the last ``width`` before that watermark on.
    """
    mark = final_watermark(query)
    rows = archive if mark is None else archive.where(F.col("event_time") >= mark - F.expr(f"INTERVAL {width}"))
    trades = V.with_validation(rows.dropDuplicates(["event_id"]))
    payload = F.col(V.PAYLOAD)
    ok = trades.where(F.col("validation") == "SUCCESS").select(
        "event_time",
        J.string_field(payload, "instrument").alias("instrument"),
        J.number_field(payload, "quantity").alias("quantity"),
    )
    open_windows = volume_windows(ok, width)
    return open_windows if mark is None else open_windows.where(F.col("window_end") > mark)


MAX_DELAY = "14 days"
ANSWER_COLUMNS = ["event_id", "trade_id", "executed_at", "enriched_at"]


def executed_trades(events: DataFrame) -> DataFrame:
    """``event_id``, ``trade_id`` and ``executed_at`` of valid executions."""
    checked = V.with_validation(events.where(F.col("detail_type") == TRADE_EXECUTED)).where(F.col("validation") == "SUCCESS")
    return checked.select("event_id", J.string_field(F.col(V.PAYLOAD), "trade_id").alias("trade_id"), F.col("event_time").alias("executed_at"))


def stream_enrichment_delays(events: DataFrame, output: str, checkpoint: str, max_delay: str = MAX_DELAY, lateness: str = "1 hour"):
    """Match each executed trade with the enriched events that answer it within ``max_delay``.

    Both sides come from the stream of bus events.  A match is written as soon as both
    events are there; a trade without any is written once none can arrive any more, and then
    leaves the state.  Events may be ``lateness`` out of order.  Returns the query.
    """
    enriched = events.where(F.col("detail_type") == TRADE_ENRICHED).select(
        J.string_field(J.object_or_null(J.parse("detail")), "trade_id").alias("answers"), F.col("event_time").alias("enriched_at"))
    executed = executed_trades(events).withWatermark("executed_at", lateness)
    enriched = enriched.where("answers is not null").withWatermark("enriched_at", lateness)
    in_time = F.col("enriched_at").between(F.col("executed_at"), F.col("executed_at") + F.expr(f"INTERVAL {max_delay}"))
    matched = executed.join(enriched, (F.col("trade_id") == F.col("answers")) & in_time, "left_outer").select(*ANSWER_COLUMNS)
    return run_available(matched.writeStream.foreachBatch(_batch_writer(output)).outputMode("append"), checkpoint)


def open_trades(archive: DataFrame, answers: DataFrame, query, max_delay: str = MAX_DELAY) -> DataFrame:
    """Executed trades that still wait for an answer when a bounded input ends, in the columns of ``answers``."""
    mark = final_watermark(query)
    if mark is not None:
        archive = archive.where(F.col("event_time") >= mark - F.expr(f"INTERVAL {max_delay}"))
    waiting = executed_trades(archive).join(answers.select("event_id"), "event_id", "left_anti")
    return waiting.withColumn("enriched_at", F.lit(None).cast("timestamp"))


def enrichment_delays(answers: DataFrame) -> DataFrame:
    """One row for each executed trade: its earliest answer and the delay in whole milliseconds, null without one."""
    first = answers.groupBy("event_id").agg(
        F.first("trade_id").alias("trade_id"), F.first("executed_at").alias("executed_at"), F.min("enriched_at").alias("enriched_at"))
    delay = F.floor((F.unix_micros("enriched_at") - F.unix_micros("executed_at")) / 1000)
    return first.withColumn("delay_ms", delay)


def hourly_health(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(F.window("attempt_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("succeeded") == F.lit(False)).alias("failed"),
        F.percentile(F.col("latency_ms"), 0.99).alias("p99_latency_ms"),
        F.count_if(F.col("target") == quality.DEAD_LETTER_TARGET).alias("dead_letters"),
    ).select(F.col("w.start").alias("window_start"), "attempts", "failed", "p99_latency_ms", "dead_letters")


def stream_health_alarms(attempts: DataFrame, output: str, checkpoint: str, delay: str = "10 minutes"):
    """Hourly delivery health with alarms, each hour emitted once its window closes."""
    hourly = quality.with_alarms(hourly_health(attempts.withWatermark("attempt_time", delay)))
    return run_available(hourly.writeStream.foreachBatch(_batch_writer(output)).outputMode("append"), checkpoint)


def close_health_windows(attempts: DataFrame, query) -> DataFrame:
    """Hours still open when a bounded input ends, computed from the input itself."""
    mark = final_watermark(query)
    rows = attempts if mark is None else attempts.where(F.col("attempt_time") >= mark - F.expr("INTERVAL 1 HOUR"))
    hourly = quality.with_alarms(hourly_health(rows))
    return hourly if mark is None else hourly.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") > mark)


def incremental_daily_summary(trades: DataFrame, staging: str, summary: str, checkpoint: str) -> None:
    """Keep the daily instrument summary current as trade files arrive.

    Each batch stages its rows by trade date (overwriting its own batch's
    partitions, so a replay repeats nothing), recomputes only the trade dates
    it touched from every staged row of those dates, and replaces exactly
    those dates in the summary with a dynamic partition overwrite.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = T.with_trade_time(batch).drop("event_time").withColumn("batch_id", F.lit(batch_id))
        timed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "trade_date", "batch_id"
        ).parquet(staging)
        # A batch touches few dates; as values they prune the staged partitions.
        touched = [r["trade_date"] for r in timed.select("trade_date").distinct().collect()]
        date = F.col("trade_date")
        chosen = date.isin([d for d in touched if d is not None])
        rows = spark.read.parquet(staging).where(chosen | date.isNull() if None in touched else chosen)
        fresh = analytics.daily_instrument_summary(rows)
        fresh.repartition("trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "trade_date"
        ).parquet(summary)

    run_available(trades.writeStream.foreachBatch(apply_batch), checkpoint)


def scan_incremental(trades: DataFrame, output: str, checkpoint: str) -> list[int]:
    """Copy newly arrived trade rows to ``output/batch_id=<n>``; returns the batch IDs this run wrote.

    The checkpoint records which files were read, so a later run reads only
    newer files and a restarted run replays an unfinished batch into the same
    partition instead of adding it twice.
    """

    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        written.append(batch_id)

    run_available(trades.writeStream.foreachBatch(write_batch), checkpoint)
    return sorted(set(written))

"""Batch jobs that write their results: the daily aggregation, validation, landing and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.timestamps import utc_date
from tradewell.operators import analytics, routing, trades as T, validation as V
from tradewell.schemas import CREDIT_DECISIONS, RAW_TRADES
from tradewell.sources import landing, sinks
from tradewell.sources.tables import read_table
from tradewell.workspace import new_location

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)


ROW_COUNTS = "trades_read bigint, instrument_summaries bigint, trader_summaries bigint"


def run_trade_aggregation(spark: SparkSession, trades: DataFrame, output: str, as_of=DEFAULT_AS_OF,
                          database: str | None = None) -> dict:
    """The daily aggregation job.

    Reads the trades once, into totals of each instrument and trader on a date.
    Both summaries come from those and are written partitioned by trade date
    (replacing earlier output) and registered as catalog tables.  Rows read and written are
    counted by observations during the writes.
    """
    read_obs = Observation("trades_read")
    timed = T.with_trade_time(trades.observe(read_obs, F.count(F.lit(1)).alias("rows")))
    analytics.daily_pair_totals(timed).write.parquet(path := new_location(spark, "daily-totals"))
    totals = spark.read.parquet(path)
    stamp = F.lit(as_of).cast("timestamp")
    instruments = analytics.instrument_summary_of(totals).withColumns(
        {"processed_timestamp": stamp, "processing_date": utc_date(stamp)}
    )
    traders = analytics.trader_metrics_of(totals)
    inst_obs, trader_obs = Observation("instrument_summaries"), Observation("trader_summaries")
    inst_path, trader_path = f"{output}/daily_instrument_summary", f"{output}/daily_trader_metrics"
    sinks.write_partitioned_parquet(instruments.observe(inst_obs, F.count(F.lit(1)).alias("rows")), inst_path, ["trade_date"])
    sinks.write_partitioned_parquet(traders.observe(trader_obs, F.count(F.lit(1)).alias("rows")), trader_path, ["trade_date"])
    prefix = f"{database}." if database else ""
    sinks.register_table(spark.read.parquet(inst_path), f"{prefix}daily_instrument_summary", inst_path, ["trade_date"])
    sinks.register_table(spark.read.parquet(trader_path), f"{prefix}daily_trader_metrics", trader_path, ["trade_date"])
    counts = {
        "trades_read": read_obs.get["rows"],
        "instrument_summaries": inst_obs.get["rows"],
        "trader_summaries": trader_obs.get["rows"],
    }
    spark.createDataFrame([tuple(counts.values())], ROW_COUNTS).write.mode("overwrite").parquet(f"{output}/row_counts")
    return counts | {
        "instrument_path": inst_path,
        "trader_path": trader_path,
    }


INSTRUMENT_SUMMARY_COLUMNS = [
    "instrument", "trade_date", "total_volume", "avg_price", "high_price", "low_price", "trade_count",
    "buy_volume", "sell_volume",
]


def trade_aggregation_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    out = output or new_location(spark, "trade-aggregation")
    result = run_trade_aggregation(spark, read_table(spark, root, "raw_trades"), out, as_of)
    return spark.read.parquet(result["instrument_path"]).select(
        *INSTRUMENT_SUMMARY_COLUMNS, "processed_timestamp", "processing_date"
    )


def job_row_counts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    out = output or new_location(spark, "trade-aggregation")
    result = run_trade_aggregation(spark, read_table(spark, root, "raw_trades"), out)
    return spark.createDataFrame(
        [(result["trades_read"], result["instrument_summaries"], result["trader_summaries"])],
        ROW_COUNTS,
    )


def run_validation(events: DataFrame, output: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validate every event, write dead letters and each target's events; returns the routed table.

    The validated and routed events are written once and the sinks read that
    written table, so the payloads are parsed and checked once.
    """
    spark = events.sparkSession
    routed = routing.with_targets(V.with_validation(events))
    V.drop_work_columns(routed).write.mode("overwrite").parquet(f"{output}/validated")
    saved = spark.read.parquet(f"{output}/validated")
    V.quarantine_invalid_events(saved, as_of).write.mode("overwrite").parquet(f"{output}/dead-letter")
    saved.select(
        "event_id", "event_time", "source", "detail_type", "detail", "event_bus_name", "resources", "validation",
        F.explode_outer("targets").alias("target"),
    ).write.mode("overwrite").partitionBy("target").parquet(f"{output}/routed")
    return saved


def validate_and_route_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    out = output or new_location(spark, "validation")
    saved = run_validation(read_table(spark, root, "bus_events"), out, as_of)
    return saved.select("event_id", "detail_type", "validation", "status_code", "targets")


def quarantine_invalid_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Write rejected events to a dead-letter table and return it."""
    out = output or new_location(spark, "dead-letter")
    validated = V.with_validation(read_table(spark, root, "bus_events"))
    V.quarantine_invalid_events(validated, as_of).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def route_to_targets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write each target's events to its own output (partitioned by target) and return the routes."""
    out = output or new_location(spark, "routes")
    routes = routing.route_events(V.with_validation(read_table(spark, root, "bus_events")))
    routes.write.mode("overwrite").partitionBy("target").parquet(out)
    return spark.read.parquet(out).select("event_id", "detail_type", "target")


def land_raw_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Land trades and credit decisions by domain and arrival date; returns the manifest."""
    out = output or new_location(spark, "landing")
    landing.land(read_table(spark, root, "raw_trades"), f"{out}/domain=trades", "ingested_at")
    landing.land(read_table(spark, root, "credit_decisions"), f"{out}/domain=credit", "submitted_at")
    return landing.manifest(spark, f"{out}/domain=trades", RAW_TRADES, "trades").unionByName(
        landing.manifest(spark, f"{out}/domain=credit", CREDIT_DECISIONS, "credit")
    )


def scan_pruned_partitions(spark: SparkSession, root: str, year: int = 2026, month: int = 2, day: int | None = None,
                           landed: str | None = None) -> DataFrame:
    """Land the trades (unless ``landed`` names earlier landed files) and read one arrival month or day."""
    if landed is None:
        landed = new_location(spark, "landing")
        landing.land(read_table(spark, root, "raw_trades"), f"{landed}/domain=trades", "ingested_at")
    return landing.scan_pruned_partitions(spark, f"{landed}/domain=trades", RAW_TRADES, year, month, day)


def export_partner_reports(spark: SparkSession, root: str, recipient: str = "exchange", output: str | None = None) -> DataFrame:
    """Daily trade extract per recipient, partitioned by recipient and trade date, with a manifest."""
    out = output or new_location(spark, "partner-reports")
    trades = T.with_trade_time(read_table(spark, root, "raw_trades")).withColumn("recipient", F.col(recipient))
    extract = trades.where(F.col("recipient").isNotNull() & F.col("trade_date").isNotNull())
    extract.drop("event_time").repartitionByRange("recipient", "trade_date", "source_file", "line_no").write.mode("overwrite").partitionBy(
        "recipient", "trade_date"
    ).parquet(f"{out}/extract")
    q = F.col("quantity").cast("double")
    p = F.col("price").cast("double")
    both = q.isNotNull() & p.isNotNull()
    report = extract.groupBy("recipient", "trade_date").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.when(both, q)).alias("total_quantity"),
        F.sum(F.when(both, q * p)).alias("total_value"),
    )
    report.write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")

"""Jobs that keep the processed-trade table and publish what is built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.operators import analytics, history, quality, reports, trade_store, trades as T
from tradewell.sources import sinks
from tradewell.sources.files import path_exists
from tradewell.sources.tables import read_table
from tradewell.workspace import new_location

PROCESSED_COLUMNS = ["trade_id", *trade_store.TRADE_COLUMNS, "sector", "currency", "versions"]


def merge_processed_trades(trades: DataFrame, instruments: DataFrame, store: str, batch: str) -> None:
    """Merge landed ``trades`` into the table ``store/trades``, partitioned by trade date.

    The batch's lines are kept under its name, and its trades are built anew from all
    of their lines.  So a repeated batch, or a file that lands again, changes nothing, and a
    corrected trade moves to its new date.  Only dates that a trade leaves or enters
    are written.  Rejected lines go to ``store/rejected`` with their reason.
    """
    spark = trades.sparkSession
    lines, table = f"{store}/lines", f"{store}/trades"
    trade_store.checked_lines(trades).write.mode("overwrite").parquet(f"{lines}/batch={batch}")
    landed = spark.read.parquet(f"{lines}/batch={batch}")
    landed.where("reason is not null").write.mode("overwrite").parquet(f"{store}/rejected/batch={batch}")
    changed = landed.where("reason is null").select("trade_id").distinct()
    if not path_exists(spark, table):
        fresh = trade_store.processed_trades(landed.where("reason is null"), instruments)
        sinks.write_partitioned_parquet(fresh, table, ["trade_date"])
        return
    every = spark.read.parquet(lines).where("reason is null").join(changed, "trade_id", "left_semi")
    fresh = trade_store.processed_trades(every.dropDuplicates(["source_file", "line_no"]), instruments)
    fresh.write.parquet(path := new_location(spark, "merged-trades"))
    fresh, held = spark.read.parquet(path), spark.read.parquet(table)
    # The dates are few, and as values they prune the partitions.
    left = {r[0] for r in held.join(changed, "trade_id", "left_semi").select("trade_date").distinct().collect()}
    dates = left | {r[0] for r in fresh.select("trade_date").distinct().collect()}
    if not dates:
        return
    stay = held.where(F.col("trade_date").isin(list(dates))).join(changed, "trade_id", "left_anti")
    stay.select(*PROCESSED_COLUMNS).unionByName(fresh.select(*PROCESSED_COLUMNS)).write.parquet(path := new_location(spark, "merged-trades"))
    merged = spark.read.parquet(path)
    sinks.write_partitioned_parquet(merged, table, ["trade_date"], dynamic=True)
    # A date that lost its last trade has no rows to replace its partition with.
    for date in left - {r[0] for r in merged.select("trade_date").distinct().collect()}:
        merged.limit(0).drop("trade_date").write.mode("overwrite").parquet(f"{table}/trade_date={date}")


def build_processed_trades(spark: SparkSession, root: str, store: str | None = None, batch: str = "all",
                           table: str = "processed_trades") -> DataFrame:
    """Merge all landed trades into the processed-trade table and register it in the catalog; returns the table."""
    store = store or new_location(spark, "processed-trades")
    merge_processed_trades(read_table(spark, root, "raw_trades"), read_table(spark, root, "instruments"), store, batch)
    built = spark.read.parquet(f"{store}/trades")
    sinks.register_table(built, table, f"{store}/trades", ["trade_date"])
    return built.select(*PROCESSED_COLUMNS)


def rebuild_trade_store(spark: SparkSession, root: str, until=None, output: str | None = None) -> DataFrame:
    """Rebuild the store from the event archive and write it as a new snapshot."""
    path = output or new_location(spark, "rebuilt-store")
    trade_store.rebuilt_store(read_table(spark, root, "bus_events"), until).write.parquet(path)
    return spark.read.parquet(path)


def backfill_trade_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every landed trade with the instrument attributes in force at its trade time."""
    trades = T.with_trade_time(read_table(spark, root, "raw_trades"))
    return history.enrich_as_of(trades, read_table(spark, root, "instruments"), read_table(spark, root, "instrument_updates"))


def regulatory_trade_reports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the regulator's report of every arrival date, partitioned by it; returns all reports."""
    path = output or new_location(spark, "regulatory-reports")
    lines = trade_store.checked_lines(read_table(spark, root, "raw_trades")).where("reason is null")
    reports_ = reports.regulatory_reports(lines)
    sinks.write_partitioned_parquet(reports_, path, ["report_date"])
    return spark.read.parquet(path).select(*reports_.columns)


FIRST_DAY, LAST_DAY = dt.date(2026, 1, 5), dt.date(2026, 3, 29)


def trader_daily_exposure(spark: SparkSession, root: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Each trader's open positions by currency and day, valued at the latest prices."""
    lines = trade_store.checked_lines(read_table(spark, root, "raw_trades")).where("reason is null")
    processed = trade_store.processed_trades(lines, read_table(spark, root, "instruments"))
    # Positions, prices and days all start from these trades.
    processed.write.parquet(path := new_location(spark, "exposure-trades"))
    return reports.daily_exposure(spark.read.parquet(path), first_day, last_day)


def release_daily_summaries(spark: SparkSession, root: str, max_failed_share: float = quality.MAX_FAILED_SHARE,
                            output: str | None = None) -> DataFrame:
    """Publish the instrument summary of each trade date with few enough failed trades; returns the decisions.

    The summary lies under ``output/summary``, one partition for each date.  A blocked
    date keeps what was published for it before, and is listed in ``output/blocked``.
    """
    output = output or new_location(spark, "released-summaries")
    timed = T.with_trade_time(read_table(spark, root, "raw_trades"))
    # One pass over the trades serves the summary and the gate.
    summaries = analytics.daily_instrument_summary(timed, F.count_if(quality.failed_trade()).alias("failed_trades"))
    summaries.write.parquet(path := new_location(spark, "daily-summaries"))
    summaries = spark.read.parquet(path)
    quality.release_gate(summaries, max_failed_share).write.mode("overwrite").parquet(f"{output}/gate")
    gate = spark.read.parquet(f"{output}/gate")
    released = summaries.drop("failed_trades").join(gate.where("released").select("trade_date"), "trade_date", "left_semi")
    sinks.write_partitioned_parquet(released, f"{output}/summary", ["trade_date"], dynamic=True)
    gate.where("not released").write.mode("overwrite").parquet(f"{output}/blocked")
    return gate

"""Jobs over the event bus archive: unwrapping, validation, routing, matching and replay."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.operators import routing, staging, validation as V
from tradewell.sources import event_log
from tradewell.sources.tables import read_table
from tradewell.workspace import new_location


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bus_events")


def unwrap_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return V.unwrap_envelopes(_events(spark, root))


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_events(_events(spark, root))


def validate_all_errors(spark: SparkSession, root: str, schema: dict | None = None) -> DataFrame:
    return V.validate_all_errors(_events(spark, root), schema)


def validate_trade_contract(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_trade_contract(_events(spark, root))


def check_field_set(spark: SparkSession, root: str) -> DataFrame:
    return V.check_field_set(_events(spark, root))


def check_trade_rules(spark: SparkSession, root: str) -> DataFrame:
    return V.check_trade_rules(read_table(spark, root, "raw_trades"))


def check_credit_rules(spark: SparkSession, root: str) -> DataFrame:
    return V.check_credit_rules(read_table(spark, root, "credit_decisions"))


def route_events(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_events(V.with_validation(_events(spark, root))).select("event_id", "detail_type", "target")


def match_event_pattern(spark: SparkSession, root: str, pattern: dict | None = None) -> DataFrame:
    return routing.match_event_pattern(_events(spark, root), pattern)


def reconcile_trade_counts(spark: SparkSession, root: str) -> DataFrame:
    return routing.reconcile_trade_counts(routing.with_targets(V.with_validation(_events(spark, root))))


def replay_archive(spark: SparkSession, root: str, start: str = "2026-02-02T00:00:00Z",
                   end: str = "2026-02-09T00:00:00Z", sources: list[str] | None = None,
                   detail_types: list[str] | None = None) -> DataFrame:
    return routing.replay_archive(_events(spark, root), start, end, sources, detail_types)


LARGE_PURCHASES = {
    "source": ["investment.trading"],
    "detail-type": ["TradeExecuted"],
    "detail": {"direction": ["BUY"], "quantity": [{"numeric": [">=", 100]}]},
}


def replay_by_pattern(spark: SparkSession, root: str, start: str = "2026-02-02T00:00:00Z", end: str = "2026-02-09T00:00:00Z",
                      pattern: dict | None = None, log_path: str | None = None) -> DataFrame:
    """Replay the archived events of a time range that match a pattern, in order, into the event log.

    Redelivered events are replayed once.  The replay is written before it is
    appended and returned, so both hold the same events.
    """
    work = new_location(spark, "replay")
    events = _events(spark, root).where(F.col("event_time").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    routing.replay_archive(events.dropDuplicates(), start, end, pattern=pattern or LARGE_PURCHASES).write.parquet(work)
    replayed = spark.read.parquet(work)
    envelopes = replayed.join(events.dropDuplicates(["event_id"]).select("event_id", "event_bus_name", "resources"), "event_id")
    event_log.append_published(
        envelopes.select("event_id", "source", "detail_type", "detail", "event_bus_name", "resources"), log_path or f"{work}-log")
    return replayed


def filter_low_value_trades(spark: SparkSession, root: str, threshold: float = 1_000.0) -> DataFrame:
    return routing.filter_low_value_trades(read_table(spark, root, "raw_trades"), threshold)


def scan_high_value_trades(spark: SparkSession, root: str, bound: float = 1_000_000.0,
                           measure: str = "price") -> DataFrame:
    return routing.scan_high_value_trades(read_table(spark, root, "raw_trades"), bound, measure)


def flag_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return routing.flag_price_outliers(read_table(spark, root, "raw_trades"))


def project_template(spark: SparkSession, root: str, template: dict | None = None) -> DataFrame:
    return routing.project_template(_events(spark, root), read_table(spark, root, "instruments"), template)


def build_staging_events(spark: SparkSession, root: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Write the event archive and the trader reference under pseudonyms made with ``secret``; returns the events.

    Copies made with one secret fit together.  Without one, this copy gets a secret of its own that nobody keeps.
    """
    secret = secret or secrets.token_hex(16)
    path = output or new_location(spark, "staging")
    staging.staging_traders(read_table(spark, root, "traders"), secret).write.mode("overwrite").parquet(f"{path}/traders")
    staging.staging_events(read_table(spark, root, "bus_events"), secret).write.mode("overwrite").parquet(f"{path}/bus_events")
    return spark.read.parquet(f"{path}/bus_events")

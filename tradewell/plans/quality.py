"""Data-quality, profiling, schema and delivery-health jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradewell.operators import quality as Q
from tradewell.sources.tables import read_table


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return Q.profile_columns(read_table(spark, root, "raw_trades"))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.data_quality_report(read_table(spark, root, "raw_trades"))


def discover_event_schemas(spark: SparkSession, root: str) -> DataFrame:
    return Q.discover_event_schemas(read_table(spark, root, "bus_events"))


def detect_schema_drift(spark: SparkSession, root: str, cut=dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    return Q.detect_schema_drift(read_table(spark, root, "bus_events"), cut)


def health_alarms(spark: SparkSession, root: str) -> DataFrame:
    return Q.health_alarms(read_table(spark, root, "delivery_attempts"))


def classify_delivery_attempts(spark: SparkSession, root: str) -> DataFrame:
    return Q.classify_delivery_attempts(read_table(spark, root, "delivery_attempts"))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.latency_percentiles(read_table(spark, root, "delivery_attempts"))

"""Building and publishing events: defaults, envelopes, chunking and publish outcomes.

Envelopes are built with ``to_json`` over typed columns, so a published
payload always parses back to the row it came from.  Publishing in batches
numbers the rows of a batch with ``ordering.number_within``, which spreads a
large batch over many tasks instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions import json as J
from tradewell.functions.timestamps import iso_utc_text
from tradewell.operators.ordering import number_within
from tradewell.operators.validation import CHECK_TRADE_RULES_SQL
from tradewell.schemas import (
    CREDIT_DECISION_MADE,
    CREDIT_SOURCE,
    ENRICHMENT_SOURCE,
    TRADE_ENRICHED,
    TRADE_EXECUTED,
    TRADING_SOURCE,
)

# Resource name prefixes attached to trade envelopes.
INSTRUMENT_RESOURCE = "arn:aws:trading:instrument:"
TRADER_RESOURCE = "arn:aws:trading:trader:"

DEFAULT_BUS = "trading-events"
CHUNK_SIZE = 10

TRADE_PAYLOAD_FIELDS = [
    "trade_id", "instrument", "quantity", "price", "trader_id", "timestamp", "direction", "exchange", "correlation_id",
]
CREDIT_PAYLOAD_FIELDS = [
    "application_id", "customer_id", "credit_score", "decision", "credit_limit", "timestamp", "risk_category",
    "correlation_id",
]

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _finite(c: Column) -> Column:
    """The number, or null when it is NaN or infinite (JSON has no such numbers)."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), c)


def fill_event_defaults(trades: DataFrame, run_ts) -> DataFrame:
    """New UUIDs for null or empty correlation IDs; ``run_ts`` (zone-less ISO text) for null timestamps."""
    needs_id = F.coalesce(F.col("correlation_id"), F.lit("")) == ""
    needs_ts = F.col("timestamp").isNull()
    run_text = iso_utc_text(F.lit(run_ts).cast("timestamp"), zone_suffix="")
    return trades.withColumns(
        {
            "correlation_filled": needs_id,
            "timestamp_filled": needs_ts,
            "correlation_id": F.when(needs_id, F.expr("uuid()")).otherwise(F.col("correlation_id")),
            "timestamp": F.when(needs_ts, run_text).otherwise(F.col("timestamp")),
        }
    )


def trade_payload(cols: list[str] = TRADE_PAYLOAD_FIELDS) -> Column:
    fields = [(_finite(F.col(c)) if c in ("quantity", "price") else F.col(c)).alias(c) for c in cols]
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def trade_resources() -> Column:
    return F.array(
        F.concat(F.lit(INSTRUMENT_RESOURCE), F.col("instrument")),
        F.concat(F.lit(TRADER_RESOURCE), F.col("trader_id")),
    )


def build_trade_envelopes(trades: DataFrame, event_bus_name: str = DEFAULT_BUS) -> DataFrame:
    """TradeExecuted envelopes: fixed source and type, JSON payload with every field, two resources."""
    return trades.select(
        "source_file", "line_no",
        F.lit(TRADING_SOURCE).alias("source"),
        F.lit(TRADE_EXECUTED).alias("detail_type"),
        trade_payload().alias("detail"),
        F.lit(event_bus_name).alias("event_bus_name"),
        trade_resources().alias("resources"),
    )


def credit_payload() -> Column:
    fields = [F.col(c).alias(c) for c in CREDIT_PAYLOAD_FIELDS]
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def build_credit_envelopes(credits: DataFrame, event_bus_name: str = DEFAULT_BUS) -> DataFrame:
    """CreditDecisionMade envelopes with no resources; a null limit stays as JSON null."""
    return credits.select(
        "application_id", "submitted_at",
        F.lit(CREDIT_SOURCE).alias("source"),
        F.lit(CREDIT_DECISION_MADE).alias("detail_type"),
        credit_payload().alias("detail"),
        F.lit(event_bus_name).alias("event_bus_name"),
        F.array().cast("array<string>").alias("resources"),
    )


def _json_string(c: Column) -> Column:
    return F.try_variant_get(F.parse_json(F.to_json(F.array(c))), "$[0]", "variant")


def enriched_payload(body: Column, metadata: Column, run_id: str, run_ts) -> Column:
    """The body's object with every key kept plus metadata, run ID and enrichment time.

    The added keys replace body keys of the same name.
    """
    added = ["instrument_metadata", "enrichment_run_id", "enriched_at"]
    entries = J.entries_of(body)
    kept = F.map_filter(entries, lambda k, v: ~k.isin(added))
    extra = F.create_map(
        F.lit("instrument_metadata"), F.to_variant_object(metadata),
        F.lit("enrichment_run_id"), _json_string(F.lit(run_id)),
        F.lit("enriched_at"), _json_string(iso_utc_text(F.lit(run_ts).cast("timestamp"))),
    )
    return F.to_json(F.map_concat(kept, extra))


def build_enriched_envelopes(enriched: DataFrame, run_id: str, run_ts, event_bus_name: str = DEFAULT_BUS) -> DataFrame:
    """TradeEnriched envelopes for enriched messages (``body`` text plus ``instrument_metadata``)."""
    return enriched.select(
        "batch_id", "position",
        F.lit(ENRICHMENT_SOURCE).alias("source"),
        F.lit(TRADE_ENRICHED).alias("detail_type"),
        enriched_payload(J.parse("body"), F.col("instrument_metadata"), run_id, run_ts).alias("detail"),
        F.lit(event_bus_name).alias("event_bus_name"),
        F.array().cast("array<string>").alias("resources"),
    )


def chunk_event_batches(trades: DataFrame, size: int = CHUNK_SIZE, batch_col: str = "source_file",
                        order_col: str = "line_no") -> DataFrame:
    """Cut each ordered batch into chunks of ``size`` and give rows the chunk correlation ID.

    Rows repeated with the same batch and order key count once.
    """
    distinct = trades.dropDuplicates([batch_col, order_col])
    numbered = number_within(distinct, [batch_col], [order_col], "__n")
    position = (F.col("__n") - 1).cast("int")
    start = (F.floor(position / F.lit(size)) * F.lit(size)).cast("int")
    return numbered.withColumns(
        {
            "position": position,
            "chunk_start": start,
            "chunk_no": (start / F.lit(size)).cast("int"),
            "correlation_id": F.concat(F.col(batch_col), F.lit("-"), start.cast("string")),
        }
    ).drop("__n")


def publish_outcomes(entries: DataFrame) -> DataFrame:
    """Per publish chunk: entries, failures and the accepted event IDs in position order.

    A chunk holds at most a handful of entries, so collecting its accepted IDs
    is bounded.
    """
    accepted = F.when(F.col("error_code").isNull(), F.struct("position", "event_id"))
    return entries.groupBy("batch_id", "chunk_start").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("error_code").isNotNull()).alias("failed_count"),
        F.transform(F.array_sort(F.collect_list(accepted)), lambda x: x["event_id"]).alias("accepted_ids"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )


# Reference SQL (DuckDB) for the per-chunk publish report.
PUBLISH_OUTCOMES_SQL = """
SELECT batch_id, chunk_start, COUNT(*) AS entries, COUNT(error_code) AS failed_count,
  coalesce(list(event_id ORDER BY position) FILTER (WHERE error_code IS NULL), []) AS accepted_ids,
  MIN(position) AS first_position, MAX(position) AS last_position
FROM publish_entries GROUP BY batch_id, chunk_start
"""


def publish_reconciliation(checked: DataFrame, publishes: DataFrame) -> DataFrame:
    """Per landed file: lines landed, expected, published, lost and published without need.

    ``checked`` has ``source_file``, ``line_no`` and ``valid`` of every landed row; a valid
    line is expected to be published once, and rows that repeat a line count once.
    Attempts without an event ID failed and count nowhere.  Both tables are summed
    per line together, so no join is needed and a line known to only one of them stays.
    """
    line = ["source_file", "line_no"]
    landed = checked.select(*line, F.lit(1).alias("landed"), F.col("valid").cast("int").alias("expected"), F.lit(0).alias("published"))
    sent = publishes.select(*line, F.lit(0).alias("landed"), F.lit(0).alias("expected"), F.col("event_id").isNotNull().cast("int").alias("published"))
    lines = landed.unionByName(sent).groupBy(*line).agg(
        F.max("landed").alias("landed"), F.max("expected").alias("expected"), F.sum("published").alias("published"))
    beyond = F.col("published") - F.col("expected")
    files = lines.groupBy("source_file").agg(
        F.sum("landed").alias("landed"), F.sum("expected").alias("expected"), F.sum("published").alias("published"),
        F.sum(F.greatest(-beyond, F.lit(0))).alias("lost"), F.sum(F.greatest(beyond, F.lit(0))).alias("extra"))
    return files.withColumn("balanced", (F.col("lost") == 0) & (F.col("extra") == 0))


# Reference SQL (DuckDB) for lost and needless publishes, given the checked lines.
PUBLISH_RECONCILIATION_SQL = f"""
WITH lines AS (SELECT DISTINCT source_file, line_no, valid FROM ({CHECK_TRADE_RULES_SQL})),
sent AS (SELECT source_file, line_no, COUNT(event_id) AS n FROM file_publishes GROUP BY ALL),
both_sides AS (
  SELECT coalesce(l.source_file, s.source_file) AS source_file, l.line_no IS NOT NULL AS landed,
    coalesce(l.valid, false) AS expected, coalesce(s.n, 0) AS n
  FROM lines l FULL JOIN sent s ON l.source_file = s.source_file AND l.line_no = s.line_no)
SELECT source_file, COUNT(*) FILTER (WHERE landed) AS landed, COUNT(*) FILTER (WHERE expected) AS expected,
  CAST(SUM(n) AS BIGINT) AS published, COUNT(*) FILTER (WHERE expected AND n = 0) AS lost,
  CAST(SUM(CASE WHEN NOT expected THEN n WHEN n > 1 THEN n - 1 ELSE 0 END) AS BIGINT) AS extra,
  bool_and(CASE WHEN expected THEN n = 1 ELSE n = 0 END) AS balanced
FROM both_sides GROUP BY source_file
"""

# Reference SQL (DuckDB) for the places of landed lines in their publish batches.
BATCH_POSITIONS_SQL = """
SELECT source_file, line_no, position, position // 10 * 10 AS chunk_start,
  source_file || '-' || (position // 10 * 10) AS correlation_id
FROM (SELECT source_file, line_no, CAST(row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS INTEGER) AS position
      FROM (SELECT DISTINCT source_file, line_no FROM raw_trades))
"""

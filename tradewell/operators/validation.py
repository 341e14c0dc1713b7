"""Validation of events and records against the system's rule sets.

Three rule sets exist for trades: the producer's record rules (prefix and
sign checks, first failure wins), the validator's JSON Schema and the stricter
published contract (see ``schemas``).  Every check here is a column
expression over the parsed payload, so validation runs in one narrow stage
with no shuffle and bad rows become error columns instead of exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions import json as J
from tradewell.functions import rules as R
from tradewell.schemas import (
    CREDIT_DECISION_MADE,
    CREDIT_FIELDS_OPTIONAL,
    CREDIT_FIELDS_REQUIRED,
    DECISIONS,
    DIRECTIONS,
    TRADE_CONTRACT_SCHEMA,
    TRADE_ENRICHED,
    TRADE_EXECUTED,
    TRADE_FIELDS_OPTIONAL,
    TRADE_FIELDS_REQUIRED,
    VALIDATOR_TRADE_SCHEMA,
)

# Producer rule messages, in the order the rules are checked.
TRADE_ID_MESSAGE = "trade_id must start with 'TRD'"
QUANTITY_MESSAGE = "quantity must be positive"
PRICE_MESSAGE = "price must be positive"
DIRECTION_MESSAGE = "direction must be BUY or SELL"
DECISION_MESSAGE = "decision must be APPROVED, REJECTED, or REVIEW_REQUIRED"
SCORE_MESSAGE = "credit_score must be between 300 and 850"

# Validator schemas by event type; other types are skipped.
DEFAULT_SCHEMAS = {TRADE_EXECUTED: VALIDATOR_TRADE_SCHEMA}

PAYLOAD = "__payload"
FOUND = "__violations"


def _positive(c: Column) -> Column:
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Message of the first check that is not true (null counts as failing), else null."""
    out = F.lit(None).cast("string")
    for ok, message in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(out)
    return out


def trade_rule_checks(trade_id: Column, quantity: Column, price: Column, direction: Column,
                      names: bool = False) -> Column:
    """First failure of the producer's trade rules: TRD prefix, quantity > 0, price > 0, BUY/SELL.

    With ``names`` the failing field's name is returned instead of the message.
    """
    checks = [
        (trade_id.startswith("TRD"), "trade_id" if names else TRADE_ID_MESSAGE),
        (_positive(quantity), "quantity" if names else QUANTITY_MESSAGE),
        (_positive(price), "price" if names else PRICE_MESSAGE),
        (direction.isin(DIRECTIONS), "direction" if names else DIRECTION_MESSAGE),
    ]
    return first_failure(checks)


def credit_rule_checks(decision: Column, score: Column) -> Column:
    """First failure of the credit rules: known decision, then score 300 to 850 inclusive."""
    return first_failure([(decision.isin(DECISIONS), DECISION_MESSAGE), (score.between(300, 850), SCORE_MESSAGE)])


def check_trade_rules(trades: DataFrame) -> DataFrame:
    error = trade_rule_checks(F.col("trade_id"), F.col("quantity"), F.col("price"), F.col("direction"))
    return trades.select("source_file", "line_no", "trade_id", error.isNull().alias("valid"), error.alias("error"))


def check_credit_rules(credits: DataFrame) -> DataFrame:
    error = credit_rule_checks(F.col("decision"), F.col("credit_score"))
    return credits.select("application_id", "submitted_at", error.isNull().alias("valid"), error.alias("error"))


def _field_lists(detail_type: Column, required: bool) -> Column:
    trade = TRADE_FIELDS_REQUIRED if required else TRADE_FIELDS_REQUIRED + TRADE_FIELDS_OPTIONAL
    credit = CREDIT_FIELDS_REQUIRED if required else CREDIT_FIELDS_REQUIRED + CREDIT_FIELDS_OPTIONAL
    return F.when(detail_type == TRADE_EXECUTED, F.array(*map(F.lit, trade))).otherwise(F.array(*map(F.lit, credit)))


def check_field_set(events: DataFrame) -> DataFrame:
    """Missing required and unknown fields of trade and credit payloads (presence only)."""
    kept = events.where(F.col("detail_type").isin(TRADE_EXECUTED, CREDIT_DECISION_MADE))
    obj = J.object_or_null(J.parse("detail"))
    keys = J.keys_of(obj)
    missing = F.when(obj.isNotNull(), F.array_sort(F.array_except(_field_lists(F.col("detail_type"), True), keys)))
    unknown = F.when(obj.isNotNull(), F.array_sort(F.array_except(keys, _field_lists(F.col("detail_type"), False))))
    return kept.select("event_id", "detail_type", missing.alias("missing"), unknown.alias("unknown")).withColumn(
        "ok", F.coalesce((F.size("missing") == 0) & (F.size("unknown") == 0), F.lit(False))
    )


def unwrap_envelopes(events: DataFrame) -> DataFrame:
    """Event type and payload text of each envelope; a null payload becomes ``{}``."""
    detail = F.coalesce(F.col("detail"), F.lit("{}"))
    return events.select(
        "event_id", "event_time", "source", "detail_type",
        detail.alias("detail"), J.is_object(J.parse(detail)).alias("is_object"),
    )


def with_validation(events: DataFrame, schemas: dict[str, dict] | None = None) -> DataFrame:
    """Add ``validation``, ``status_code``, ``path``, ``ref_id`` and ``error`` to bus events.

    The schema is chosen by ``detail_type``; types without one are SKIPPED (200).
    A null payload is ``{}``; text that is not JSON, or has duplicate keys, is
    ERROR (500); otherwise the payload passes (SUCCESS, 200) or fails (FAILED,
    400) with the first failing top-level key as ``path`` (empty when a key is
    missing or the payload is no object).  The parsed payload stays in the
    ``__payload`` column for later steps; ``drop_work_columns`` removes it.
    """
    schemas = DEFAULT_SCHEMAS if schemas is None else schemas
    dt = F.col("detail_type")
    df = events.withColumn(PAYLOAD, J.parse(F.coalesce(F.col("detail"), F.lit("{}"))))
    found = F.lit(None).cast(R.VIOLATION_TYPE)
    for i, (type_name, schema) in enumerate(schemas.items()):
        df = df.withColumn(f"__in{i}", F.when(dt == type_name, F.col(PAYLOAD)))
        df = R.apply_schema(df, f"__in{i}", schema, f"__found{i}").drop(f"__in{i}")
        found = F.when(dt == type_name, F.col(f"__found{i}")).otherwise(found)
    has_schema = dt.isin(list(schemas)) if schemas else F.lit(False)
    df = df.withColumn(FOUND, F.when(F.col(PAYLOAD).isNotNull(), found)).drop(
        *[f"__found{i}" for i in range(len(schemas))]
    )
    df = df.withColumn(
        "validation",
        F.when(~has_schema, "SKIPPED")
        .when(F.col(PAYLOAD).isNull(), "ERROR")
        .when(F.size(F.col(FOUND)) == 0, "SUCCESS")
        .otherwise("FAILED"),
    )
    status = F.col("validation")
    first = F.col(FOUND)[0]
    # Violations are sorted by path and the root path is the empty string, so
    # a root violation (a missing key) exists exactly when it comes first.
    at_root = first["path"] == ""
    return df.withColumns(
        {
            "status_code": F.when(status == "ERROR", 500).when(status == "FAILED", 400).otherwise(200).cast("int"),
            "path": F.when(
                status == "FAILED",
                F.when(at_root, F.array().cast("array<string>")).otherwise(
                    F.array(F.split(first["path"], R.PATH_SEPARATOR, 2)[0])
                ),
            ),
            "ref_id": F.when(
                status.isin("SUCCESS", "FAILED"),
                F.coalesce(J.string_field(F.col(PAYLOAD), "trade_id"), F.lit("UNKNOWN")),
            ),
            "error": F.when(status == "ERROR", F.lit("payload is not valid JSON or repeats a key")).when(
                status == "FAILED",
                F.concat(
                    F.when(first["path"] == "", F.lit("payload")).otherwise(first["path"]),
                    F.lit(": "),
                    first["message"],
                ),
            ),
        }
    )


def drop_work_columns(df: DataFrame) -> DataFrame:
    return df.drop(PAYLOAD, FOUND)


def validate_events(events: DataFrame, schemas: dict[str, dict] | None = None) -> DataFrame:
    return with_validation(events, schemas).select("event_id", "validation", "status_code", "path", "ref_id", "error")


def schema_errors(events: DataFrame, schema: dict, enforce_formats: bool = False) -> DataFrame:
    """Every violation of ``schema`` by object payloads: ``valid``, ``error_paths`` and ``message``."""
    objects = events.withColumn(PAYLOAD, J.object_or_null(J.parse("detail"))).where(F.col(PAYLOAD).isNotNull())
    checked = R.apply_schema(objects, PAYLOAD, schema, FOUND, enforce_formats)
    return checked.withColumns(
        {
            "valid": F.size(F.col(FOUND)) == 0,
            "error_paths": R.error_paths(F.col(FOUND)),
            "message": R.error_message(F.col(FOUND)),
        }
    )


def validate_all_errors(events: DataFrame, schema: dict | None = None, enforce_formats: bool = False) -> DataFrame:
    trades = events.where(F.col("detail_type") == TRADE_EXECUTED)
    return schema_errors(trades, schema or VALIDATOR_TRADE_SCHEMA, enforce_formats).select(
        "event_id", "valid", "error_paths", "message"
    )


def validate_trade_contract(events: DataFrame, enforce_formats: bool = False) -> DataFrame:
    trades = events.where(F.col("detail_type").isin(TRADE_EXECUTED, TRADE_ENRICHED))
    return schema_errors(trades, TRADE_CONTRACT_SCHEMA, enforce_formats).select(
        "event_id", "detail_type", "valid", "error_paths", "message"
    )


def quarantine_invalid_events(validated: DataFrame, as_of) -> DataFrame:
    """Rejected events (FAILED or ERROR) with payload, path and reason, stamped ``quarantined_at``."""
    return validated.where(F.col("validation").isin("FAILED", "ERROR")).select(
        "event_id", "event_time", "source", "detail_type", "detail", "validation", "path",
        F.col("error").alias("reason"),
        F.lit(as_of).cast("timestamp").alias("quarantined_at"),
    )


# Reference SQL (DuckDB) for the producer rule checks; the tests compare with it.
CHECK_TRADE_RULES_SQL = """
SELECT source_file, line_no, trade_id, e IS NULL AS valid, e AS error FROM (
  SELECT *, CASE
    WHEN NOT coalesce(starts_with(trade_id, 'TRD'), false) THEN 'trade_id must start with ''TRD'''
    WHEN NOT coalesce(quantity > 0 AND NOT isnan(quantity), false) THEN 'quantity must be positive'
    WHEN NOT coalesce(price > 0 AND NOT isnan(price), false) THEN 'price must be positive'
    WHEN NOT coalesce(direction IN ('BUY', 'SELL'), false) THEN 'direction must be BUY or SELL'
  END AS e FROM raw_trades)
"""

CHECK_CREDIT_RULES_SQL = """
SELECT application_id, submitted_at, e IS NULL AS valid, e AS error FROM (
  SELECT *, CASE
    WHEN NOT coalesce(decision IN ('APPROVED', 'REJECTED', 'REVIEW_REQUIRED'), false)
      THEN 'decision must be APPROVED, REJECTED, or REVIEW_REQUIRED'
    WHEN NOT coalesce(credit_score BETWEEN 300 AND 850, false) THEN 'credit_score must be between 300 and 850'
  END AS e FROM credit_decisions)
"""

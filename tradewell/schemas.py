"""Record types of the event system and the trade rule sets.

The tables carry these schemas; readers pass them explicitly so no job ever
infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRADES = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("trader_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

BUS_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("event_bus_name", T.StringType()),
        T.StructField("resources", T.ArrayType(T.StringType())),
    ]
)

CREDIT_DECISIONS = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("decision", T.StringType()),
        T.StructField("credit_limit", T.DecimalType(18, 2)),
        T.StructField("timestamp", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("instrument_code", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

TRADERS = T.StructType(
    [
        T.StructField("trader_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("authorization_level", T.IntegerType()),
        T.StructField("max_trade_limit", T.DecimalType(18, 4)),
    ]
)

INSTRUMENT_UPDATES = T.StructType(
    [T.StructField("update_id", T.LongType())] + list(INSTRUMENTS.fields)
)

MESSAGE_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(
            "records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("message_id", T.StringType()),
                        T.StructField("body", T.StringType()),
                        T.StructField("receive_count", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

DELIVERY_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("attempt_time", T.TimestampType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("error_code", T.StringType()),
    ]
)

PUBLISH_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("chunk_start", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

TRADE_STATE_WRITES = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("trade_epoch_ms", T.LongType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("trader_id", T.StringType()),
        T.StructField("processing_status", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

FILE_PUBLISHES = T.StructType(
    [
        T.StructField("publish_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

TABLES = {
    "raw_trades": RAW_TRADES,
    "bus_events": BUS_EVENTS,
    "credit_decisions": CREDIT_DECISIONS,
    "instruments": INSTRUMENTS,
    "traders": TRADERS,
    "instrument_updates": INSTRUMENT_UPDATES,
    "message_batches": MESSAGE_BATCHES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "publish_entries": PUBLISH_ENTRIES,
    "file_publishes": FILE_PUBLISHES,
    "trade_state_writes": TRADE_STATE_WRITES,
}

METADATA = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("industry", T.StringType()),
    ]
)

# Event sources and detail types used on the bus.
TRADING_SOURCE = "investment.trading"
CREDIT_SOURCE = "credit.assessment"
ENRICHMENT_SOURCE = "enrichment.trade"
TRADE_EXECUTED = "TradeExecuted"
TRADE_CANCELLED = "TradeCancelled"
CREDIT_DECISION_MADE = "CreditDecisionMade"
TRADE_ENRICHED = "TradeEnriched"

# Accepted trade directions and credit decisions.
DIRECTIONS = ["BUY", "SELL"]
DECISIONS = ["APPROVED", "REJECTED", "REVIEW_REQUIRED"]

# Instrument metadata defaults for a lookup miss or a null attribute.
METADATA_DEFAULTS = {"sector": "UNKNOWN", "currency": "USD", "exchange": "UNKNOWN"}

# Fields of the producers' record types (presence check).
TRADE_FIELDS_REQUIRED = ["trade_id", "instrument", "quantity", "price", "trader_id", "direction", "exchange"]
TRADE_FIELDS_OPTIONAL = ["timestamp", "correlation_id"]
CREDIT_FIELDS_REQUIRED = ["application_id", "customer_id", "credit_score", "decision", "credit_limit", "risk_category"]
CREDIT_FIELDS_OPTIONAL = ["timestamp", "correlation_id"]

# The validator's trade schema (JSON Schema subset).
VALIDATOR_TRADE_SCHEMA = {
    "type": "object",
    "required": ["trade_id", "instrument", "quantity", "price", "trader_id", "direction"],
    "properties": {
        "trade_id": {"type": "string", "pattern": "^TRD[0-9]{10}$"},
        "instrument": {"type": "string", "minLength": 1, "maxLength": 10},
        "quantity": {"type": "number", "minimum": 1},
        "price": {"type": "number", "minimum": 0.01},
        "trader_id": {"type": "string", "pattern": "^TRD[0-9]{3}$"},
        "direction": {"type": "string", "enum": ["BUY", "SELL"]},
        "exchange": {"type": "string"},
        "timestamp": {"type": "string", "format": "date-time"},
    },
}

# The published trade contract: the validator's rules plus a required
# timestamp, typed correlation ID and metadata, and no extra keys.
TRADE_CONTRACT_SCHEMA = {
    "type": "object",
    "required": ["trade_id", "instrument", "quantity", "price", "trader_id", "direction", "timestamp"],
    "properties": {
        **VALIDATOR_TRADE_SCHEMA["properties"],
        "correlation_id": {"type": "string", "format": "uuid"},
        "instrument_metadata": {
            "type": "object",
            "properties": {
                "sector": {"type": "string"},
                "currency": {"type": "string", "pattern": "^[A-Z]{3}$"},
                "exchange": {"type": "string"},
            },
        },
    },
    "additionalProperties": False,
}

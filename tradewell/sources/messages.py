"""Queue message batches: one row per message, each body parsed on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewell.functions import json as J

BODY = "__body"


def explode_messages(batches: DataFrame) -> DataFrame:
    """One row per element of ``records`` with its 0-based ``position`` and the parsed body object."""
    return batches.select(
        "batch_id", "received_at", F.posexplode("records").alias("position", "record")
    ).select(
        "batch_id", "received_at",
        F.col("position").cast("int").alias("position"),
        F.col("record.message_id").alias("message_id"),
        F.col("record.body").alias("body"),
        F.col("record.receive_count").alias("receive_count"),
    ).withColumn(BODY, J.object_or_null(J.parse("body")))


def decode_message_batches(batches: DataFrame) -> DataFrame:
    """Flat trade columns from each message; a body that is not a JSON object fills nothing."""
    b = F.col(BODY)
    return explode_messages(batches).select(
        "batch_id", "position", "message_id", "receive_count",
        b.isNotNull().alias("parsed"),
        J.string_field(b, "trade_id").alias("trade_id"),
        J.string_field(b, "instrument").alias("instrument"),
        J.number_field(b, "quantity").alias("quantity"),
        J.number_field(b, "price").alias("price"),
        J.string_field(b, "trader_id").alias("trader_id"),
        J.string_field(b, "direction").alias("direction"),
        J.string_field(b, "timestamp").alias("timestamp"),
    )

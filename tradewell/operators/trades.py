"""Typing and timing of landed trades.

Landed trade lines carry numbers as doubles and times as the text producers
sent.  These operators add the typed values the rest of the system works on,
flagging values that do not fit instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions.timestamps import iso_utc_text, parse_iso_utc, utc_date

# Decimal(18,4) holds magnitudes below 10^14.
PRICE_MAGNITUDE_LIMIT = 1e14
BIGINT_LOW = -9.223372036854775808e18
BIGINT_HIGH = 9.223372036854775808e18


def whole_quantity(q: Column) -> Column:
    """A bigint when the value is a whole number inside the bigint range, else null."""
    return F.when((q == F.floor(q)) & (q >= F.lit(BIGINT_LOW)) & (q < F.lit(BIGINT_HIGH)), q.cast("bigint"))


def decimal_price(p: Column) -> Column:
    """Decimal(18,4), rounded half-up, when the magnitude is below 10^14, else null."""
    return F.when(F.abs(p) < F.lit(PRICE_MAGNITUDE_LIMIT), p.try_cast("decimal(18,4)"))


def with_trade_time(trades: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` (UTC instant of the trade text) and ``trade_date`` (its UTC date)."""
    return trades.withColumn("event_time", parse_iso_utc(text_col)).withColumn("trade_date", utc_date("event_time"))


def derive_trade_date(trades: DataFrame) -> DataFrame:
    """Each landed trade with its UTC trade time and calendar trade date."""
    return with_trade_time(trades).select(
        "source_file", "line_no", "trade_id", "timestamp", "event_time", "trade_date"
    )


def apply_trade_types(raw: DataFrame) -> DataFrame:
    """Landed trades with typed quantity (bigint) and price (decimal(18,4)) and a ``corrupt`` flag.

    ``corrupt`` is true exactly when a non-null quantity or price did not fit its type.
    """
    q = whole_quantity(F.col("quantity"))
    p = decimal_price(F.col("price"))
    corrupt = (F.col("quantity").isNotNull() & q.isNull()) | (F.col("price").isNotNull() & p.isNull())
    return raw.select(
        "source_file", "line_no", "trade_id", "instrument",
        q.alias("quantity"), p.alias("price"),
        "trader_id", "direction", "exchange", "timestamp", "correlation_id",
        corrupt.alias("corrupt"),
    )


def normalize_trades(raw: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Typed quantity, price and UTC time, with ``cast_errors`` naming failed or lossy casts."""
    q = whole_quantity(F.col("quantity"))
    p = decimal_price(F.col("price"))
    t = parse_iso_utc("timestamp")
    errors = F.array_compact(
        F.array(
            F.when(F.col("quantity").isNotNull() & q.isNull(), F.lit("quantity")),
            F.when(
                F.col("price").isNotNull()
                & (p.isNull() | (F.abs(p.cast("double") - F.col("price")) > F.lit(tolerance))),
                F.lit("price"),
            ),
            F.when(F.col("timestamp").isNotNull() & t.isNull(), F.lit("timestamp")),
        )
    )
    return raw.select(
        "source_file", "line_no", "trade_id",
        q.alias("quantity"), p.alias("price"),
        t.alias("event_time"), iso_utc_text(t).alias("timestamp_utc"),
        errors.alias("cast_errors"),
    )

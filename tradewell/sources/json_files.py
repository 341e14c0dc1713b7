"""Read landed JSON-lines trade files with their declared fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions import json as J

#: Top-level keys of a trade and the JSON type each must have.
TRADE_FIELDS = {
    "trade_id": "string", "instrument": "string", "quantity": "number", "price": "number", "trader_id": "string",
    "direction": "string", "exchange": "string", "timestamp": "string", "correlation_id": "string",
}


def read_json_trades(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``; the schema is declared, never inferred.

    ``corrupt_record`` holds the whole line when it is not a JSON object, and then
    every field is null, or when a field has another JSON type, and then that
    field is null.  Absent keys and JSON nulls give null, other keys are ignored.
    """
    lines = spark.read.option("lineSep", "\n").schema("value string").text(path)
    row = lines.withColumn("trade", J.object_or_null(J.parse("value")))
    fields, fits = [], F.col("trade").isNotNull()
    for name, kind in TRADE_FIELDS.items():
        value = J.member(F.col("trade"), name)
        read = J.string_field if kind == "string" else J.number_field
        fields.append(F.when(J.kind(value) == kind, read(F.col("trade"), name)).alias(name))
        fits &= F.coalesce(J.kind(value).isin(kind, "null"), F.lit(True))
    return row.select(*fields, F.when(~fits, F.col("value")).alias("corrupt_record"))

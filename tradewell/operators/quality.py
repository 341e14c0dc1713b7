"""Data quality, profiling, schema discovery and delivery health.

Every report here is an aggregation with partial (map-side) combining; the
only per-group collections are sketches and percentile buffers, and
per-message work keeps at most three attempts per message and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewell.functions import json as J
from tradewell.functions.timestamps import utc_date, utc_hour_start
from tradewell.operators.analytics import _TRADE_DATES_SQL, rank_within
from tradewell.operators.percentiles import percentiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct values, text min/max, numeric min/max/mean/quartiles.

    Quartiles use linear interpolation between closest ranks.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    specs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.countDistinct(c).alias(f"d{i}")]
        is_text = isinstance(f.dataType, T.StringType)
        is_num = isinstance(f.dataType, _NUMERIC)
        if is_text:
            aggs += [F.min(c).alias(f"tmin{i}"), F.max(c).alias(f"tmax{i}")]
        if is_num:
            d = c.cast("double")
            aggs += [
                F.min(d).alias(f"nmin{i}"), F.max(d).alias(f"nmax{i}"), F.avg(d).alias(f"mean{i}"),
            ]
        specs.append((i, f, is_text, is_num))
    stats = df.agg(*aggs)
    text_null = F.lit(None).cast("string")
    num_null = F.lit(None).cast("double")
    rows = []
    for i, f, is_text, is_num in specs:
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"d{i}").alias("distinct_values"),
                (F.col(f"tmin{i}") if is_text else text_null).alias("min_text"),
                (F.col(f"tmax{i}") if is_text else text_null).alias("max_text"),
                (F.col(f"nmin{i}") if is_num else num_null).alias("num_min"),
                (F.col(f"nmax{i}") if is_num else num_null).alias("num_max"),
                (F.col(f"mean{i}") if is_num else num_null).alias("mean"),
            )
        )
    profile = stats.select(F.inline(F.array(*rows)))
    numbers = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("double").alias("value"))
               for _, f, _, is_num in specs if is_num]
    if not numbers:
        return profile.withColumns({c: num_null for c in ("q1", "median", "q3")})
    quartiles = percentiles(df.select(F.inline(F.array(*numbers))), ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return profile.join(quartiles, "column_name", "left").select(*profile.columns, "q1", "median", "q3")


NOT_NULL_RULES = ["trade_id", "instrument", "quantity", "price", "trader_id", "direction"]


def data_quality_report(trades: DataFrame, low: float = 0.0, high: float = 1_000_000.0) -> DataFrame:
    """Failed rows per rule (nulls, repeated trade IDs, price range) with a pass flag.

    One shuffle: rows are first combined per trade ID, which also yields the
    repeated-ID count, then summed.
    """
    p = F.col("price").cast("double")
    out_of_range = ~F.coalesce((p > F.lit(low)) & (p < F.lit(high)) & ~F.isnan(p), F.lit(False))
    per_id = trades.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in NOT_NULL_RULES if c != "trade_id"],
        F.count_if(out_of_range).alias("__range"),
    )
    totals = per_id.agg(
        F.sum("__n").alias("checked"),
        F.sum(F.when(F.col("trade_id").isNull(), F.col("__n")).otherwise(0)).alias("trade_id_not_null"),
        *[F.sum(f"__null_{c}").alias(f"{c}_not_null") for c in NOT_NULL_RULES if c != "trade_id"],
        F.sum(F.when(F.col("trade_id").isNotNull() & (F.col("__n") > 1), F.col("__n")).otherwise(0)).alias(
            "trade_id_unique"
        ),
        F.sum("__range").alias("price_in_range"),
    )
    names = [f"{c}_not_null" for c in NOT_NULL_RULES] + ["trade_id_unique", "price_in_range"]
    rows = [
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked_rows"),
                 F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failed_rows"))
        for n in names
    ]
    return totals.select(F.inline(F.array(*rows))).withColumn("passed", F.col("failed_rows") == 0)


MAX_FAILED_SHARE = 0.01


def failed_trade(low: float = 0.0, high: float = 1_000_000.0) -> Column:
    """Whether a landed trade lacks a required field or has a price outside ``low`` to ``high``, bounds excluded."""
    missing = F.lit(False)
    for name in NOT_NULL_RULES:
        missing |= F.col(name).isNull()
    p = F.col("price").cast("double")
    return missing | ~F.coalesce((p > low) & (p < high), F.lit(False))


def release_gate(summaries: DataFrame, max_failed_share: float = MAX_FAILED_SHARE) -> DataFrame:
    """Whether each trade date passes, from summaries with ``trade_count`` and ``failed_trades``; the null date never does."""
    days = summaries.groupBy("trade_date").agg(F.sum("trade_count").alias("trades"), F.sum("failed_trades").alias("failed_trades"))
    share = F.col("failed_trades") / F.col("trades")
    released = F.col("trade_date").isNotNull() & (share <= max_failed_share)
    return days.withColumns({"failed_share": share, "released": released})


def field_types(events: DataFrame) -> DataFrame:
    """One row per (event, top-level payload key) with the value's JSON type.

    Types: object, array, string, boolean, null, integer (no fraction or
    exponent in the text) and number.  Only payloads that are JSON objects
    without duplicate keys take part.
    """
    objects = events.withColumn("__v", J.object_or_null(J.parse("detail"))).where(F.col("__v").isNotNull())
    entries = objects.select("event_id", "event_time", "detail_type", "detail", F.explode(J.entries_of(F.col("__v"))))
    t = F.schema_of_variant(F.col("value"))
    raw = F.from_json(F.col("detail"), "map<string,string>")[F.col("key")]
    json_type = (
        F.when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "BIGINT", "integer")
        .when(t.rlike(r"^DECIMAL\([0-9]+,0\)$") & raw.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("number")
    )
    return entries.select("event_id", "event_time", "detail_type", F.col("key").alias("field"), json_type.alias("json_type"))


def object_payload_counts(events: DataFrame) -> DataFrame:
    objects = events.where(J.is_object(J.parse("detail")))
    return objects.groupBy("detail_type").agg(F.count(F.lit(1)).alias("payloads"))


def discover_event_schemas(events: DataFrame) -> DataFrame:
    """Per event type, payload field and JSON type: occurrences, and object payloads of that type."""
    seen = field_types(events).groupBy("detail_type", "field", "json_type").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return seen.join((object_payload_counts(events)), "detail_type", "inner").select(
        "detail_type", "field", "json_type", "occurrences", "payloads"
    )


def _type_sets(fields: DataFrame) -> DataFrame:
    return fields.groupBy("detail_type", "field").agg(
        F.array_sort(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type")))).alias("types")
    )


def detect_schema_drift(events: DataFrame, cut) -> DataFrame:
    """Fields added, removed or retyped between events before and after ``cut``.

    A type set holds at most seven JSON type names, so collecting it is bounded.
    """
    t = F.lit(cut).cast("timestamp")
    fields = field_types(events)
    before = _type_sets(fields.where(F.col("event_time") < t)).withColumnRenamed("types", "before_types")
    after = _type_sets(fields.where(F.col("event_time") >= t)).withColumnRenamed("types", "after_types")
    both = before.join(after, ["detail_type", "field"], "full_outer")
    empty = F.array().cast("array<string>")
    change = (
        F.when(F.col("before_types").isNull(), "added")
        .when(F.col("after_types").isNull(), "removed")
        .when(F.col("before_types") != F.col("after_types"), "retyped")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "detail_type", "field", "change",
            F.col("change").isin("removed", "retyped").alias("breaking"),
            F.coalesce("before_types", empty).alias("before_types"),
            F.coalesce("after_types", empty).alias("after_types"),
        )
    )


DEAD_LETTER_TARGET = "dead-letter"


def health_alarms(attempts: DataFrame, error_rate_limit: float = 0.01, p99_limit_ms: float = 100.0) -> DataFrame:
    """Per UTC hour: attempts, failures, error rate, exact p99 latency, dead letters and alarms."""
    timed = attempts.withColumn("window_start", utc_hour_start("attempt_time"))
    hourly = timed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("succeeded") == F.lit(False)).alias("failed"),
        F.count_if(F.col("target") == DEAD_LETTER_TARGET).alias("dead_letters"),
    )
    slowest = percentiles(timed, ["window_start"], "latency_ms", {"p99_latency_ms": 0.99}).withColumnRenamed("window_start", "__start")
    hourly = hourly.join(slowest, F.col("window_start").eqNullSafe(F.col("__start")), "left")
    return with_alarms(hourly, error_rate_limit, p99_limit_ms)


def with_alarms(hourly: DataFrame, error_rate_limit: float = 0.01, p99_limit_ms: float = 100.0) -> DataFrame:
    return hourly.withColumn("error_rate", F.col("failed") / F.col("attempts")).select(
        "window_start", "attempts", "failed", "error_rate", "p99_latency_ms", "dead_letters",
        (F.col("dead_letters") > 0).alias("dlq_alarm"),
        (F.col("error_rate") > F.lit(error_rate_limit)).alias("error_alarm"),
        F.coalesce(F.col("p99_latency_ms") > F.lit(p99_limit_ms), F.lit(False)).alias("latency_alarm"),
    )


MAX_RECEIVE_COUNT = 3


def classify_delivery_attempts(attempts: DataFrame, max_receive: int = MAX_RECEIVE_COUNT) -> DataFrame:
    """DELIVERED, RETRY or DEAD per message from its first ``max_receive`` attempts.

    The ``row_number() <= max_receive`` filter is planned as a per-task group
    limit, so only a few rows per message cross the shuffle.
    """
    first = rank_within(attempts, ["message_id"], [F.col("attempt_time"), F.col("attempt_id")], max_receive, "__rank")
    decided = first.groupBy("message_id").agg(
        F.count(F.lit(1)).cast("int").alias("considered"),
        F.bool_or(F.coalesce(F.col("succeeded"), F.lit(False))).alias("__ok"),
        F.min_by("target", "__rank").alias("target"),
    )
    totals = attempts.groupBy("message_id").agg(F.count(F.lit(1)).alias("attempts"))
    status = (
        F.when(F.col("__ok"), "DELIVERED").when(F.col("considered") >= max_receive, "DEAD").otherwise("RETRY")
    )
    return decided.join(totals, "message_id").select("message_id", status.alias("status"), "attempts", "considered", "target")


def latency_percentiles(attempts: DataFrame) -> DataFrame:
    """Per target and UTC day: attempts, measured, and the p50, p95 and p99 latency."""
    keyed = attempts.withColumn("attempt_date", utc_date("attempt_time"))
    keys = ["target", "attempt_date"]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.count("latency_ms").alias("measured"))
    found = percentiles(keyed, keys, "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    found = found.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = F.col("target").eqNullSafe(F.col("__target")) & F.col("attempt_date").eqNullSafe(F.col("__attempt_date"))
    return counts.join(found, same, "left").select(*keys, "attempts", "measured", "p50_ms", "p95_ms", "p99_ms")


# Reference SQL (DuckDB) for delivery health and attempt classification.
HEALTH_ALARMS_SQL = """
SELECT window_start, attempts, failed, failed / attempts AS error_rate, p99_latency_ms, dead_letters,
  dead_letters > 0 AS dlq_alarm, failed / attempts > 0.01 AS error_alarm,
  coalesce(p99_latency_ms > 100, false) AS latency_alarm
FROM (
  SELECT date_trunc('hour', timezone('UTC', attempt_time)) AS window_start, COUNT(*) AS attempts,
    COUNT(*) FILTER (WHERE succeeded = false) AS failed,
    quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
    COUNT(*) FILTER (WHERE target = 'dead-letter') AS dead_letters
  FROM delivery_attempts GROUP BY 1)
"""

CLASSIFY_DELIVERY_ATTEMPTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY attempt_time, attempt_id) AS rn,
    COUNT(*) OVER (PARTITION BY message_id) AS total
  FROM delivery_attempts)
SELECT message_id,
  CASE WHEN bool_or(coalesce(succeeded, false)) THEN 'DELIVERED' WHEN COUNT(*) >= 3 THEN 'DEAD' ELSE 'RETRY' END AS status,
  MAX(total) AS attempts, CAST(COUNT(*) AS INTEGER) AS considered, arg_min(target, rn) AS target
FROM ranked WHERE rn <= 3 GROUP BY message_id
"""

LATENCY_PERCENTILES_SQL = """
SELECT target, CAST(timezone('UTC', attempt_time) AS DATE) AS attempt_date, COUNT(*) AS attempts, COUNT(latency_ms) AS measured,
  quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM delivery_attempts GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the release of trade dates.
RELEASE_GATE_SQL = _TRADE_DATES_SQL + """, checked AS (
  SELECT trade_date, trade_id IS NULL OR instrument IS NULL OR quantity IS NULL OR trader_id IS NULL OR direction IS NULL
    OR NOT coalesce(price > 0 AND price < 1000000, false) AS failed FROM dated)
SELECT trade_date, COUNT(*) AS trades, COUNT(*) FILTER (WHERE failed) AS failed_trades, AVG(failed::INTEGER) AS failed_share,
  trade_date IS NOT NULL AND COUNT(*) FILTER (WHERE failed) / COUNT(*) <= 0.01 AS released
FROM checked GROUP BY trade_date
"""

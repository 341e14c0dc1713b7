"""Reference data as it was at a given time.

Each put of an instrument is a version, in force until the code's next one.  A
trade needs the version in force at its own time, which is a join on the code and
a range of time.  To keep that an ordinary hash join, time is cut into periods:
each version is listed in every period it reaches into, and a trade only meets
the versions of its code in its own period.  A busy instrument's trades thus
spread over all periods, and no task needs all versions of a code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewell.functions.timestamps import MICROS_PER_DAY
from tradewell.operators.analytics import _TRADE_DATES_SQL
from tradewell.operators.enrichment import metadata_struct

ATTRIBUTES = ["sector", "currency", "exchange", "market_cap", "industry"]
PERIOD_DAYS = 7


def _period(time: Column, days: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(days * MICROS_PER_DAY))


def instrument_versions(instruments: DataFrame, updates: DataFrame) -> DataFrame:
    """``code``, ``valid_from`` and the attributes of every version, one for each code and time.

    Of versions with equal times the one with the greatest ``update_id`` counts, and
    any update before the row of ``instruments``.
    """
    held = instruments.withColumn("update_id", F.lit(None).cast("bigint"))
    every = held.select("instrument_code", "last_updated", "update_id", *ATTRIBUTES).unionByName(
        updates.select("instrument_code", "last_updated", "update_id", *ATTRIBUTES))
    # As the order of a struct, so that a null update_id still counts, as the least.
    latest = F.max_by(F.struct(*ATTRIBUTES), F.struct("update_id"))
    return every.groupBy(F.col("instrument_code").alias("code"), F.col("last_updated").alias("valid_from")).agg(
        latest.alias("v")).select("code", "valid_from", "v.*")


def versions_by_period(versions: DataFrame, last: int, days: int = PERIOD_DAYS) -> DataFrame:
    """The versions of each code in every ``period`` up to ``last`` + 1, with ``valid_to``, null for an open end.

    A code's last version in a period carries over into the following ones, up to the
    next that has versions of its own.
    """
    starts = versions.withColumn("period", _period(F.col("valid_from"), days))
    columns = starts.drop("code", "period").columns
    carried = starts.groupBy("code", "period").agg(F.max_by(F.struct(*columns), "valid_from").alias("v"))
    following = F.lead("period").over(Window.partitionBy("code").orderBy("period"))
    until = F.coalesce(following, F.lit(last + 1))
    carried = carried.withColumn("until", until).select(
        "code", "v.*", F.explode(F.sequence(F.col("period") + 1, F.col("until"))).alias("period"))
    within = Window.partitionBy("code", "period").orderBy("valid_from")
    return starts.unionByName(carried).withColumn("valid_to", F.lead("valid_from").over(within))


def enrich_as_of(trades: DataFrame, instruments: DataFrame, updates: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Every trade with the instrument attributes in force at its ``event_time``; the row count never changes.

    Codes match exactly.  Without a version, or without a time, ``valid_from`` is null
    and the attributes have their defaults.
    """
    versions = instrument_versions(instruments, updates)
    # Trades after the last version of all share one period, so the list of periods ends.
    last = versions.agg(F.max(_period(F.col("valid_from"), days))).first()[0] or 0
    ref = versions_by_period(versions, last, days)
    ref = ref.select(*(F.col(c).alias(f"__{c}") for c in ref.columns))
    period = F.least(_period(F.col("event_time"), days), F.lit(last + 1))
    time = F.col("event_time")
    in_force = (time >= F.col("__valid_from")) & (F.col("__valid_to").isNull() | (time < F.col("__valid_to")))
    joined = trades.join(ref, (F.col("instrument") == F.col("__code")) & (period == F.col("__period")) & in_force, "left")
    meta = metadata_struct(*(F.col(f"__{c}") for c in ATTRIBUTES))
    return joined.select("source_file", "line_no", "trade_id", "instrument", "event_time", F.col("__valid_from").alias("valid_from"),
                         meta.alias("m")).select(
        "source_file", "line_no", "trade_id", "instrument", "event_time", "valid_from", "m.sector", "m.currency",
        F.col("m.exchange").alias("instrument_exchange"), "m.market_cap", "m.industry")


# Reference SQL (DuckDB) for the attributes at trade time.
ENRICH_AS_OF_SQL = _TRADE_DATES_SQL + """, versions AS (
  SELECT instrument_code, last_updated, sector, currency, exchange, market_cap, industry, -1 AS put FROM instruments
  UNION ALL SELECT instrument_code, last_updated, sector, currency, exchange, market_cap, industry, update_id FROM instrument_updates
), single AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY instrument_code, last_updated ORDER BY put DESC) = 1)
SELECT t.source_file, t.line_no, t.trade_id, t.instrument, t.event_time, v.last_updated AS valid_from,
  coalesce(v.sector, 'UNKNOWN') AS sector, coalesce(v.currency, 'USD') AS currency,
  coalesce(v.exchange, 'UNKNOWN') AS instrument_exchange, v.market_cap, v.industry
FROM timed t ASOF LEFT JOIN single v ON t.instrument = v.instrument_code AND t.event_time >= v.last_updated
"""

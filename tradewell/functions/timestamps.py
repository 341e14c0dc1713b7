"""Time helpers that give the same answer whatever the session time zone is.

Trade times arrive as ISO 8601 text.  Accepted forms: a date, ``T`` or one
space, a time with an optional fraction, then ``Z``, ``+hh:mm``/``-hh:mm`` or
nothing (meaning UTC).  Anything else, including impossible dates, is null.
Dates, hours and ISO text are derived from epoch microseconds so that the
session time zone never shifts a trade into another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO 8601 shape; the cast below rejects impossible dates and times.
ISO_8601_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text: Column | str) -> Column:
    """ISO 8601 text to a timestamp (an instant), null for anything else.

    Text without a zone is read as UTC by appending ``Z`` before the cast, so
    the session time zone plays no part.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_8601_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def iso_utc_text(ts: Column | str, zone_suffix: str = "Z") -> Column:
    """``YYYY-MM-DDThh:mm:ss.ffffff`` in UTC followed by ``zone_suffix``."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(of_day / F.lit(1_000_000))
    frac = of_day - secs * F.lit(1_000_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs / 60) % 60),
        F.lit(":"),
        two(secs % 60),
        F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
        F.lit(zone_suffix),
    )
    return F.when(micros.isNotNull(), text)


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC to a timestamp."""
    return F.timestamp_millis(_col(ms))

"""Row-set comparison of a Spark result with a DuckDB result, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "raw_trades", "bus_events", "credit_decisions", "instruments", "traders", "instrument_updates",
    "message_batches", "delivery_attempts", "publish_entries", "file_publishes", "trade_state_writes",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_tol=1e-6):
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=lambda r: repr(_key(r)))
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)

"""Files laid out for lookups: the bucketed event log, and trades sorted by trader."""

from __future__ import annotations

import random

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from tradewell.sources import trader_layout

ENVELOPE = "source string, detail_type string, detail string, event_bus_name string, resources array<string>"


def _envelopes(spark, numbers):
    rows = [("desk", "TradeExecuted" if n % 3 else None, f'{{"n":{n}}}', "bus", [f"r{n}"]) for n in numbers]
    return spark.createDataFrame(rows, ENVELOPE)


def test_lookup_by_trader_reads_few_files(spark, scratch):
    rng = random.Random(4)
    rows = [(f"T{n}", "busy" if n % 3 == 0 else f"trader {rng.randint(0, 99):02d}", rng.randint(0, 10**6), n)
            for n in range(6000)]
    rows.append(("T-none", None, 5, -1))
    trades = spark.createDataFrame(rows, "trade_id string, trader_id string, trade_epoch_ms long, quantity long")
    path = f"{scratch}/by-trader"
    trader_layout.write_by_trader(trades, path, files=12)
    for trader, since in (("busy", 900_000), ("trader 07", None), ("nobody", None)):
        got = {r["trade_id"] for r in trader_layout.trades_of(spark, path, trader, since).collect()}
        assert got == {t for t, who, ms, _ in rows if who == trader and ms >= (since or 0)}
    wanted = ds.field("trader_id") == "trader 07"
    files = list(ds.dataset(path, format="parquet").get_fragments())
    read = [f for f in files if f.split_by_row_group(wanted)]
    assert len(files) == 12 and len(read) <= 2
    ranges = trader_layout.file_ranges(spark, path)
    assert ranges.agg(F.sum("trades")).first()[0] == len(rows)
    assert ranges.where("first_trader <= 'trader 07' and last_trader >= 'trader 07'").count() == len(read)

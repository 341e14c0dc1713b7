"""A second copy of the processed trades, laid out for questions about one trader.

The store is keyed by instrument, so one trader's trades lie in all of its files.
Here trades are sorted by trader and time across files: a lookup skips every file
and row group whose range of traders doesn't hold the one asked for, and a busy
trader spreads over several files by time.  Bloom filters on the trade ID let a
search for a single trade skip files too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = ["trader_id", "trade_epoch_ms"]


def write_by_trader(trades: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``trades`` to the new folder ``path``, in ``files`` files (by default one per shuffle partition)."""
    n = files or int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = trades.repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER)
    ordered.write.option("parquet.bloom.filter.enabled#trade_id", "true").parquet(path)


def trades_of(spark: SparkSession, path: str, trader_id: str, since_ms: int | None = None) -> DataFrame:
    """One trader's trades, optionally only those at or after ``since_ms``."""
    found = spark.read.parquet(path).where(F.col("trader_id") == trader_id)
    return found if since_ms is None else found.where(F.col("trade_epoch_ms") >= since_ms)


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The traders and trades of each file, which shows what a lookup has to read."""
    rows = spark.read.parquet(path).select("trader_id", F.col("_metadata.file_name").alias("file"))
    return rows.groupBy("file").agg(
        F.min("trader_id").alias("first_trader"), F.max("trader_id").alias("last_trader"), F.count("*").alias("trades"))

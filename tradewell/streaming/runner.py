"""Starting streaming queries and landing tables as stream inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradewell.functions.timestamps import utc_date


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process every file that has arrived since the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def land_by_date(df: DataFrame, path: str, time_col: str) -> None:
    """Write ``df`` under ``path`` partitioned by the UTC date of ``time_col`` (``land_date``)."""
    out = df.withColumn("land_date", utc_date(time_col))
    out.repartitionByRange("land_date", time_col).write.mode("append").partitionBy("land_date").parquet(path)


def replay_in_order(table: DataFrame, path: str, time_col: str, run: Callable[[], StreamingQuery | None],
                    days: int = 28) -> StreamingQuery | None:
    """Land ``table`` under ``path`` a stretch of time after another, and let ``run`` read each; returns its last query.

    So a long archive is read in batches of bounded size, whose rows never fall behind a
    watermark, and every run but the first resumes from its checkpoint.
    """
    time = F.col(time_col)
    start, query = table.agg(F.min(time)).first()[0], None
    if start is None:
        land_by_date(table, path, time_col)
        return run()
    while start is not None:
        end = start + dt.timedelta(days=days)
        land_by_date(table.where((time >= start) & (time < end)), path, time_col)
        query = run()
        start = table.where(time >= end).agg(F.min(time)).first()[0]
    return query


def read_landed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream over files landed by ``land_by_date``, with the table's own columns."""
    full = T.StructType(list(schema.fields) + [T.StructField("land_date", T.DateType())])
    reader = spark.readStream.schema(full)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).drop("land_date")


def final_watermark(query: StreamingQuery):
    """The event-time watermark the query reached, as a timestamp literal column (or None)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    for p in reversed(query.recentProgress or []):
        mark = mark or (p.get("eventTime") or {}).get("watermark")
    return F.lit(mark).cast("timestamp") if mark else None

"""Landing raw records as files laid out by domain and arrival date, and pruned reads.

Files land under ``domain=<d>/year=<yyyy>/month=<mm>/day=<dd>`` by the UTC
date of arrival.  Rows are range-partitioned on (year, month, day, arrival)
before the write, so each task writes a contiguous slice of days and a busy
day is split across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewell.functions.timestamps import utc_date

PARTITION_COLUMNS = ["year", "month", "day"]


def with_arrival_partitions(df: DataFrame, arrival_col: str) -> DataFrame:
    d = utc_date(arrival_col)
    return df.withColumns(
        {
            "year": F.date_format(d, "yyyy"),
            "month": F.date_format(d, "MM"),
            "day": F.date_format(d, "dd"),
        }
    )


def land(df: DataFrame, path: str, arrival_col: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet under ``path/year=/month=/day=`` of its arrival date."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = with_arrival_partitions(df, arrival_col)
    out.repartitionByRange(n, *PARTITION_COLUMNS, arrival_col).write.mode("append").partitionBy(
        *PARTITION_COLUMNS
    ).parquet(path)


def landed_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS])


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Landed files with their partition columns as integers (``month=02`` reads as 2)."""
    return spark.read.schema(landed_schema(schema)).option("basePath", path).parquet(path)


def manifest(spark: SparkSession, path: str, schema: T.StructType, domain: str) -> DataFrame:
    """Rows per landed (year, month, day); reads no data columns, only partition values."""
    return (
        read_landed(spark, path, schema)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(domain).alias("domain"), *PARTITION_COLUMNS, "rows")
    )


def scan_pruned_partitions(spark: SparkSession, path: str, schema: T.StructType, year: int, month: int,
                           day: int | None = None) -> DataFrame:
    """Rows of one arrival month (or day), reading only the matching partitions."""
    cond = (F.col("year") == year) & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    return read_landed(spark, path, schema).where(cond).select(*schema.fieldNames())

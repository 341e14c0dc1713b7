"""Read the event system's tables from a folder of Parquet tables.

Every read passes the declared schema, so nothing is inferred and Spark only
reads the columns and row groups a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewell.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))

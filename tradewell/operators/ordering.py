"""Numbering rows in order within groups, without sending a group to one task.

A window ``row_number()`` over ``partitionBy(group)`` moves every row of a
group into a single task, which fails when one group holds a large share of
the data.  ``number_within`` instead range-partitions on (group, order), so a
hot group spreads over many tasks, and writes the sorted partitions to the shared
folder once.  Counting and numbering both read that copy: partition boundaries
are sampled, so a second shuffle could deal the rows out differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewell.workspace import new_location

_PART = "__part"
_ROW = "__row"


def number_within(df: DataFrame, group: list[str], order: list[str], out: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... in ``order`` (ascending) within each ``group``.

    Rows that tie on ``group`` and ``order`` take consecutive numbers in an
    unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    path = new_location(spark, "numbered")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy(_PART, *group).agg(F.min(_ROW).alias("__start"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    offsets = offsets.select(F.col(_PART).alias("__p"), *(F.col(g).alias(f"__g{i}") for i, g in enumerate(group)),
                             "__start", "__offset")
    same = F.col(_PART) == F.col("__p")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"__g{i}"))
    number = (F.col("__offset") + F.col(_ROW) - F.col("__start") + 1).cast("bigint")
    return ranged.join(offsets, same).select(*df.columns, number.alias(out))

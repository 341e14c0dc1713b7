"""Exact percentiles within groups of any size, by selection instead of sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewell.operators.ordering import number_within
from tradewell.workspace import new_location

#: How far from a wanted percentile, as a share of the group, its two cuts are placed.
MARGIN = 0.001


def percentiles(df: DataFrame, group: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """``group`` and one column for each of ``shares``: its percentile of the non-null values.

    A sketch places a cut on both sides of each percentile. The values at and
    between the cuts are counted exactly, which tells where the wanted ranks are,
    and only the few values between those cuts are put in order, across tasks. An
    error of the sketch can make that part larger but not the result wrong.

    A percentile is interpolated between the two nearest ranks.  Groups without a
    value are absent.
    """
    spark = df.sparkSession

    def written(few: DataFrame) -> DataFrame:
        """``few``, computed once: a sketch may place its cuts elsewhere the next time."""
        path = new_location(spark, "percentiles")
        few.write.parquet(path)
        return spark.read.schema(few.schema).parquet(path)

    keys = [f"__by{i}" for i in range(len(group))]
    values = df.select(*(F.col(g).alias(k) for g, k in zip(group, keys)), F.col(value).cast("double").alias("__v"))
    values = values.where("__v is not null")

    def beside(small: DataFrame) -> DataFrame:
        """Each value with the rows of ``small`` for its group."""
        same = F.lit(True)
        for k in keys:
            small = small.withColumnRenamed(k, f"{k}_of")
            same &= F.col(k).eqNullSafe(F.col(f"{k}_of"))
        return values.join(small, same)

    near = sorted({min(max(p + m, 0.0), 1.0) for p in shares.values() for m in (-MARGIN, MARGIN)})
    cuts = values.groupBy(*keys).agg(F.percentile_approx("__v", near).alias("__cuts"))
    # Even cells lie between two cuts; odd ones hold a single value, so that a common value is never sorted.
    cell = sum((F.col("__v") >= F.col("__cuts")[i]).cast("int") + (F.col("__v") > F.col("__cuts")[i]).cast("int")
               for i in range(len(near)))
    cells = beside(cuts).groupBy(*keys, cell.alias("__cell")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__low"), F.max("__v").alias("__high"))
    whole = Window.partitionBy(*keys)
    cells = cells.withColumns({"__last": F.sum("__n").over(whole.orderBy("__cell")), "__size": F.sum("__n").over(whole)})

    at = {name: F.lit(share) * (F.col("__size") - 1) + 1 for name, share in shares.items()}
    wanted = F.lit(False)
    for rank in at.values():
        wanted |= (F.floor(rank) <= F.col("__last")) & (F.ceil(rank) > F.col("__last") - F.col("__n"))
    cells = written(cells.where(wanted).withColumn("__before", F.col("__last") - F.col("__n")))

    single = F.col("__low") == F.col("__high")
    points = cells.where(single).select(*keys, "__size", F.col("__before") + 1, "__last", F.col("__low"))
    mixed = cells.where(~single)
    if not mixed.isEmpty():
        inside = beside(mixed.drop("__cell", "__n", "__last")).where(F.col("__v").between(F.col("__low"), F.col("__high")))
        inside = written(inside.select(*keys, "__size", "__before", "__v"))
        rank = F.col("__before") + F.col("__rank")
        ordered = number_within(inside, [*keys, "__before"], ["__v"], "__rank")
        points = points.union(ordered.select(*keys, "__size", rank, rank, "__v"))
    points = points.toDF(*keys, "__size", "__first", "__last", "__v")

    def interpolated(rank):
        part = rank - F.floor(rank)
        weight = (F.when(F.floor(rank).between(F.col("__first"), F.col("__last")), 1 - part).otherwise(0.0)
                  + F.when((F.floor(rank) + 1).between(F.col("__first"), F.col("__last")), part).otherwise(0.0))
        return F.sum(F.when(weight > 0, weight * F.col("__v")))

    found = points.groupBy(*keys).agg(*(interpolated(rank).alias(name) for name, rank in at.items()))
    return found.withColumnsRenamed(dict(zip(keys, group)))

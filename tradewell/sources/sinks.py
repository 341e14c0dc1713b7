"""Writers for summary tables: partitioned Parquet and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned_parquet(df: DataFrame, path: str, partition_cols: list[str], dynamic: bool = False) -> None:
    """Overwrite ``path`` partitioned by ``partition_cols``.

    With ``dynamic`` only the partitions present in ``df`` are replaced and
    the others stay; otherwise the whole output is replaced.  Rows are
    clustered by the partition columns first so each partition gets few files.
    """
    mode = "dynamic" if dynamic else "static"
    (
        df.repartition(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def register_table(df: DataFrame, name: str, path: str, partition_cols: list[str]) -> None:
    """Register the Parquet files at ``path`` as catalog table ``name`` (an external table).

    An earlier external registration of the same name is replaced; dropping an
    external table never removes its files.  A managed table of that name is
    left alone and an error is raised instead.
    """
    spark = df.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise RuntimeError(f"{name} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) "
        f"LOCATION '{path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {name}")

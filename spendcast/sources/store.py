"""Writing and reading the stored tables: year-partitioned features, results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir


def write_partitions(df: DataFrame, path: str, partition_col: str,
                     fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .format(fmt).save(path))


def read_partitions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back; smaller than a checkpoint."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)

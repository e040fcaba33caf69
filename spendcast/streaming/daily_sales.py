"""Daily sales totals kept current while order lines arrive as a stream.

Each micro-batch adds up its lines by day and order and writes the sums to a folder
of its own number, so that a batch that runs again after a stop replaces its first try.
The daily table is the sum over these folders: a late line revises its day whenever it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources import tables


def keep_daily_sums(lines: DataFrame, sums: str, progress: str) -> None:
    """Take in all ``lines`` (a stream) that have arrived since the last run with the same ``progress`` folder."""
    def add(batch: DataFrame, number: int) -> None:
        (tables.valid_lines(batch).groupBy("purchase_date", "order_id")
         .agg(F.sum("sales_amount").alias("total_sales"), F.count("*").alias("n_lines"))
         .write.mode("overwrite").parquet(f"{sums}/batch={number}"))

    query = lines.writeStream.foreachBatch(add).option("checkpointLocation", progress).trigger(availableNow=True).start()
    query.awaitTermination()


def daily_totals(spark: SparkSession, sums: str) -> DataFrame:
    """Sales, lines and distinct orders of each day so far."""
    return (spark.read.parquet(sums).groupBy("purchase_date", "order_id")
            .agg(F.sum("total_sales").alias("total_sales"), F.sum("n_lines").alias("n_lines"))
            .groupBy("purchase_date").agg(F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
                                          F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_orders")))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the order-line table, read as a stream of files."""
    sums, progress = work_dir(spark, "daily_sums"), work_dir(spark, "daily_progress")
    # a pattern, since a stream's plain path has to be a folder and the table may be a single file
    lines = (spark.readStream.schema(tables.PURCHASE_SCHEMA).option("maxFilesPerTrigger", 100)
             .parquet(tables.table_path(data_dir, "purchases*")))
    keep_daily_sums(lines, sums, progress)
    return daily_totals(spark, sums)

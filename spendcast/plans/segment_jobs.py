"""Jobs that split customers into segments of like buying behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import transforms as tr
from ..operators import features as feat
from ..operators import segments
from ..session import work_dir
from ..sources import store
from .common import labelled


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled features, written once since k-means reads them often; ``total`` is the spend in money.

    K-means draws its first centres by the rows' places, so these follow from the customers' ids.
    """
    path = work_dir(spark, "segment_features")
    rows = labelled(spark, data_dir).withColumn("total", F.col("total_sales"))
    store.write_table(rows.repartition("contact_id").sortWithinPartitions("contact_id"), path)
    return spark.read.parquet(path)


def elbow_curve(spark: SparkSession, data_dir: str, most: int = 15) -> DataFrame:
    """Within-cluster sum of squares for 1 to ``most`` segments, from the written assignment of each."""
    points = tr.log_transform(stored_features(spark, data_dir), feat.FEATURES).select("contact_id", *feat.FEATURES)
    path = work_dir(spark, "segment_assignments")
    store.write_table(segments.assign_each(points, feat.FEATURES, range(1, most + 1)), path)
    return segments.within_squares(spark.read.parquet(path), feat.FEATURES)


def segmented(rows: DataFrame) -> DataFrame:
    """``contact_id``, ``cluster`` (1 spends most on average) and ``segment`` of each customer."""
    found = segments.assign(tr.log_transform(rows, feat.FEATURES), feat.FEATURES, 2).select(
        "contact_id", "total", F.col("cluster").alias("found"))
    ranked = found.groupBy("found").agg(F.struct(F.avg("total"), F.count("*")).alias("rank"))
    top = ranked.agg(F.max_by("found", "rank").alias("top"))  # one row
    cluster = F.when(F.col("found") == F.col("top"), 1).otherwise(2)
    return found.crossJoin(F.broadcast(top)).select(
        "contact_id", cluster.alias("cluster"), F.when(cluster == 1, "best").otherwise("other").alias("segment"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two segments of customers; the one that spends more is the best."""
    return segmented(stored_features(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean features and mean next-year spend of each segment."""
    rows = stored_features(spark, data_dir)
    return rows.join(segmented(rows), "contact_id").groupBy("cluster", "segment").agg(
        F.count("*").alias("n"),
        *(F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in [*feat.FEATURES, feat.LABEL]))

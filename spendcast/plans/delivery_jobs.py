"""Jobs that check landed order lines and take in delivered ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery
from ..operators import features as feat
from ..session import work_dir
from ..sources import store, tables


def validate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per missing field, and accepted ones; both kinds are written to one table, apart by ``accepted``."""
    path = work_dir(spark, "validated_purchases")
    checked = delivery.null_reasons(tables.read_purchases(spark, data_dir))
    store.write_partitions(checked.withColumn("accepted", F.size("reasons") == 0), path, "accepted")
    stored = spark.read.schema(checked.schema.add("accepted", "boolean")).parquet(path)
    names = [f"null_{c}" for c in tables.BUSINESS_COLUMNS]
    counts = stored.agg(F.count_if("accepted").alias("accepted"),
                        *(F.count_if(F.array_contains("reasons", n)).alias(n) for n in names))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(n).alias("reason"), F.col(n).alias("n_rows")) for n in ["accepted", *names]))))


def ingest_purchase_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered lines with their types; the others are in the quarantine part of the written table."""
    path = work_dir(spark, "delivered_lines")
    parsed = delivery.parse_lines(tables.read_table(spark, data_dir, "purchase_drops"))
    store.write_partitions(parsed.withColumn("quarantined", F.col("reason").isNotNull()), path, "quarantined")
    stored = spark.read.schema(parsed.schema.add("quarantined", "boolean")).parquet(path)
    return stored.where("NOT quarantined").select("file_name", "line_no", *tables.BUSINESS_COLUMNS, "received_at")


def merge_delivery(spark: SparkSession, table: str, delivered: DataFrame) -> DataFrame:
    """Append to the order-line table at ``table`` the delivered lines that it lacks; returns those.

    A run that stopped before it appended can be repeated, and one that ended adds nothing again.
    """
    added = work_dir(spark, "added_lines")
    store.write_table(delivery.new_lines(spark.read.parquet(table), delivered), added)
    lines = spark.read.parquet(added)
    store.write_table(lines, table, "append")
    return lines


def merge_purchase_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the order-line table with each delivered line added once."""
    table = work_dir(spark, "purchases")
    store.write_table(tables.read_purchases(spark, data_dir), table)
    merge_delivery(spark, table, ingest_purchase_drops(spark, data_dir))
    return spark.read.parquet(table).select(*tables.BUSINESS_COLUMNS, "loaded_at")


def refresh_years(features: str, purchases: DataFrame, added: DataFrame) -> list[int]:
    """Recompute the stored yearly ``features`` for the years of the kept ``added`` lines; returns these years."""
    years = sorted(r[0] for r in tables.kept_lines(added).select(F.year("purchase_date")).distinct().collect())
    for year in years:
        lines = tables.kept_lines(purchases).where(tables.in_years("purchase_date", year))
        store.write_partitions(feat.yearly_customer_features(lines), features, "year")
    return years


def refresh_feature_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly customer features after a delivery; only the years that it touches are computed again."""
    features, table = work_dir(spark, "yearly_customer_features"), work_dir(spark, "purchases")
    before = tables.read_purchases(spark, data_dir)
    store.write_partitions(feat.yearly_customer_features(tables.kept_lines(before)), features, "year")
    store.write_table(before, table)
    added = merge_delivery(spark, table, ingest_purchase_drops(spark, data_dir))
    refresh_years(features, spark.read.parquet(table), added)
    return store.read_partitions(spark, features).select("year", "contact_id", *feat.FEATURES)

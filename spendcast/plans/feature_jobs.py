"""Jobs that build, label, scale and select per-customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohorts
from ..operators import features as feat
from ..sources import tables
from .common import kept, labelled, retained


def labelled_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir, 2012)


def retained_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return retained(spark, data_dir, 2012)


def onetime_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.onetime_cohort(feat.customer_features(kept(spark, data_dir), 2012))


def recent_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.recent_cohort(feat.customer_features(kept(spark, data_dir), 2012))


def cohort_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    k = kept(spark, data_dir)
    return cohorts.cohort_tags(k, feat.customer_features(k, 2012), 2012)


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = cohorts.request_ids(tables.read_table(spark, data_dir, "revenue_requests"))
    return cohorts.select_cohort(labelled(spark, data_dir, 2012), ids)


def yearly_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every year, written partitioned by year and read back."""
    from ..session import work_dir
    from ..sources.store import read_partitions, write_partitions

    path = work_dir(spark, "yearly_customer_features")
    write_partitions(feat.yearly_customer_features(kept(spark, data_dir)), path, "year")
    stored = read_partitions(spark, path)
    return stored.select("year", "contact_id", *feat.FEATURES)

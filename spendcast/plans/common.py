"""Shared inputs of the jobs: the cleaned lines and the labelled feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..sources import store, tables


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.valid_lines(tables.read_purchases(spark, data_dir))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.kept_lines(tables.read_purchases(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    return feat.labelled_customer_features(kept(spark, data_dir), year)


def labelled_double(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    return feat.as_double(labelled(spark, data_dir, year), feat.FEATURES + [feat.LABEL])


def retained(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    return feat.retained_customer_features(kept(spark, data_dir), year)


def scaled_years(spark: SparkSession, data_dir: str, train_year: int = 2012):
    """(scaler, scaled training-year rows with label, scaled next-year rows).

    The scaler divides the four ensemble features by their sample sd over
    the training year; the next year is scaled with the same numbers.
    The training year is stored, as the scaler and every fit read it.
    """
    from ..operators.scaling import fit_scaler

    k = kept(spark, data_dir)
    lab = store.written(feat.labelled_customer_features(k, train_year), "labelled_features")
    scaler = fit_scaler(lab, feat.ENSEMBLE_FEATURES)
    train = scaler.transform(lab.select("contact_id", *feat.ENSEMBLE_FEATURES,
                                        F.col(feat.LABEL).cast("double").alias(feat.LABEL)))
    nxt = feat.customer_features(k, train_year + 1).select("contact_id", *feat.ENSEMBLE_FEATURES)
    return scaler, train, scaler.transform(nxt)

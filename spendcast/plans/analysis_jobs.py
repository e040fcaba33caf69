"""Jobs that transform, profile and describe the labelled customer features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import transforms as tr
from ..operators import distributions as dist
from ..operators import features as feat
from ..operators import profiling as prof
from ..session import work_dir
from ..sources import store, tables
from .common import kept, labelled, labelled_double, retained, valid

ALL_COLUMNS = feat.FEATURES + [feat.LABEL]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_double(spark, data_dir)
    r = lab.agg(*[F.avg(c).alias(f"m_{c}") for c in feat.FEATURES],
                *[F.stddev_samp(c).alias(f"s_{c}") for c in feat.FEATURES]).first()
    stats = {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in feat.FEATURES}
    return tr.standardize(lab, stats).select("contact_id", *feat.FEATURES)


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    return tr.log_transform(lab, ALL_COLUMNS).select("contact_id", *ALL_COLUMNS)


def inverse_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.inverse_log_transform(log_features(spark, data_dir), ALL_COLUMNS)


def box_cox_label(spark: SparkSession, data_dir: str, lam: float = 0.5) -> DataFrame:
    rows = retained(spark, data_dir).where(F.col(feat.LABEL) > 0)
    y = F.col(feat.LABEL).cast("double")
    return (rows.select("contact_id", y.alias("y"))
            .withColumn("z", tr.box_cox(F.col("y"), lam))
            .withColumn("back", tr.inverse_box_cox(F.col("z"), lam)))


DEFAULT_POWERS = {c: 0.5 for c in feat.FEATURES}
POWER_SHIFTS = {"days_since_last_purchase": 1.0, "active_days": 1.0}


def power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = retained(spark, data_dir)
    out = tr.power_features(rows, DEFAULT_POWERS, POWER_SHIFTS)
    return out.select("contact_id", *feat.FEATURES,
                      F.col(feat.LABEL).cast("double").alias(feat.LABEL))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histograms(labelled_double(spark, data_dir), {c: 100 for c in ALL_COLUMNS})


LADDER = {"y": lambda y: y, "ln": F.log, "pow_0.5": lambda y: F.pow(y, 0.5),
          "pow_0.3": lambda y: F.pow(y, 0.3), "pow_-0.5": lambda y: F.pow(y, -0.5),
          "pow_-1.5": lambda y: F.pow(y, -1.5)}


def transform_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = retained(spark, data_dir).where(F.col(feat.LABEL) > 0)
    y = F.col(feat.LABEL).cast("double")
    wide = rows.select(*[f(y).alias(name) for name, f in LADDER.items()])
    return prof.histograms(wide, None, list(LADDER), name="transform")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.pair_density(labelled_double(spark, data_dir), ALL_COLUMNS, 20)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(labelled_double(spark, data_dir), ALL_COLUMNS)


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    corr = prof.correlation_matrix(labelled_double(spark, data_dir), feat.FEATURES)
    return prof.correlated_features(spark, corr, 0.75)


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.near_zero_variance(labelled_double(spark, data_dir), feat.FEATURES)


def skew_by_log_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.skew_by_log_shift(labelled_double(spark, data_dir), ALL_COLUMNS)


def skew_by_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.skew_by_power(labelled_double(spark, data_dir), ALL_COLUMNS)


def log_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """x = ln y for retained customers' positive next-year spend."""
    rows = retained(spark, data_dir).where(F.col(feat.LABEL) > 0)
    return rows.select("contact_id", F.log(F.col(feat.LABEL).cast("double")).alias("x"))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of log spend; its 200 bootstrap replicates are written beside it."""
    x = log_spend(spark, data_dir).cache()
    store.write_table(dist.bootstrap_shape(x, "contact_id", "x", 200),
                      work_dir(spark, "distribution_shape_bootstrap"))
    return dist.distribution_shape(x, "x")


def fit_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    out = dist.fit_normal(log_spend(spark, data_dir), "x")
    return out.select(F.col("n").cast("bigint"), "mean", "sd", "se_mean", "se_sd", "loglik",
                      "aic", "bic")


def fit_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.fit_weibull(log_spend(spark, data_dir).cache(), "x")


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.fit_diagnostics(log_spend(spark, data_dir).cache(), "x")


APPROX_PROBS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_column_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most 1/accuracy of n) with exact n, min, max."""
    v = valid(spark, data_dir)
    spend = v.groupBy("contact_id").agg(F.sum("sales_amount").alias("spend"))
    pieces = []
    for name, frame in (("sales_amount", v), ("quantity", v), ("spend", spend)):
        x = F.col(name).cast("double")
        one = frame.agg(F.percentile_approx(x, APPROX_PROBS, accuracy).alias("qs"),
                        F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"))
        pieces.append(one.select(
            F.lit(name).alias("column"),
            F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PROBS]).alias("p"),
                                   F.col("qs").alias("value"))).alias("z"),
            F.col("n").cast("bigint").alias("n"), "min", "max")
            .select("column", F.col("z.p").alias("p"), F.col("z.value").alias("value"),
                    "n", "min", "max"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.evaluation import error_metrics as metrics

    lab = labelled_double(spark, data_dir)
    return metrics(lab.select(F.col(feat.LABEL).alias("actual"),
                              F.col("total_sales").alias("fit")))

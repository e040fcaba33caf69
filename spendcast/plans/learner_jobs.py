"""Jobs that tune, fit and compare learners of next-year spend: least squares, adaptive splines, boosted trees."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import transforms as tr
from ..operators import features as feat
from ..operators import learners, sampling
from ..operators.evaluation import error_metrics
from ..session import work_dir
from ..sources import store
from .common import labelled_double, scaled_years
from .segment_jobs import segmented, stored_features

FOUR = feat.ENSEMBLE_FEATURES
LABEL = feat.LABEL
KEY = "contact_id"
#: Used where a job fits without tuning first; splines then choose their own size.
DEFAULT_SETTINGS = {"linear": "all features", "splines": "", "boosting": "trees=100, depth=2"}


def keep(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    store.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def tuned(spark: SparkSession, rows: DataFrame, features: list[str], base: str,
          models=learners.LEARNERS) -> tuple[DataFrame, dict[str, str]]:
    """(scores of every setting on every fold, best setting per model); the folds and scores are kept in ``base``."""
    folds = keep(sampling.cv_folds(rows, LABEL), f"{base}/folds")
    dealt = learners.with_folds(rows, folds, repeats=5).checkpoint()
    scores = keep(learners.cross_validated(spark, dealt, features, LABEL, models=models), f"{base}/scores")
    return scores, {r.model: r.setting for r in learners.best_settings(scores).collect()}


def write_models(spark: SparkSession, fitted: dict, settings: dict[str, str], path: str) -> None:
    rows = [(model, settings[model], json.dumps(asdict(fit), default=lambda array: array.tolist()))
            for (model, _), fit in fitted.items()]
    store.write_table(spark.createDataFrame(rows, "model STRING, setting STRING, parameters STRING"), path)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every setting of the three learners on 10 folds, 5 times over.

    The table of folds and the best setting of each learner, fitted on all rows, are written to the work folder.
    """
    base = work_dir(spark, "cross_validate")
    _, train, _ = scaled_years(spark, data_dir)
    train = train.checkpoint()
    scores, best = tuned(spark, train, FOUR, base)
    write_models(spark, learners.fit_groups(train, FOUR, LABEL, best), best, f"{base}/models")
    return scores


def compare_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of each learner's errors over the folds, at its best setting."""
    scores = cross_validate(spark, data_dir)
    chosen = scores.join(F.broadcast(learners.best_settings(scores)), ["model", "setting"])
    return resample_summary(chosen)


def resample_summary(scores: DataFrame) -> DataFrame:
    long = scores.unpivot("model", ["rmse", "rsquared"], "metric", "v")
    at = F.percentile("v", F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    return long.groupBy("model", "metric").agg(F.min("v").alias("min"), at.alias("q"), F.avg("v").alias("mean"),
                                               F.max("v").alias("max")).select(
        "model", "metric", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean",
        F.col("q")[2].alias("q3"), "max")


def predictions(rows: DataFrame, fitted: dict, model: str) -> DataFrame:
    return rows.select(KEY, F.col(LABEL).alias("actual"), fitted[model, 1].predict().alias("fit"))


def adaptive_splines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year spend as fitted by adaptive splines on the scaled features, beside the actual spend."""
    _, train, _ = scaled_years(spark, data_dir)
    train = train.checkpoint()
    return predictions(train, learners.fit_groups(train, FOUR, LABEL, {"splines": ""}), "splines")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year spend as fitted by boosted trees beside the actual spend; folds choose their number and depth."""
    _, train, _ = scaled_years(spark, data_dir)
    train = train.checkpoint()
    _, best = tuned(spark, train, FOUR, work_dir(spark, "boosted_trees"), ["boosting"])
    return predictions(train, learners.fit_groups(train, FOUR, LABEL, best), "boosting")


def importance_table(spark: SparkSession, fitted: dict) -> DataFrame:
    """Each model's importance of each feature, with ranks from 1; ties go by name."""
    rows = []
    for (model, _), fit in fitted.items():
        ranked = sorted(fit.importance.items(), key=lambda item: (-item[1], item[0]))
        rows += [(model, f, float(v), rank) for rank, (f, v) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "model STRING, feature STRING, importance DOUBLE, rank INT")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the five features matters to each learner: absolute t, fall of the cross-validation score, gain."""
    rows = labelled_double(spark, data_dir).checkpoint()
    return importance_table(spark, learners.fit_groups(rows, feat.FEATURES, LABEL, DEFAULT_SETTINGS))


def segment_errors(rows: DataFrame, features: list[str], segments: list[str]) -> DataFrame:
    """Hold-out error in money per segment and learner; features and label are on the scale ln(x + 1).

    Each segment is split in the same way, and all are fitted in the same passes over their training sides.
    """
    splits = [sampling.stratified_split(rows.where(F.col("segment") == s), LABEL) for s in segments]
    split = splits[0]
    for more in splits[1:]:
        split = split.union(more)
    number = sum((F.when(F.col("segment") == s, i).otherwise(0) for i, s in enumerate(segments, 1)), F.lit(0))
    rows = rows.withColumn("number", number).join(split.select(KEY, "in_train"), KEY).checkpoint()
    fitted = learners.fit_groups(rows.where("in_train"), features, LABEL, DEFAULT_SETTINGS, "number", len(segments))
    held, scored = rows.where("NOT in_train"), None
    for (model, i), fit in fitted.items():
        part = held.where(F.col("number") == i).select(
            "segment", F.lit(model).alias("model"), F.expm1(LABEL).alias("actual"), F.expm1(fit.predict()).alias("fit"))
        scored = part if scored is None else scored.union(part)
    return error_metrics(scored, ["segment", "model"]).select("segment", "model", "n", "rmse", "diff", "diff_perc")


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error in money of the three learners, each trained on the customers of one segment."""
    stored = stored_features(spark, data_dir)
    logs = tr.log_transform(stored, [*feat.FEATURES, LABEL]).join(segmented(stored).select(KEY, "segment"), KEY)
    return segment_errors(logs.dropna(subset=[*feat.FEATURES, LABEL]), feat.FEATURES, ["best", "other"])

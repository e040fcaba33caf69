"""Training, evaluating, saving and serving the four-member revenue model."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts
from ..operators import features as feat
from ..operators import regression as reg
from ..operators import sampling, serving
from ..operators.ensemble import MEMBERS, EnsembleModel, blend, fit_ensemble, optimal_weights, residual_products
from ..operators.evaluation import error_metrics, goodness_of_fit
from ..operators.fracpoly import fit_fracpoly
from ..operators.knn import knn_predict
from ..operators.splines import fit_splines
from ..session import shared_dir, work_dir
from ..sources import results, store, tables
from .common import kept, labelled_double, retained, scaled_years

FOUR = feat.ENSEMBLE_FEATURES
LABEL = feat.LABEL
KEY = "contact_id"
MODELS = MEMBERS + ["blend"]


#: Raise it when the way a model is trained changes; older models are then trained anew.
MODEL_VERSION = 3


def data_tag(spark: SparkSession, data_dir: str) -> str:
    """Names the order lines of ``data_dir`` by what they hold, whatever the folder or row order."""
    mark = F.pmod(F.xxhash64("*"), F.lit(1 << 31))
    row = spark.read.parquet(f"{data_dir.rstrip('/')}/purchases.parquet").agg(F.count("*"), F.sum(mark)).first()
    return hashlib.md5(repr((MODEL_VERSION, *row)).encode()).hexdigest()[:16]


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on the order lines of ``data_dir`` is kept in the shared folder."""
    return f"{shared_dir(spark)}/spendcast/models/{data_tag(spark, data_dir)}"


def results_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_dir(spark)}/spendcast/results/{data_tag(spark, data_dir)}"


def _long_fits(fits: DataFrame) -> DataFrame:
    """(model, contact_id, actual, fit) for each member and the blend."""
    # the blend's own prediction is the ``fit`` column of the scored rows
    pairs = F.array(*[F.struct(F.lit(m).alias("model"),
                               F.col("fit" if m == "blend" else m).cast("double").alias("fit"))
                      for m in MODELS])
    return (fits.select(KEY, "actual", F.explode(pairs).alias("p"))
            .select("p.model", KEY, "actual", "p.fit"))


@dataclass
class Experiment:
    scaler: object
    train_all: DataFrame      # scaled 2012 rows with label
    scaled_next: DataFrame    # scaled 2013 rows
    influence: DataFrame
    kept_rows: DataFrame
    split: DataFrame
    holdout_model: EnsembleModel
    test_predictions: DataFrame   # model, contact_id, actual, fit
    holdout: DataFrame            # metrics per model on test rows
    final_model: EnsembleModel


def run_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Influence removal, seeded split, hold-out test, and refit on all kept rows."""
    scaler, train_all, nxt = scaled_years(spark, data_dir)
    infl = store.written(reg.remove_influential(train_all, FOUR, LABEL), "influence")
    kept_rows = store.written(train_all.join(infl.where("kept").select(KEY), KEY), "kept_rows")
    split = store.written(sampling.stratified_split(kept_rows, LABEL), "split")
    tr = kept_rows.join(split.where("in_train").select(KEY), KEY)
    te = kept_rows.join(split.where(~F.col("in_train")).select(KEY), KEY)
    hmodel, _ = fit_ensemble(tr, scaler, FOUR, LABEL)
    test_fits = (hmodel.score_scaled(te.drop(LABEL))
                 .join(te.select(KEY, F.col(LABEL).alias("actual")), KEY))
    test_pred = store.written(_long_fits(test_fits), "test_predictions")
    holdout = error_metrics(test_pred, ["model"])
    fmodel, _ = fit_ensemble(kept_rows, scaler, FOUR, LABEL)
    return Experiment(scaler, train_all, nxt, infl, kept_rows, split, hmodel, test_pred,
                      holdout, fmodel)


def cohort_metrics(spark: SparkSession, data_dir: str, exp: Experiment) -> DataFrame:
    """In-sample error per cohort: the final model predicts the very rows that it was fitted on."""
    k = kept(spark, data_dir)
    tags = cohorts.cohort_tags(k, feat.customer_features(k, 2012, "f"), 2012)
    rows = exp.kept_rows
    fits = exp.final_model.score_scaled(rows.drop(LABEL)).join(rows.select(KEY, F.col(LABEL).alias("actual")), KEY)
    return (error_metrics(_long_fits(fits).join(tags, KEY), ["model", "cohort"])
            .select("model", "cohort", "n", F.lit(True).alias("in_sample"), "rmse", "diff",
                    "diff_perc"))


def experiment_records(spark: SparkSession, data_dir: str, exp: Experiment) -> DataFrame:
    test = results.records_from_metrics(exp.holdout, "revenue ensemble, hold-out", "test", False)
    coh = results.records_from_metrics(cohort_metrics(spark, data_dir, exp),
                                       "revenue ensemble, refit on kept rows", None, True)
    return test.unionByName(coh)


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[EnsembleModel, Experiment]:
    exp = run_experiment(spark, data_dir)
    path = model_dir(spark, data_dir)
    # the records first, as a saved model says that both are there
    results.write_records(experiment_records(spark, data_dir, exp), results_dir(spark, data_dir))
    exp.final_model.save(spark, path)
    return EnsembleModel.load(spark, path), exp


def saved_model(spark: SparkSession, data_dir: str) -> EnsembleModel:
    """The saved model of ``data_dir``, training and saving it first if absent."""
    path = model_dir(spark, data_dir)
    try:
        return EnsembleModel.load(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        model, _ = train_and_save(spark, data_dir)
        return model


def train_revenue_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = train_and_save(spark, data_dir)
    return spark.createDataFrame(list(zip(MEMBERS, [float(w) for w in model.weights])),
                                 "member STRING, weight DOUBLE")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = run_experiment(spark, data_dir)
    store.write_table(exp.test_predictions, work_dir(spark, "holdout_predictions"))
    return exp.holdout.select("model", "n", "mse", "rmse", "diff", "diff_perc")


def cohort_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_metrics(spark, data_dir, run_experiment(spark, data_dir))


def result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds this experiment's records to the shared table, in place of older ones of its models, and reads all of it."""
    path = results_dir(spark, data_dir)
    results.write_records(experiment_records(spark, data_dir, run_experiment(spark, data_dir)), path)
    return results.read_records(spark, path)


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    saved_model(spark, data_dir)
    return results.results_report(results.read_records(spark, results_dir(spark, data_dir)))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the next year's customers before saving the model and after loading it in a new session."""
    exp = run_experiment(spark, data_dir)
    path = work_dir(spark, "model_roundtrip")
    store.write_table(exp.scaled_next, f"{path}/customers")
    exp.final_model.save(spark, f"{path}/model")
    before = exp.final_model.score_scaled(spark.read.parquet(f"{path}/customers"))
    fresh = spark.newSession()
    after = EnsembleModel.load(fresh, f"{path}/model").score_scaled(fresh.read.parquet(f"{path}/customers"))
    store.write_table(after.select(KEY, F.col("fit").alias("fit_after")), f"{path}/scores")
    return before.select(KEY, F.col("fit").alias("fit_before")).join(spark.read.parquet(f"{path}/scores"), KEY, "full")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "revenue_requests")


def backtest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    _, train, _ = scaled_years(spark, data_dir)
    ids = cohorts.request_ids(_requests(spark, data_dir), "test")
    rows, unknown, totals = serving.backtest(model, train, ids)
    base = work_dir(spark, "backtest_revenue")
    rows = rows.checkpoint()
    store.write_table(unknown, f"{base}/unknown_ids")
    store.write_table(totals, f"{base}/totals")
    return rows


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    nxt = feat.customer_features(kept(spark, data_dir), 2013)
    ids = cohorts.request_ids(_requests(spark, data_dir), "predict")
    rows, unknown, totals = serving.forecast(model, nxt, ids)
    base = work_dir(spark, "forecast_revenue")
    rows = rows.checkpoint()
    store.write_table(unknown, f"{base}/unknown_ids")
    store.write_table(totals, f"{base}/totals")
    return rows


def serve_requests(spark: SparkSession, requests: DataFrame, model: EnsembleModel,
                   scaled_train: DataFrame, features_next: DataFrame) -> DataFrame:
    """One row per (batch, distinct trimmed id) with known, actual and fit.

    Each distinct id is scored once per mode, however many calls name it,
    and the scores are joined back to the calls.
    """
    calls = (requests.select("batch_id", "mode", tables.clean_ids(F.col("contact_id")).alias(KEY))
             .where(F.col(KEY).isNotNull()).distinct())
    test_ids = calls.where(F.col("mode") == "test").select(KEY).distinct()
    pred_ids = calls.where(F.col("mode") == "predict").select(KEY).distinct()
    test_rows, _, _ = serving.backtest(model, scaled_train, test_ids)
    pred_rows, _, _ = serving.forecast(model, features_next, pred_ids)
    scored = (test_rows.withColumn("mode", F.lit("test"))
              .unionByName(pred_rows.withColumn("mode", F.lit("predict"))
                           .withColumn("actual", F.lit(None).cast("double"))))
    out = calls.join(scored, [KEY, "mode"], "left")
    return out.select("batch_id", KEY, "mode", F.col("fit").isNotNull().alias("known"),
                      "actual", "fit")


def serve_revenue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    _, train, _ = scaled_years(spark, data_dir)
    nxt = feat.customer_features(kept(spark, data_dir), 2013)
    out = serve_requests(spark, _requests(spark, data_dir), model, train, nxt)
    path = work_dir(spark, "serve_revenue_requests")
    store.write_partitions(out, f"{path}/answers", "batch_id")
    store.write_table(out.where(~F.col("known")).select("batch_id", KEY), f"{path}/unknown_ids")
    return store.read_partitions(spark, f"{path}/answers").select(
        F.col("batch_id").cast("bigint"), KEY, "mode", "known", "actual", "fit")


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, nxt = scaled_years(spark, data_dir)
    return knn_predict(train, nxt, FOUR, LABEL)


def knn_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _ = scaled_years(spark, data_dir)
    fits = knn_predict(train, train, FOUR, LABEL, exclude_self=True)
    return fits.join(train.select(KEY, F.col(LABEL).alias("actual")), KEY).select(KEY, "actual", "fit")


def spline_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _ = scaled_years(spark, data_dir)
    train = train.checkpoint()
    fit = fit_splines(train, FOUR, LABEL)
    return train.select(KEY, fit.predict().alias("fit"))


def model_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance, R-squared and AIC of the linear, the spline and the log-link model, each on the rows of its own job."""
    _, train, _ = scaled_years(spark, data_dir)
    train = train.checkpoint()
    buyers = feat.as_double(retained(spark, data_dir), feat.FEATURES + [LABEL]).where(F.col(LABEL) > 0).checkpoint()
    linear, spline = reg.fit_ols(train, FOUR, LABEL), fit_splines(train, FOUR, LABEL)
    log_link = reg.fit_log_link(buyers, feat.FEATURES, LABEL)
    out = None
    for name, rows, fit, used in (("linear", train, linear.predict(), linear.keep), ("spline", train, spline.predict(), spline.keep),
                                  ("log_link", buyers, log_link.mu(), log_link.keep)):
        row = goodness_of_fit(rows.select(F.col(LABEL).alias("actual"), fit.alias("fit")), int(sum(used)))
        row = row.select(F.lit(name).alias("model"), "*")
        out = row if out is None else out.union(row)
    return out


def fractional_polynomials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen fractional-polynomial terms of next-year spend on the four
    scaled features: one row per term with its power, whether it is the
    repeated-power term x^p ln x, the shift that made the feature positive,
    and its coefficient (null when aliased). The intercept comes first."""
    _, train, _ = scaled_years(spark, data_dir)
    fit = fit_fracpoly(train.checkpoint(), FOUR, LABEL)
    beta = iter(None if b != b else float(b) for b in fit.beta)
    rows = [("(intercept)", 0, None, False, 0.0, next(beta))]
    for f in fit.features:
        ps = fit.powers[f]
        for i, p in enumerate(ps):
            rows.append((f, i + 1, float(p), i == 1 and ps[1] == ps[0], float(fit.shifts[f]),
                         next(beta)))
    return spark.createDataFrame(rows, "feature STRING, term INT, power DOUBLE, "
                                       "times_log BOOLEAN, shift DOUBLE, coefficient DOUBLE")


STAND_IN_WEIGHTS = (1.0, 0.5, 0.75, 0.5)


def stand_in_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with four simple member predictions: this year's spend,
    twice it, the mean label, and the kNN leave-one-out fit."""
    lab = labelled_double(spark, data_dir)
    loo = knn_leave_one_out(spark, data_dir).select(KEY, F.col("fit").alias("knn"))
    mean = lab.agg(F.avg(LABEL).alias("_mean"))
    return (lab.crossJoin(F.broadcast(mean))  # one-row scalar
            .join(loo, KEY, "left")
            .select(KEY, F.col(LABEL).alias("actual"), F.col("total_sales").alias("linear"),
                    (2 * F.col("total_sales")).alias("fracpoly"), F.col("_mean").alias("spline"),
                    "knn"))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stand_in_members(spark, data_dir)
    return m.select(KEY, blend([F.col(c) for c in MEMBERS], STAND_IN_WEIGHTS).alias("fit"))


def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stand_in_members(spark, data_dir).checkpoint()
    c, n = residual_products(m, MEMBERS)
    w = optimal_weights(c)
    a = w / w.sum()
    rmse = float((a @ c @ a / n) ** 0.5)
    return spark.createDataFrame([(name, float(v), rmse) for name, v in zip(MEMBERS, w)],
                                 "member STRING, weight DOUBLE, rmse DOUBLE")

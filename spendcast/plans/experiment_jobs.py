"""Whole experiments: learners compared from tuning to stored results, and a log-link model of transformed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import transforms as tr
from ..operators import cohorts, learners, sampling
from ..operators import features as feat
from ..operators import regression as reg
from ..operators.evaluation import error_metrics
from ..session import work_dir
from ..sources import results
from .analysis_jobs import POWER_SHIFTS
from .common import kept, labelled_double, retained
from .ensemble_jobs import results_dir
from .learner_jobs import KEY, LABEL, tuned
from .regression_jobs import BOX_TIDWELL_FITS, drop_least_certain_rows


def all_fits(rows: DataFrame, fitted: dict) -> DataFrame:
    """(model, contact_id, actual, fit) of every model for every row."""
    fits = [F.struct(F.lit(f"compared {model}").alias("model"), fit.predict().alias("fit"))
            for (model, _), fit in fitted.items()]
    return rows.select(KEY, F.col(LABEL).alias("actual"), F.explode(F.array(*fits)).alias("p")).select(
        "p.model", KEY, "actual", "p.fit")


def learner_comparison_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three learners on the five unscaled features, from tuning to results.

    Folds of the training side choose each learner's setting. Its error is reported
    for the held-out customers and, after a fit on all, for the December and the
    one-time buyers. The records join the shared result table.
    """
    rows = labelled_double(spark, data_dir).checkpoint()
    split = sampling.stratified_split(rows, LABEL).select(KEY, "in_train")
    rows = rows.join(split, KEY).checkpoint()
    train = rows.where("in_train").drop("in_train")
    _, best = tuned(spark, train, feat.FEATURES, work_dir(spark, "learner_comparison"))
    held = all_fits(rows.where("NOT in_train"), learners.fit_groups(train, feat.FEATURES, LABEL, best))
    k = kept(spark, data_dir)
    tags = cohorts.cohort_tags(k, feat.customer_features(k, 2012), 2012)
    again = all_fits(rows, learners.fit_groups(rows, feat.FEATURES, LABEL, best)).join(tags, KEY)
    description = "learners compared on unscaled features"
    records = results.records_from_metrics(error_metrics(held, ["model"]), description, "test", False).unionByName(
        results.records_from_metrics(error_metrics(again, ["model", "cohort"]), description, None, True)).checkpoint()
    results.write_records(records, results_dir(spark, data_dir))
    return records


def transformed_glm_experiment(spark: SparkSession, data_dir: str, lam: float = 0.5, width: float = 10.0) -> DataFrame:
    """A log-link model of transformed spend on powered features, tested on held-out returning customers.

    The label is Box-Cox transformed and each feature raised to the power that suits
    it best; influential customers go; a seeded split holds out a fifth. Errors are in
    money, over all held-out customers and without those of the least certain fit;
    ``covered`` is the share whose spend lies within ``width`` standard errors.
    """
    rows = retained(spark, data_dir).where(F.col(LABEL) > 0).withColumn("_z", tr.box_cox(F.col(LABEL), lam)).checkpoint()
    shifted = rows.withColumns({c: F.col(c) + F.lit(s) for c, s in POWER_SHIFTS.items()})
    powers = {}
    for names in BOX_TIDWELL_FITS.values():
        powers |= reg.box_tidwell(shifted, names, F.col("_z"))[0]
    # a power without bound only singles out the largest customer
    powers = {c: min(max(p, -2.0), 2.0) for c, p in powers.items()}
    powered = tr.power_features(rows, powers, POWER_SHIFTS).dropna(subset=feat.FEATURES).checkpoint()
    flags = reg.remove_influential(powered, feat.FEATURES, "_z")
    powered = powered.join(flags.where("kept").select(KEY), KEY).checkpoint()
    split = sampling.stratified_split(powered, "_z").select(KEY, "in_train")
    powered = powered.join(split, KEY).checkpoint()
    fit = reg.fit_log_link(powered.where("in_train"), feat.FEATURES, "_z")
    mu, se = fit.mu(), fit.se_fit()
    tested = powered.where("NOT in_train").select(
        KEY, F.col(LABEL).cast("double").alias("actual"), se.alias("se"), tr.inverse_box_cox(mu, lam).alias("fit"),
        tr.inverse_box_cox(F.greatest(mu - F.lit(width) * se, F.lit(-1.0 / lam)), lam).alias("lower"),
        tr.inverse_box_cox(mu + F.lit(width) * se, lam).alias("upper")).checkpoint()
    both = tested.withColumn("rows", F.lit("all")).union(
        drop_least_certain_rows(tested).withColumn("rows", F.lit("without the least certain")))
    covered = both.groupBy("rows").agg(F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("covered"))
    errors = error_metrics(both, ["rows"])
    record = results.records_from_metrics(
        errors.where("rows = 'all'").withColumn("model", F.lit("transformed log link")), "log-link model of transformed spend",
        "test", False)
    results.write_records(record, results_dir(spark, data_dir))
    return errors.join(covered, "rows").select("rows", "n", "rmse", "diff", "diff_perc", "covered")

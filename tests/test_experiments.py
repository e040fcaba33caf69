"""Experiments share one table of results; summaries and roundtrips hold on the smallest tables."""

import os

import numpy as np
import pytest

from spendcast.plans import ensemble_jobs, experiment_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_two_experiments_are_read_back_from_one_table(spark, folder):
    first = experiment_jobs.transformed_glm_experiment(spark, folder).toPandas().set_index("rows")
    assert first.n["without the least certain"] < first.n["all"] and first.covered.between(0, 1).all()
    both = ensemble_jobs.result_records(spark, folder).toPandas()
    assert not both.duplicated(["model", "cohort"]).any()
    assert np.isclose(both.set_index("model").rmse["transformed log link"], first.rmse["all"])
    assert set(both[both.cohort == "test"].model) == {"transformed log link", *ensemble_jobs.MODELS}
    again = ensemble_jobs.result_records(spark, folder).toPandas()
    assert len(again) == len(both)


def test_cohort_fits_are_in_sample(spark, folder):
    """In-sample nearest neighbours include the customer, so they miss by less than when they leave it out."""
    exp = ensemble_jobs.run_experiment(spark, folder)
    rows = exp.kept_rows.toPandas().set_index("contact_id").nexty_total_sales
    inside = exp.final_model.score_scaled(exp.kept_rows).toPandas().set_index("contact_id").knn
    outside = exp.final_model.score_scaled(exp.kept_rows, loo=True).toPandas().set_index("contact_id").knn
    assert ((inside - rows) ** 2).mean() < ((outside - rows) ** 2).mean()
    metrics = ensemble_jobs.cohort_metrics(spark, folder, exp).toPandas()
    tags = ensemble_jobs.cohorts.cohort_tags(
        ensemble_jobs.kept(spark, folder), ensemble_jobs.feat.customer_features(ensemble_jobs.kept(spark, folder), 2012), 2012)
    onetime = [r.contact_id for r in tags.where("cohort = 'onetime'").collect() if r.contact_id in rows.index]
    found = metrics[(metrics.model == "knn") & (metrics.cohort == "onetime")]
    assert np.isclose(found.rmse.item(), np.sqrt(((inside - rows)[onetime] ** 2).mean()))


def test_a_model_scores_alike_in_a_new_session(spark, folder):
    scores = ensemble_jobs.model_roundtrip(spark, folder).toPandas()
    assert len(scores) and np.array_equal(scores.fit_before, scores.fit_after, equal_nan=True)

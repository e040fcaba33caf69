"""Cross-validation, adaptive splines and boosted trees against plain NumPy fits on made-up rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendcast.functions.linalg import Gram
from spendcast.operators import boosting, learners
from spendcast.operators.adaptive_splines import HingeBasis, fit_adaptive_splines, quantile_cuts
from spendcast.operators.sampling import cv_folds
from spendcast.plans import learner_jobs

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table():
    """Spend has a kink in ``a`` at 5 and an interaction of ``a`` and ``b``; ``c`` is noise."""
    draw = np.random.default_rng(5)
    x = pd.DataFrame({f: np.round(draw.uniform(0, 10, 600), 2) for f in FEATURES})
    y = 3 * np.maximum(x.a - 5, 0) + 4 * (x.a > 5) * (x.b > 5) + draw.normal(0, 0.3, 600)
    return x.assign(contact_id=[f"{i:03d}" for i in range(600)], nexty_total_sales=y)


@pytest.fixture(scope="module")
def dealt(spark, table):
    rows = spark.createDataFrame(table)
    return learners.with_folds(rows, cv_folds(rows, "nexty_total_sales", folds=5, repeats=2), repeats=2).checkpoint()


@pytest.fixture(scope="module")
def scores(spark, dealt):
    return learners.cross_validated(spark, dealt, FEATURES, "nexty_total_sales", repeats=2, folds=5).toPandas()


def gram_of(x: np.ndarray, y: np.ndarray) -> Gram:
    return Gram(x.T @ x, x.T @ y, float(y @ y), len(y), float(len(y)))


def test_each_customer_is_in_one_fold_a_repeat(scores, dealt):
    assert scores.groupby(["model", "setting", "repeat"]).n_test.sum().eq(600).all()
    assert set(scores.groupby(["model", "setting"]).size()) == {10}
    sizes = dealt.groupBy("fold_1").count().toPandas()["count"]
    assert sizes.max() - sizes.min() <= 4  # one for each of the four strata


def test_least_squares_scores_equal_refits_without_the_fold(scores, dealt):
    rows = dealt.toPandas()
    x, y = np.column_stack([np.ones(600), rows[FEATURES]]), rows.nexty_total_sales.to_numpy()
    for r in scores[scores.model == "linear"].itertuples():
        held = (rows[f"fold_{r.repeat}"] == r.fold).to_numpy()
        fit = x[held] @ np.linalg.lstsq(x[~held], y[~held], rcond=None)[0]
        assert np.isclose(r.rmse, np.sqrt(np.mean((fit - y[held]) ** 2)), rtol=1e-8)
        assert np.isclose(r.rsquared, np.corrcoef(fit, y[held])[0, 1] ** 2, rtol=1e-7)


def test_tree_scores_equal_refits_without_the_fold(spark, scores, dealt):
    cuts = quantile_cuts(dealt, FEATURES, learners.BINS)
    train = boosting.cells(dealt.where("fold_2 <> 3"), cuts, "nexty_total_sales").toPandas()
    model = boosting.fit_boosted_trees(train, cuts, 50, 2)
    held = dealt.where("fold_2 = 3").select("nexty_total_sales", model.predict().alias("fit")).toPandas()
    rmse = np.sqrt(np.mean((held.fit - held.nexty_total_sales) ** 2))
    found = scores[(scores.setting == "trees=50, depth=2") & (scores["repeat"] == 2) & (scores.fold == 3)]
    assert np.isclose(found.rmse.item(), rmse, rtol=1e-8) and found.n_test.item() == len(held)


def test_trees_and_splines_beat_a_straight_line_where_they_should(spark, scores):
    best = scores.groupby(["model", "setting"]).rmse.mean().groupby("model").min()
    assert best["boosting"] < best["splines"] < best["linear"]
    chosen = {r.model: r.setting for r in learners.best_settings(spark.createDataFrame(scores)).collect()}
    assert chosen["boosting"] != "trees=50, depth=1"


def test_a_kink_is_found_and_noise_is_pruned():
    draw = np.random.default_rng(6)
    rows = pd.DataFrame({f: draw.uniform(0, 10, 2000) for f in FEATURES})
    y = 2 + 3 * np.maximum(rows.a - 5, 0).to_numpy() + draw.normal(0, 0.5, 2000)
    basis = HingeBasis({f: [2.0, 4.0, 5.0, 6.0, 8.0] for f in FEATURES})
    x = basis.matrix(rows)
    fit, = fit_adaptive_splines(gram_of(x, y), basis)
    assert ("a", 5.0, 1) in fit.terms and abs(fit.beta[1 + fit.terms.index(("a", 5.0, 1))] - 3) < 0.1
    assert len(fit.terms) <= 3 and max(fit.importance, key=fit.importance.get) == "a"
    design = np.column_stack([np.ones(2000), *(np.maximum(s * (rows[f] - t), 0) for f, t, s in fit.terms)])
    direct = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(design @ direct, x @ fit.coefficients(basis), atol=1e-6)


def test_constant_and_missing_features_do_no_harm(spark):
    rows = spark.createDataFrame([(float(i % 7), 1.0, float(i), None if i == 3 else 2.0 * (i % 7)) for i in range(60)],
                                 "a double, b double, c double, nexty_total_sales double")
    fitted = learners.fit_groups(rows, FEATURES, "nexty_total_sales", learner_jobs.DEFAULT_SETTINGS)
    for (model, _), fit in fitted.items():
        error = rows.select(F.abs(fit.predict() - F.col("nexty_total_sales")).alias("e")).agg(F.max("e")).first()[0]
        assert error < (1e-6 if model != "boosting" else 3)
        assert fit.importance["b"] == 0


def test_groups_are_fitted_as_if_alone(spark, table):
    rows = spark.createDataFrame(table.assign(part=1 + (table.c > 4))).checkpoint()
    together = learners.fit_groups(rows, FEATURES, "nexty_total_sales", learner_jobs.DEFAULT_SETTINGS, "part", 2)
    for part in (1, 2):
        x = table[(table.c > 4) == (part == 2)]
        alone = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x[FEATURES]]), x.nexty_total_sales, rcond=None)[0]
        assert np.allclose(together["linear", part].beta, alone)
    cuts = together["boosting", 1].cuts
    alone = boosting.fit_boosted_trees(boosting.cells(rows.where("part = 2"), cuts, "nexty_total_sales").toPandas(), cuts, 100, 2)
    assert np.isclose(sum(alone.importance.values()), sum(together["boosting", 2].importance.values()))


def test_resamples_are_summed_up_by_interpolated_quartiles(spark, scores):
    chosen = scores[scores.model == "linear"]
    row = learner_jobs.resample_summary(spark.createDataFrame(chosen)).where("metric = 'rmse'").first()
    want = np.quantile(chosen.rmse, [0, 0.25, 0.5, 0.75, 1])
    assert np.allclose([row.min, row.q1, row.median, row.q3, row.max], want) and np.isclose(row.mean, chosen.rmse.mean())

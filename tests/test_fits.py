"""Fits and weights against plain NumPy computations."""

import math
import os
import shutil

import numpy as np
from spendcast.operators import distributions, regression
from spendcast.plans import ensemble_jobs


def test_log_link_fit_is_at_the_least_squares_optimum(spark):
    draw = np.random.default_rng(1)
    x = draw.uniform(0, 2, size=(400, 2))
    y = np.exp(1 + 0.5 * x[:, 0] - 0.3 * x[:, 1]) + draw.normal(0, 0.5, 400)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, y double")
    fit = regression.fit_log_link(rows, ["a", "b"], "y")
    design, beta = np.column_stack([np.ones(400), x]), np.array([1, 0.5, -0.3])
    for _ in range(100):  # Gauss-Newton
        mu = np.exp(design @ beta)
        beta = beta + np.linalg.lstsq(design * mu[:, None], y - mu, rcond=None)[0]
    assert fit.converged and np.allclose(fit.beta, beta, rtol=1e-6)


def test_fit_diagnostics_follow_the_fitted_distributions(spark):
    values = np.random.default_rng(2).normal(8, 1.5, 500)
    rows = distributions.fit_diagnostics(spark.createDataFrame([(float(v),) for v in values], "x double")).collect()
    assert len(rows) == 198
    mean, sd = values.mean(), values.std()
    for r in rows:
        if r.dist == "normal":
            assert math.isclose(r.fitted_cdf, 0.5 * (1 + math.erf((r.empirical_q - mean) / sd / math.sqrt(2))), rel_tol=1e-3)
        assert 0 <= r.fitted_cdf <= 1 and abs(r.fitted_cdf - r.p) < 0.1


def test_a_model_of_other_lines_or_older_code_is_not_loaded(spark, data_root, tmp_path, monkeypatch):
    first = ensemble_jobs.model_dir(spark, os.path.join(data_root, "sf0.001"))
    copy = tmp_path / "copy"
    copy.mkdir()
    shutil.copy(os.path.join(data_root, "sf0.001", "purchases.parquet"), copy)
    assert ensemble_jobs.model_dir(spark, str(copy)) == first
    less = tmp_path / "less"
    spark.read.parquet(str(copy / "purchases.parquet")).limit(100).write.parquet(str(less / "purchases.parquet"))
    assert ensemble_jobs.model_dir(spark, str(less)) != first
    monkeypatch.setattr(ensemble_jobs, "MODEL_VERSION", -1)
    assert ensemble_jobs.model_dir(spark, str(copy)) != first


def test_t_tail_equals_known_quantiles():
    # (degrees of freedom, t with 2.5% above it)
    for dof, t in [(1, 12.7062047364), (2, 4.3026527297), (10, 2.2281388520), (100, 1.9839715185), (10**7, 1.9599642)]:
        assert math.isclose(regression.t_tail(t, dof), 0.025, rel_tol=1e-6)
    assert math.isclose(regression.t_tail(0.0, 5), 0.5) and math.isclose(regression.t_tail(30.0, 50), 1.3178e-34, rel_tol=1)


def least_sum(x: np.ndarray, z: np.ndarray, powers) -> float:
    columns = [np.ones(len(z)), *(np.log(c) if abs(p) < 1e-9 else c ** p for c, p in zip(x.T, powers))]
    columns = np.column_stack([c / np.abs(c).max() for c in columns])
    return float(np.sum((z - columns @ np.linalg.lstsq(columns, z, rcond=None)[0]) ** 2))


def test_box_tidwell_finds_planted_powers_and_the_least_sum(spark):
    draw = np.random.default_rng(3)
    x = np.exp(draw.normal(0, 1, size=(800, 2)))
    z = 1 + 2 * x[:, 0] ** 0.5 - 3 * np.log(x[:, 1]) + draw.normal(0, 0.05, 800)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, z)], "a double, b double, z double")
    powers, converged, _ = regression.box_tidwell(rows, ["a", "b"], rows["z"])
    assert converged and abs(powers["a"] - 0.5) < 0.02 and abs(powers["b"]) < 0.02
    found = least_sum(x, z, powers.values())
    for step in (0.002, 0.05, 1.0):
        for a in (-step, 0, step):
            for b in (-step, 0, step):
                assert found <= least_sum(x, z, (powers["a"] + a, powers["b"] + b)) * (1 + 1e-9)

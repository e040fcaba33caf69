"""Logistic regression against Newton steps in NumPy, on made-up rows and on the smallest tables."""

import os

import numpy as np

from spendcast.operators.logistic import fit_logistic, probability
from spendcast.plans import lapse_jobs


def test_the_fit_is_at_the_maximum_of_the_likelihood(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(500, 2))
    y = (draw.uniform(size=500) < 1 / (1 + np.exp(-(0.5 + x[:, 0] - 2 * x[:, 1])))).astype(float)
    rows = [(*map(float, r), float(r[0] * 2), int(v)) for r, v in zip(x, y)] + [(None, 1.0, 1.0, 1)]
    rows = spark.createDataFrame(rows, "a double, b double, twice_a double, y int")
    beta = fit_logistic(rows, ["a", "b", "twice_a"], "y")
    design, want = np.column_stack([np.ones(500), x]), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ want))
        want += np.linalg.solve(design.T @ (design * (chance * (1 - chance))[:, None]), design.T @ (y - chance))
    assert np.allclose(beta, [*want, 0], rtol=1e-6)
    found = rows.select(probability(beta, ["a", "b", "twice_a"]).alias("p")).toPandas().p
    assert found.isna().sum() == 1 and np.isclose(found.mean(), y.mean())


def test_every_customer_of_the_latest_year_gets_a_chance(spark, data_root):
    found = lapse_jobs.lapse_risk(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert found.contact_id.is_unique and found.p_lapse.dropna().between(0, 1).all() and found.p_lapse.notna().mean() > 0.9
    assert np.allclose(found.sales_at_risk, found.p_lapse * found.total_sales.astype(float), equal_nan=True)

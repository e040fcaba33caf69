"""Logistic regression at maximum likelihood, by Newton steps that each read the rows once."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.linalg import batch_sums, linear_predictor, pivoted_inverse


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, most_steps: int = 50, tol: float = 1e-8) -> np.ndarray:
    """Coefficients, the intercept first, of the log odds of ``label`` (0 or 1); 0 for terms that others make up.

    Rows with a null are left out. A step that lowers the likelihood is halved.
    Where the classes can be told apart fully, no finite maximum exists: the steps
    end at ``most_steps`` with a warning.
    """
    features = list(features)
    p = 1 + len(features)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_y")).na.drop().cache()

    def at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batch):
            x, y = np.column_stack([np.ones(len(batch)), batch[features]]), batch["_y"].to_numpy(float)
            odds = x @ beta
            chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            return np.concatenate([(x.T @ (x * (chance * (1 - chance))[:, None])).ravel(), x.T @ (y - chance),
                                   [np.sum(y * odds - np.logaddexp(0, odds))]])
        v = batch_sums(rows, sums, p * p + p + 1)
        return v[-1], v[p * p:-1], v[:p * p].reshape(p, p)

    beta = np.zeros(p)
    likelihood, slope, bend = at(beta)
    for _ in range(most_steps):
        keep, inverse = pivoted_inverse(bend)
        move = np.zeros(p)
        move[keep] = inverse @ slope[keep]
        if float(move @ slope) < tol ** 2 * max(1.0, abs(likelihood)):
            break
        new = at(beta + move)
        while not new[0] >= likelihood - 1e-9 * abs(likelihood) and np.abs(move).max() > 1e-12:
            move /= 2
            new = at(beta + move)
        beta, (likelihood, slope, bend) = beta + move, new
    else:
        warnings.warn(f"the logistic fit has not converged after {most_steps} steps", stacklevel=2)
    rows.unpersist()
    return beta


def probability(beta: np.ndarray, features: Sequence[str]) -> Column:
    """The chance of 1 for each row; null where a feature is null."""
    return 1 / (1 + F.exp(-linear_predictor(beta, [F.lit(1.0), *(F.col(c) for c in features)])))

"""Additive adaptive regression splines, chosen from one small matrix.

All candidate terms are hinges ``max(0, x - t)`` and ``max(0, t - x)`` with knots
``t`` at quantiles of each feature. Both sides of a knot are combinations of one
hinge, the feature and a constant, so the Gram matrix of these columns holds
everything that the choice of terms and the fit need, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.linalg import Gram


def quantile_cuts(df: DataFrame, features: Sequence[str], parts: int) -> dict[str, list[float]]:
    """Distinct cuts that split each feature into ``parts`` groups of about equal size."""
    probs = [i / parts for i in range(1, parts)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10_000).alias(f) for f in features]).first()
    return {f: sorted(set(row[f] or [])) for f in features}


@dataclass
class HingeBasis:
    """Columns of the Gram matrix: 1, each feature, then one hinge per knot."""
    knots: dict[str, list[float]]

    def __post_init__(self):
        self.features = list(self.knots)
        self.hinges = [(f, t) for f in self.features for t in self.knots[f]]
        self.width = 1 + len(self.features) + len(self.hinges)

    def matrix(self, rows: pd.DataFrame) -> np.ndarray:
        x = {f: rows[f].to_numpy(float) for f in self.features}
        return np.column_stack([np.ones(len(rows)), *x.values(), *(np.maximum(x[f] - t, 0) for f, t in self.hinges)])

    def term(self, feature: str, knot: float, side: int) -> np.ndarray:
        """A hinge as a combination of the columns; side 1 is above the knot, -1 below."""
        c = np.zeros(self.width)
        c[1 + len(self.features) + self.hinges.index((feature, knot))] = 1
        if side < 0:
            c[1 + self.features.index(feature)] = -1
            c[0] = knot
        return c


@dataclass
class AdaptiveSplines:
    """Intercept and hinge terms ``(feature, knot, side)``, in the order of ``beta``."""
    terms: list[tuple[str, float, int]]
    beta: list[float]
    gcv: float
    importance: dict[str, float] = field(default_factory=dict)

    def predict(self) -> Column:
        fit = F.lit(self.beta[0])
        for (f, t, side), b in zip(self.terms, self.beta[1:]):
            fit = fit + F.lit(b) * F.greatest(F.lit(float(side)) * (F.col(f).cast("double") - F.lit(t)), F.lit(0.0))
        return fit

    def coefficients(self, basis: HingeBasis) -> np.ndarray:
        """The fit as one coefficient for each column of the Gram matrix."""
        out = np.zeros(basis.width)
        out[0] = self.beta[0]
        for term, b in zip(self.terms, self.beta[1:]):
            out += b * basis.term(*term)
        return out


def solve(g: Gram, columns: np.ndarray) -> tuple[np.ndarray, float]:
    """Least-squares coefficients of combined columns, and the residual sum of squares."""
    a, b = columns.T @ g.xtx @ columns, columns.T @ g.xty
    scale = np.sqrt(np.clip(np.diag(a), 0, None))
    scale[scale == 0] = 1.0
    beta = np.linalg.lstsq(a / np.outer(scale, scale), b / scale, rcond=1e-11)[0] / scale
    return beta, max(g.yty - float(beta @ b), 0.0)


def cross_validation_score(rss: float, n: int, terms: int, penalty: float) -> float:
    """Generalised cross-validation: the mean squared error, raised for the terms and the knots chosen."""
    used = terms + penalty * (terms - 1) / 2
    return rss / n / (1 - used / n) ** 2 if used < n else float("inf")


def grow(g: Gram, basis: HingeBasis, most_terms: int, least_gain: float) -> list[tuple[str, float, int]]:
    """Adds the pair of hinges that lowers the squared error most, until a pair gains too little."""
    total = g.yty - g.xty[0] ** 2 / max(g.n, 1)
    chosen, columns = [], np.eye(basis.width)[:, :1]
    first_hinge = 1 + len(basis.features)
    while len(chosen) + 2 < most_terms and basis.hinges and total > 0:
        inside = g.xtx @ columns
        weights = np.linalg.pinv(columns.T @ inside, rcond=1e-12, hermitian=True)
        left = g.xtx - inside @ weights @ inside.T          # what the chosen terms don't explain
        slope = g.xty - inside @ (weights @ (columns.T @ g.xty))
        free = np.diag(left) > 1e-9 * np.diag(g.xtx)
        gains = []
        for i, (f, _) in enumerate(basis.hinges, first_hinge):
            pair = [j for j in (1 + basis.features.index(f), i) if free[j]]
            gains.append(float(slope[pair] @ np.linalg.pinv(left[np.ix_(pair, pair)], rcond=1e-9, hermitian=True)
                               @ slope[pair]) if i in pair else 0.0)
        best = int(np.argmax(gains))
        if gains[best] <= least_gain * total:
            break
        f, t = basis.hinges[best]
        chosen += [(f, t, 1), (f, t, -1)]
        columns = np.column_stack([columns, basis.term(f, t, 1), basis.term(f, t, -1)])
    return chosen


def fit_adaptive_splines(g: Gram, basis: HingeBasis, sizes: Sequence[int] = (), most_terms: int = 21,
                         penalty: float = 2.0, least_gain: float = 0.001) -> list[AdaptiveSplines]:
    """Grows terms, then prunes them one at a time, the least useful first.

    Returns the fit of the size with the best generalised cross-validation, or
    one fit for each of ``sizes`` (terms with the intercept, at most those grown).
    A feature's importance is the fall of that score along the pruning path,
    summed over the sizes whose terms use the feature.
    """
    terms = grow(g, basis, most_terms, least_gain)
    path = {}
    while True:
        columns = np.column_stack([np.eye(basis.width)[:, 0], *(basis.term(*t) for t in terms)])
        beta, rss = solve(g, columns)
        path[len(terms) + 1] = AdaptiveSplines(terms, beta.tolist(),
                                               cross_validation_score(rss, g.n, len(terms) + 1, penalty))
        if not terms:
            break
        without = [solve(g, np.delete(columns, i, 1))[1] for i in range(1, len(terms) + 1)]
        terms = [t for i, t in enumerate(terms) if i != int(np.argmin(without))]
    importance = dict.fromkeys(basis.features, 0.0)
    wanted = [min(s, max(path)) for s in sizes] or [min(path, key=lambda s: (path[s].gcv, s))]
    for size in range(2, max(path) + 1):
        for f in {t[0] for t in path[size].terms}:
            importance[f] += max(path[size - 1].gcv - path[size].gcv, 0.0)
    for fit in path.values():
        fit.importance = importance
    return [path[s] for s in wanted]

"""Least squares, the Gaussian log-link GLM and their diagnostics.

Every fit is a few Gram aggregates (see ``functions.linalg``); per-row
quantities such as fitted values, leverage and Cook's distance are column
expressions over the small coefficient and inverse matrices.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.linalg import (batch_sums, gram, linear_predictor, pivoted_inverse, quad_form,
                               unpack_gram, weighted_gram_np)


def design(features: Sequence[str], intercept: bool = True) -> list[Column]:
    cols = [F.col(c).cast("double") for c in features]
    return ([F.lit(1.0)] if intercept else []) + cols


@dataclass
class LinearFit:
    """A least-squares fit: coefficients by term, aliased terms as None."""
    terms: list[str]
    features: list[str]
    intercept: bool
    beta: np.ndarray            # full length, nan where aliased
    keep: np.ndarray            # mask of non-aliased terms
    inv: np.ndarray             # (X'X)^-1 over kept terms
    n: int
    rss: float = float("nan")
    extra: dict = field(default_factory=dict)

    @property
    def rank(self) -> int:
        return int(self.keep.sum())

    def predict(self, cols: Sequence[Column] | None = None) -> Column:
        x = cols if cols is not None else design(self.features, self.intercept)
        kept_cols = [c for c, k in zip(x, self.keep) if k]
        return linear_predictor(self.beta[self.keep], kept_cols)

    def leverage(self, cols: Sequence[Column] | None = None) -> Column:
        x = cols if cols is not None else design(self.features, self.intercept)
        return quad_form(self.inv, [c for c, k in zip(x, self.keep) if k])


def fit_ols_design(df: DataFrame, cols: Sequence[Column], names: Sequence[str], label: str,
                   features: Sequence[str] | None = None, intercept: bool = True,
                   weight=None) -> LinearFit:
    g = gram(df, cols, label, weight)
    keep, inv = pivoted_inverse(g.xtx)
    beta = np.full(len(cols), np.nan)
    beta[keep] = inv @ g.xty[keep]
    rss = max(g.yty - float(beta[keep] @ g.xty[keep]), 0.0)
    return LinearFit(list(names), list(features or []), intercept, beta, keep, inv, g.n, rss)


def fit_ols(df: DataFrame, features: Sequence[str], label: str, intercept: bool = True) -> LinearFit:
    names = (["intercept"] if intercept else []) + list(features)
    return fit_ols_design(df, design(features, intercept), names, label, features, intercept)


def residual_ss(df: DataFrame, fit: LinearFit, label: str) -> float:
    """Exact residual sum of squares from a pass over the rows."""
    e = F.col(label).cast("double") - fit.predict()
    return float(df.agg(F.sum(e * e).alias("s")).first().s or 0.0)


def t_tail(t: float, dof: int) -> float:
    """Probability that Student's t exceeds ``t >= 0``.

    With t = sqrt(dof) tan(a), the density over the angle a is proportional to
    cos(a) ** (dof - 1), which is integrated from the angle of ``t`` to where it has vanished.
    """
    start = math.atan(t / math.sqrt(dof))
    log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(math.pi) / 2
    fall = lambda a: (dof - 1) * (np.log(np.cos(a)) - math.log(math.cos(start)))
    width = 1e-9
    while start + width < math.pi / 2 and fall(start + width) > -45:
        width *= 2
    width = min(width, math.pi / 2 - start)
    nodes, weights = np.polynomial.legendre.leggauss(200)
    area = width / 2 * float(weights @ np.exp(fall(start + width / 2 * (nodes + 1))))
    return math.exp(log_scale + (dof - 1) * math.log(math.cos(start))) * area


def coefficient_table(spark: SparkSession, df: DataFrame, features: Sequence[str],
                      label: str) -> DataFrame:
    """Estimates, standard errors, t and two-sided p values of an OLS fit."""
    fit = fit_ols(df, features, label)
    rss = residual_ss(df, fit, label)
    dof = fit.n - fit.rank
    phi = rss / dof if dof > 0 else float("nan")
    se_k = np.sqrt(np.clip(np.diag(fit.inv), 0, None) * phi)
    rows, k = [], 0
    for i, term in enumerate(fit.terms):
        if not fit.keep[i]:
            rows.append((term, None, None, None, None))
            continue
        est, se = float(fit.beta[i]), float(se_k[k])
        k += 1
        t = est / se if se > 0 else None
        p = 2 * t_tail(abs(t), dof) if t is not None and dof > 0 else None
        rows.append((term, est, se, t, p))
    return spark.createDataFrame(rows, "term STRING, estimate DOUBLE, se DOUBLE, t DOUBLE, p_value DOUBLE")


def leverage(df: DataFrame, features: Sequence[str], key: str = "contact_id") -> DataFrame:
    """h = x'(X'X)^-1 x per row, for an intercept and ``features``."""
    fit = fit_ols(df, features, features[0])
    return df.select(key, fit.leverage().alias("h"))


def cooks_distance(df: DataFrame, features: Sequence[str], label: str,
                   key: str = "contact_id") -> DataFrame:
    """Leverage, residual and Cook's distance under the OLS fit."""
    fit = fit_ols(df, features, label)
    p = fit.rank
    rss = residual_ss(df, fit, label)
    phi = rss / (fit.n - p)
    e = F.col(label).cast("double") - fit.predict()
    h = fit.leverage()
    return (df.select(key, h.alias("h"), e.alias("residual"))
            .withColumn("d", F.col("residual") ** 2 * F.col("h")
                        / (F.lit(p * phi) * (1 - F.col("h")) ** 2)))


@dataclass
class LogLinkFit:
    """Gaussian GLM with log link, E[y] = exp(x'b)."""
    terms: list[str]
    features: list[str]
    beta: np.ndarray
    keep: np.ndarray
    inv_w: np.ndarray  # (X'WX)^-1 over kept terms, W = mu^2
    phi: float
    n: int
    iterations: int
    converged: bool

    def _x(self):
        return [c for c, k in zip(design(self.features), self.keep) if k]

    def eta(self) -> Column:
        return linear_predictor(self.beta[self.keep], self._x())

    def mu(self) -> Column:
        return F.exp(self.eta())

    def se_fit(self) -> Column:
        """Standard error of the fitted mean: mu sqrt(x' V x), V = phi (X'WX)^-1."""
        return self.mu() * F.sqrt(F.lit(self.phi) * quad_form(self.inv_w, self._x()))

    def weighted_leverage(self) -> Column:
        return self.mu() ** 2 * quad_form(self.inv_w, self._x())


def fit_log_link(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 50,
                 tol: float = 1e-6) -> LogLinkFit:
    """Iteratively reweighted least squares for the Gaussian log-link GLM.

    The first step starts from mu = y (floored at a tenth of the mean y),
    with the intercept-only fit log(mean y) as the fallback that a worse
    step is halved towards. Each pass over the rows
    yields, at the current coefficients, the deviance and the weighted Gram
    of the next step; a step that raises the deviance is halved. These steps
    close in slowly, so Newton steps take over near the optimum. The fit has
    converged when one of them moves by less than ``tol`` standard errors.
    """
    features = list(features)
    x = design(features)
    names = ["intercept"] + features
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("double").alias("_y")).na.drop().cache()
    ybar = data.agg(F.avg("_y")).first()[0]
    if ybar is None or ybar <= 0:
        raise ValueError("the log link needs a positive mean response")

    p = len(x)
    cols = features

    def batch(b):
        def fn(pdf):
            xm = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])
            y = pdf["_y"].to_numpy(float)
            with np.errstate(over="ignore", invalid="ignore"):
                # b None: start from mu = y, floored at a tenth of the mean
                eta = np.log(np.maximum(y, 0.1 * ybar)) if b is None else xm @ b
                mu = np.exp(eta)
                z = eta + (y - mu) / mu
                v = weighted_gram_np(xm, z, mu * mu)
                return np.concatenate([v, [float(np.sum((y - mu) ** 2))]])
        return fn

    def step(b):
        v = batch_sums(data, batch(b), p * p + p + 4)
        dev = float(v[-1])
        g = unpack_gram(v[:-1], p)
        if not (math.isfinite(dev) and np.isfinite(g.xtx).all() and np.isfinite(g.xty).all()):
            return float("inf"), None, None, g.n
        return dev, g.xtx, g.xty, g.n

    beta = np.zeros(len(x))
    beta[0] = math.log(ybar)
    dev, g, xz, n = step(beta)
    _, g, xz, _ = step(None)
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        keep, inv = pivoted_inverse(g, 1e-13)
        new = np.zeros(len(x))
        new[keep] = inv @ xz[keep]
        new_dev, new_g, new_xz, _ = step(new)
        halvings = 0
        while (not math.isfinite(new_dev) or new_dev > dev * (1 + 1e-12)) and halvings < 30:
            new = (new + beta) / 2
            new_dev, new_g, new_xz, _ = step(new)
            halvings += 1
        if new_g is None:
            break
        change = abs(new_dev - dev) / (abs(new_dev) + 0.1)
        beta, dev, g, xz = new, new_dev, new_g, new_xz
        if change < 1e-7:
            break

    def curvature(b):
        def fn(pdf):
            xm = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])
            mu = np.exp(xm @ b)
            rest = pdf["_y"].to_numpy(float) - mu
            return np.concatenate([(xm.T @ (xm * (mu * (mu - rest))[:, None])).ravel(), xm.T @ (mu * rest)])
        v = batch_sums(data, fn, p * p + p)
        return v[:-p].reshape(p, p), v[-p:]

    keep, _ = pivoted_inverse(g, 1e-13)
    for _ in range(10):
        hess, slope = (v[np.ix_(*[keep] * v.ndim)] for v in curvature(beta))
        scale = np.sqrt(np.abs(np.diag(hess)))
        scaled = hess / np.outer(scale, scale)
        if not np.isfinite(scaled).all() or np.linalg.eigvalsh(scaled)[0] <= 0:
            break
        move = np.linalg.solve(scaled, slope / scale) / scale
        beta[keep] += move
        it += 1
        if math.sqrt(float(move @ hess @ move) * max(1, n - len(move))) <= tol * math.sqrt(dev):
            converged = True
            break
    dev, g, _, _ = step(beta)
    if not converged:
        warnings.warn(f"the log-link fit has not converged after {it} steps", stacklevel=2)
    keep, inv = pivoted_inverse(g, 1e-13)
    phi = dev / (n - int(keep.sum()))
    data.unpersist()
    beta = np.where(keep, beta, np.nan)
    return LogLinkFit(names, features, beta, keep, inv, phi, n, it, converged)


def log_link_table(spark: SparkSession, fit: LogLinkFit) -> DataFrame:
    se = np.sqrt(np.clip(np.diag(fit.inv_w), 0, None) * fit.phi)
    rows, k = [], 0
    for i, term in enumerate(fit.terms):
        if fit.keep[i]:
            rows.append((term, float(fit.beta[i]), float(se[k])))
            k += 1
        else:
            rows.append((term, None, None))
    return spark.createDataFrame(rows, "term STRING, estimate DOUBLE, se DOUBLE")


def remove_influential(df: DataFrame, features: Sequence[str], label: str,
                       max_leverage: float = 0.04, max_cooks: float = 10.0,
                       key: str = "contact_id") -> DataFrame:
    """Flag rows with high unweighted leverage or high Cook's distance under
    the log-link fit, in one round; if none is flagged, all are kept."""
    ols = fit_ols(df, features, label)
    glm = fit_log_link(df, features, label)
    p = int(glm.keep.sum())
    hw = glm.weighted_leverage()
    y = F.col(label).cast("double")
    d = F.try_divide((y - glm.mu()) ** 2 * hw, F.lit(p * glm.phi) * (1 - hw) ** 2)
    out = (df.select(key, ols.leverage().alias("h"), d.alias("d"))
           .withColumn("high_leverage", F.col("h") > max_leverage)
           .withColumn("high_influence", F.coalesce(F.col("d") > max_cooks, F.lit(False)))
           .withColumn("kept", ~(F.col("high_leverage") | F.col("high_influence"))))
    return out


def box_cox_profile(spark: SparkSession, df: DataFrame, features: Sequence[str], label: str,
                    lambdas: Sequence[float] | None = None) -> DataFrame:
    """Profile log-likelihood of the Box-Cox power on a grid, in one aggregate.

    The design's Gram is shared; each grid value adds only X'z and z'z.
    """
    lambdas = lambdas if lambdas is not None else [round(-1 + 0.1 * i, 1) for i in range(31)]
    x = design(features)
    p = len(x)
    y = F.col(label).cast("double")
    rows = df.where(y > 0)
    xs = [c.alias(f"x{i}") for i, c in enumerate(x)]
    zs = []
    for j, lam in enumerate(lambdas):
        zs.append((F.log(y) if lam == 0 else (F.pow(y, F.lit(float(lam))) - 1) / F.lit(float(lam))
                   ).alias(f"z{j}"))
    frame = rows.select(*xs, *zs, F.log(y).alias("ly"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("ly").alias("sly")]
    for i in range(p):
        for k in range(i, p):
            aggs.append(F.sum(F.col(f"x{i}") * F.col(f"x{k}")).alias(f"g{i}_{k}"))
    for j in range(len(lambdas)):
        aggs.append(F.sum(F.col(f"z{j}") ** 2).alias(f"zz{j}"))
        for i in range(p):
            aggs.append(F.sum(F.col(f"x{i}") * F.col(f"z{j}")).alias(f"xz{i}_{j}"))
    r = frame.agg(*aggs).first().asDict()
    g = np.zeros((p, p))
    for i in range(p):
        for k in range(i, p):
            g[i, k] = g[k, i] = r[f"g{i}_{k}"]
    keep, inv = pivoted_inverse(g)
    n, sly = r["n"], r["sly"]
    out = []
    for j, lam in enumerate(lambdas):
        xz = np.array([r[f"xz{i}_{j}"] for i in range(p)])[keep]
        rss = r[f"zz{j}"] - float(xz @ inv @ xz)
        ll = -(n / 2) * math.log(rss / n) + (lam - 1) * sly if rss > 0 else None
        out.append([float(lam), ll])
    best = max((v for v in out if v[1] is not None), key=lambda v: (v[1], -v[0]))
    rows_out = [(lam, ll, lam == best[0]) for lam, ll in out]
    return spark.createDataFrame(rows_out, "lambda DOUBLE, loglik DOUBLE, best BOOLEAN")


def power_design(u: np.ndarray, powers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(u^p - 1) / p for each column, or ln u near p = 0, and its derivative by p.

    Beside an intercept it spans the same fits as u^p, and passes smoothly through ln u.
    """
    log = np.log(u)
    flat = np.abs(powers) < 1e-4
    p = np.where(flat, 1.0, powers)
    grown = np.exp(np.where(flat, 0.0, powers) * log)
    value = np.where(flat, log + powers * log ** 2 / 2, (grown - 1) / p)
    slope = np.where(flat, log ** 2 / 2 + powers * log ** 3 / 3, (grown * log - value) / p)
    return value, slope


def box_tidwell(df: DataFrame, features: Sequence[str], response: Column, tol: float = 1e-5, max_iter: int = 60,
                starts: int = 5, limit: float = 10.0) -> tuple[dict[str, float], bool, int]:
    """Powers p_j with the least residual sum of squares of ``response`` on an intercept and x_j^p_j.

    The sum can have several minima. All combinations of a few powers are tried in
    one pass; the best ``starts`` then descend side by side, by damped Gauss-Newton
    steps that are kept only if they lower the sum, one pass a step for all of them.
    Returns the powers of the lowest end, and whether it came to rest within
    +/- ``limit``. Features are divided by their geometric mean, which leaves the
    best powers as they are. Rows with a feature of 0 or less are left out.
    """
    features = list(features)
    k = len(features)
    logs = df.select(*[F.when(F.col(c).cast("double") > 0, F.log(F.col(c).cast("double"))).alias(c) for c in features],
                     response.cast("double").alias("_z")).na.drop()
    means = logs.agg(*[F.avg(c).alias(c) for c in features]).first()
    u = logs.select(*[F.exp(F.col(c) - F.lit(means[c])).alias(c) for c in features], "_z").cache()

    def grams(candidates: np.ndarray, slopes: bool) -> list:
        width = 1 + k * (1 + slopes)

        def fn(pdf):
            x, z = pdf[features].to_numpy(float), pdf["_z"].to_numpy(float)
            parts = []
            for powers in candidates:
                columns = [np.ones((len(pdf), 1)), *power_design(x, powers)[:1 + slopes]]
                parts.append(weighted_gram_np(np.column_stack(columns), z, np.ones(len(pdf))))
            return np.concatenate(parts)

        size = width * width + width + 3
        return [unpack_gram(v, width) for v in batch_sums(u, fn, size * len(candidates)).reshape(-1, size)]

    def fit(g) -> tuple[float, np.ndarray]:
        keep, inverse = pivoted_inverse(g.xtx[:k + 1, :k + 1], 1e-12)
        beta = np.zeros(k + 1)
        beta[keep] = inverse @ g.xty[:k + 1][keep]
        return g.yty - float(beta @ g.xty[:k + 1]), beta

    def step(g, beta: np.ndarray, damping: float) -> np.ndarray:
        """Towards the minimum of the sum as it looks from here, with the other coefficients refitted."""
        keep, inverse = pivoted_inverse(g.xtx[:k + 1, :k + 1], 1e-12)
        inside = np.flatnonzero(keep)
        across = g.xtx[np.ix_(inside, range(k + 1, 2 * k + 1))]
        left = g.xtx[k + 1:, k + 1:] - across.T @ inverse @ across
        slope = beta[1:] * (g.xty[k + 1:] - across.T @ (inverse @ g.xty[inside]))
        bend = left * np.outer(beta[1:], beta[1:])
        scale = np.sqrt(np.clip(np.diag(bend), 1e-300, None))
        return np.linalg.solve(bend / np.outer(scale, scale) + damping * np.eye(k), slope / scale) / scale

    grid = np.array(np.meshgrid(*[[-0.5, 0.5, 1.5, 4.0]] * k)).reshape(k, -1).T
    sums = [fit(g)[0] for g in grams(grid, slopes=False)]
    at = grid[np.argsort(sums)[:starts]]
    state = [(g, *fit(g)) for g in grams(at, slopes=True)]
    damping, resting, passes = np.full(len(at), 1e-3), np.zeros(len(at), bool), 0
    while passes < max_iter and not resting.all():
        passes += 1
        moves = np.array([step(g, beta, d) for (g, _, beta), d in zip(state, damping)])
        trial = np.clip(at + np.clip(moves, -1, 1), -limit, limit)
        for i, g in enumerate(grams(trial, slopes=True)):
            rss, beta = fit(g)
            small = np.abs(trial[i] - at[i]).max() < tol
            if rss <= state[i][1] * (1 + 1e-13):
                at[i], state[i], damping[i] = trial[i], (g, rss, beta), max(damping[i] / 10, 1e-12)
            else:
                damping[i] *= 10
            resting[i] = small
    u.unpersist()
    best = int(np.argmin([rss for _, rss, _ in state]))
    return (dict(zip(features, at[best].tolist())), bool(resting[best] and np.abs(at[best]).max() < limit), passes)

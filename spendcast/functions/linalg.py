"""Gram aggregates and small dense solves.

A least-squares or IRLS step needs only X'WX, X'Wy and y'Wy, whose size does
not depend on the number of rows. They are computed on the executors in one
aggregate (``sum`` expressions for narrow designs, per-partition NumPy
products for wide ones) and only that p x p matrix reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass
class Gram:
    xtx: np.ndarray  # p x p, X'WX
    xty: np.ndarray  # p, X'Wy (zeros when there is no response)
    yty: float
    n: int
    sum_w: float


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def gram(df: DataFrame, cols: Sequence, y=None, weight=None) -> Gram:
    """X'WX, X'Wy and y'Wy over the rows of ``df``; X holds ``cols`` as given
    (add ``F.lit(1.0)`` for an intercept). Rows with a null or NaN anywhere
    are skipped.

    The design columns are projected once and multiplied per Arrow batch with
    NumPy; one small vector per partition reaches the driver. Incomplete rows
    are dropped inside the batch function rather than by a filter over the
    projection: a filter above many aliased expressions that share
    sub-expressions makes the optimizer's constraint inference grow
    exponentially with the number of design columns.
    """
    xs = [_as_col(c).cast("double") for c in cols]
    yc = _as_col(y).cast("double") if y is not None else F.lit(0.0)
    wc = _as_col(weight).cast("double") if weight is not None else F.lit(1.0)
    p = len(xs)
    names = [f"x{i}" for i in range(p)]
    frame = df.select(*[x.alias(n) for x, n in zip(xs, names)],
                      yc.alias("y"), wc.alias("w"))

    def fn(pdf):
        x, y, w = pdf[names].to_numpy(float), pdf["y"].to_numpy(float), pdf["w"].to_numpy(float)
        complete = ~(np.isnan(x).any(axis=1) | np.isnan(y) | np.isnan(w))
        return weighted_gram_np(x[complete], y[complete], w[complete])
    return unpack_gram(batch_sums(frame, fn, p * p + p + 3), p)


def batch_sums(df: DataFrame, fn: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``fn(batch)`` over all Arrow batches of ``df``.

    Each partition returns one vector of ``size`` partial sums, so the
    driver receives (partitions x size) numbers whatever the row count.
    Coefficients that change between iterations travel in ``fn``'s closure,
    not as literals, so no new code is generated per iteration.
    """
    def partial(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                acc += fn(pdf)
        yield pd.DataFrame({"v": [acc.tolist()]})

    parts = df.mapInPandas(partial, "v ARRAY<DOUBLE>")
    if size > 4096:
        rows = (parts.select(F.posexplode("v").alias("i", "x")).groupBy("i")
                .agg(F.sum("x").alias("x")).collect())
        out = np.zeros(size)
        for r in rows:
            out[r.i] = r.x
        return out
    total = np.zeros(size)
    for r in parts.collect():
        total += np.asarray(r.v, dtype=float)
    return total


def weighted_gram_np(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Flattened [X'WX, X'Wy, y'Wy, n, sum w] of one batch."""
    xw = x * w[:, None]
    return np.concatenate([(xw.T @ x).ravel(), xw.T @ y,
                           [float(np.dot(w * y, y)), float(len(y)), float(w.sum())]])


def unpack_gram(v: np.ndarray, p: int) -> Gram:
    return Gram(v[:p * p].reshape(p, p), v[p * p:p * p + p], v[p * p + p], int(round(v[-2])), v[-1])


def pivoted_inverse(g: np.ndarray, tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of the non-aliased block of a Gram matrix, taking columns in
    order and dropping any that is (nearly) a combination of earlier ones.

    Returns (keep mask, inverse of g[keep][:, keep]).
    """
    p = g.shape[0]
    d = np.sqrt(np.clip(np.diag(g), 0, None))
    d[d == 0] = 1.0
    c = g / np.outer(d, d)
    keep: list[int] = []
    for j in range(p):
        if c[j, j] <= 0:
            continue
        if keep:
            sub = c[np.ix_(keep, keep)]
            v = c[keep, j]
            resid = c[j, j] - v @ np.linalg.solve(sub, v)
        else:
            resid = c[j, j]
        if resid > tol * c[j, j]:
            keep.append(j)
    mask = np.zeros(p, dtype=bool)
    mask[keep] = True
    sub = c[np.ix_(keep, keep)]
    inv_c = np.linalg.inv(sub)
    dk = d[keep]
    return mask, inv_c / np.outer(dk, dk)


def quad_form(inv: np.ndarray, cols: Sequence[Column]) -> Column:
    """x' A x as a column expression for a small symmetric matrix A."""
    expr = None
    p = len(cols)
    for i in range(p):
        for j in range(i, p):
            coef = inv[i, j] * (1.0 if i == j else 2.0)
            term = F.lit(float(coef)) * cols[i] * cols[j]
            expr = term if expr is None else expr + term
    return expr


def linear_predictor(beta: np.ndarray, cols: Sequence[Column]) -> Column:
    expr = F.lit(0.0)
    for b, c in zip(beta, cols):
        expr = expr + F.lit(float(b)) * c
    return expr

"""Three learners of next-year spend, compared on the same folds.

Least squares and adaptive splines need only Gram matrices, boosted trees only
cells of binned rows. Both are summed up once per fold; the training side of a
fold is the total less the fold itself, so no fold reads the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.linalg import Gram, batch_sums, linear_predictor, pivoted_inverse, unpack_gram, weighted_gram_np
from . import boosting
from .adaptive_splines import HingeBasis, fit_adaptive_splines, quantile_cuts

SCORES = "model STRING, setting STRING, repeat INT, fold INT, n_test BIGINT, rmse DOUBLE, rsquared DOUBLE"
LEARNERS = ("linear", "splines", "boosting")
#: Terms with the intercept, and trees by depth, that are compared.
SPLINE_SIZES = (3, 6, 9, 12)
TREES, DEPTHS = (50, 100, 150), (1, 2, 3)
KNOTS, BINS = 8, 12


@dataclass
class LinearModel:
    features: list[str]
    beta: np.ndarray           # intercept first; 0 for terms that others make up
    importance: dict[str, float]   # absolute t values

    def predict(self) -> Column:
        return linear_predictor(self.beta, [F.lit(1.0), *(F.col(f).cast("double") for f in self.features)])


def fit_linear(g: Gram, basis: HingeBasis) -> LinearModel:
    width = 1 + len(basis.features)
    keep, inverse = pivoted_inverse(g.xtx[:width, :width])
    beta, t = np.zeros(width), np.zeros(width)
    beta[keep] = inverse @ g.xty[:width][keep]
    rss = max(g.yty - float(beta @ g.xty[:width]), 0.0)
    free = g.n - int(keep.sum())
    if rss > 0 and free > 0:
        t[keep] = np.abs(beta[keep]) / np.sqrt(np.diag(inverse) * rss / free)
    return LinearModel(basis.features, beta, dict(zip(basis.features, t[1:].tolist())))


def group_grams(df: DataFrame, basis: HingeBasis, label: str, groups: dict[str, int]) -> dict[tuple[str, int], Gram]:
    """The Gram matrix of each group: column ``c`` of ``groups`` says by 1 to ``groups[c]`` where a row belongs.

    All groups of all columns are summed in one pass. Rows with a null value are left out.
    """
    size = basis.width ** 2 + basis.width + 3
    names = [(c, i) for c, most in groups.items() for i in range(1, most + 1)]
    rows = df.dropna(subset=[*basis.features, label]).select(
        *groups, *(F.col(c).cast("double").alias(c) for c in [*basis.features, label]))

    def sums(batch: pd.DataFrame) -> np.ndarray:
        x, y = basis.matrix(batch), batch[label].to_numpy(float)
        parts = []
        for c, i in names:
            inside = batch[c].to_numpy() == i
            parts.append(weighted_gram_np(x[inside], y[inside], np.ones(inside.sum())))
        return np.concatenate(parts)

    total = batch_sums(rows, sums, size * len(names)).reshape(len(names), size)
    return {name: unpack_gram(v, basis.width) for name, v in zip(names, total)}


def combine(grams: Sequence[Gram], less: Gram | None = None) -> Gram:
    """The sum of Gram matrices, without the rows of ``less``."""
    total = reduce(lambda a, b: Gram(a.xtx + b.xtx, a.xty + b.xty, a.yty + b.yty, a.n + b.n, a.sum_w + b.sum_w), grams)
    if less is None:
        return total
    return Gram(total.xtx - less.xtx, total.xty - less.xty, total.yty - less.yty, total.n - less.n, total.sum_w - less.sum_w)


def fold_error(n: float, y: float, yy: float, fit: float, fit_fit: float, fit_y: float) -> tuple[float, float | None]:
    """RMSE and squared correlation of fit and actual, from their sums over a fold."""
    if not n:
        return None, None
    spread = (yy - y * y / n) * (fit_fit - fit * fit / n)
    together = fit_y - fit * y / n
    known = spread > 1e-20 * yy * fit_fit
    return float(np.sqrt(max(yy - 2 * fit_y + fit_fit, 0) / n)), float(together ** 2 / spread) if known else None


def gram_scores(grams: dict[tuple[str, int], Gram], basis: HingeBasis, repeats: int, folds: int) -> list[tuple]:
    """Scores of least squares and adaptive splines on each fold."""
    out = []
    for repeat in range(1, repeats + 1):
        parts = [grams[f"fold_{repeat}", fold] for fold in range(1, folds + 1)]
        for fold, held in enumerate(parts, 1):
            train = combine(parts, held)
            fits = [("linear", "all features", np.pad(fit_linear(train, basis).beta, (0, len(basis.hinges))))]
            fits += [("splines", f"terms={size}", fit.coefficients(basis))
                     for size, fit in zip(SPLINE_SIZES, fit_adaptive_splines(train, basis, SPLINE_SIZES))]
            for model, setting, b in fits:
                error = fold_error(held.n, held.xty[0], held.yty, b @ held.xtx[0], b @ held.xtx @ b, b @ held.xty)
                out.append((model, setting, repeat, fold, held.n, *error))
    return out


def tree_scores(rows: DataFrame, cuts: dict[str, list[float]], label: str, repeats: int, folds: int) -> DataFrame:
    """Scores of boosted trees on each fold; every (repeat, fold) is one task on at most 2 ``BINS ** features`` cells."""
    which = F.explode(F.array(*[F.struct(F.lit(r).alias("repeat"), F.col(f"fold_{r}").alias("home"))
                                for r in range(1, repeats + 1)]))
    by_fold = boosting.cells(rows.select("*", which.alias("part")).select("*", "part.*"), cuts, label, ["repeat", "home"])
    dealt = by_fold.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
    held = F.col("home") == F.col("fold")
    sides = dealt.groupBy("repeat", "fold", *cuts).agg(
        *[F.sum(F.when(~held, F.col(c)).otherwise(0)).alias(c) for c in ("n", "s")],
        *[F.sum(F.when(held, F.col(c)).otherwise(0)).alias(f"held_{c}") for c in ("n", "s", "ss")])

    def score(table: pd.DataFrame) -> pd.DataFrame:
        out, n, s = [], table["held_n"].to_numpy(float), table["held_s"].to_numpy(float)
        for depth in DEPTHS:
            for done, (_, fit) in enumerate(boosting.boost(table, cuts, max(TREES), depth), 1):
                if done in TREES:
                    error = fold_error(n.sum(), s.sum(), table["held_ss"].sum(), n @ fit, n @ fit ** 2, s @ fit)
                    out.append(("boosting", f"trees={done}, depth={depth}", table["repeat"][0], table["fold"][0],
                                int(n.sum()), *error))
        return pd.DataFrame(out, columns=["model", "setting", "repeat", "fold", "n_test", "rmse", "rsquared"])

    return sides.groupBy("repeat", "fold").applyInPandas(score, SCORES)


def with_folds(rows: DataFrame, folds: DataFrame, repeats: int, key: str = "contact_id") -> DataFrame:
    """``rows`` with their fold in each repeat as ``fold_1``, ``fold_2`` and so on."""
    wide = folds.groupBy(key).agg(*[F.max(F.when(F.col("repeat") == r, F.col("fold"))).alias(f"fold_{r}")
                                    for r in range(1, repeats + 1)])
    return rows.join(wide, key)


def cross_validated(spark: SparkSession, rows: DataFrame, features: Sequence[str], label: str, repeats: int = 5,
                    folds: int = 10, models: Sequence[str] = LEARNERS) -> DataFrame:
    """One row per (model, setting, repeat, fold) with the error there of the model fitted on the other folds.

    ``rows`` has the folds, as from ``with_folds``, and is read three times.
    """
    basis = HingeBasis(quantile_cuts(rows, features, KNOTS + 1))
    scores = []
    if set(models) & {"linear", "splines"}:
        grams = group_grams(rows, basis, label, {f"fold_{r}": folds for r in range(1, repeats + 1)})
        scores.append(spark.createDataFrame([s for s in gram_scores(grams, basis, repeats, folds) if s[0] in models], SCORES))
    if "boosting" in models:
        scores.append(tree_scores(rows, quantile_cuts(rows, features, BINS), label, repeats, folds))
    return reduce(DataFrame.union, scores)


def best_settings(scores: DataFrame) -> DataFrame:
    """The setting of each model with the lowest mean RMSE; of equal ones the first by name."""
    mean = scores.groupBy("model", "setting").agg(F.avg("rmse").alias("rmse"))
    return mean.groupBy("model").agg(F.min(F.struct("rmse", "setting"))["setting"].alias("setting"))


def fit_groups(rows: DataFrame, features: Sequence[str], label: str, settings: dict[str, str], group: str | None = None,
               groups: int = 1) -> dict[tuple[str, int], object]:
    """Each model of ``settings`` fitted on each group of rows, numbered by column ``group`` from 1.

    All groups share knots and bins, and are summed in the same passes.
    """
    rows = rows.withColumn("_group", F.col(group) if group else F.lit(1))
    fitted = {}
    if set(settings) & {"linear", "splines"}:
        basis = HingeBasis(quantile_cuts(rows, features, KNOTS + 1))
        for (_, i), g in group_grams(rows, basis, label, {"_group": groups}).items():
            if "linear" in settings:
                fitted["linear", i] = fit_linear(g, basis)
            if "splines" in settings:
                size = settings["splines"].removeprefix("terms=")
                fitted["splines", i] = fit_adaptive_splines(g, basis, [int(size)] if size else ())[0]
    if "boosting" in settings:
        cuts = quantile_cuts(rows, features, BINS)
        trees, depth = (int(part.split("=")[1]) for part in settings["boosting"].split(", "))
        table = boosting.cells(rows, cuts, label, ["_group"]).toPandas()  # at most BINS ** features cells a group
        for i in range(1, groups + 1):
            fitted["boosting", i] = boosting.fit_boosted_trees(
                table[table["_group"] == i].reset_index(drop=True), cuts, trees, depth)
    return fitted


"""Distribution fits and shape of a numeric column: normal, Weibull, moments, bootstrap."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import exact_quantiles, keyed_uniform

# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..9, used to draw
# bootstrap multiplicities from a keyed uniform number.
_POISSON1_CDF = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(10)]


def fit_normal(df: DataFrame, x: str = "x") -> DataFrame:
    """Maximum-likelihood normal fit with standard errors, log-likelihood, AIC, BIC."""
    s = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"))
    return (s.withColumn("se_mean", F.col("sd") / F.sqrt("n"))
            .withColumn("se_sd", F.col("sd") / F.sqrt(2 * F.col("n")))
            .withColumn("loglik", -(F.col("n") / 2) * (F.log(2 * math.pi * F.col("sd") ** 2) + 1))
            .withColumn("aic", -2 * F.col("loglik") + 4)
            .withColumn("bic", -2 * F.col("loglik") + 2 * F.log("n")))


def weibull_mle(df: DataFrame, x: str = "x", tol: float = 1e-10,
                max_iter: int = 100) -> tuple[int, float, float, float]:
    """Shape and scale of the Weibull maximum-likelihood fit over x > 0.

    Newton steps on the shape's profile score; each step is one aggregate of
    sum(u^k), sum(u^k ln u) and sum(u^k ln^2 u) with u = x / mean(x), so only
    three numbers per step reach the driver.
    """
    pos = df.where(F.col(x) > 0).select(F.col(x).cast("double").alias("x"))
    base = pos.agg(F.count("x").alias("n"), F.avg("x").alias("m"),
                   F.avg(F.log("x")).alias("ml"), F.stddev_pop(F.log("x")).alias("sl")).first()
    n, m, mean_log = int(base.n), float(base.m), float(base.ml)
    if n < 2:
        return n, float("nan"), float("nan"), float("nan")
    u = pos.select((F.col("x") / m).alias("u")).withColumn("lu", F.log("u")).cache()
    mean_lu = mean_log - math.log(m)
    k = 1.2 / float(base.sl) if base.sl and base.sl > 0 else 1.0
    for _ in range(max_iter):
        r = u.agg(F.sum(F.pow("u", k)).alias("a"), F.sum(F.pow("u", k) * F.col("lu")).alias("b"),
                  F.sum(F.pow("u", k) * F.col("lu") ** 2).alias("c")).first()
        a, b, c = r.a, r.b, r.c
        f = b / a - 1.0 / k - mean_lu
        fp = (c * a - b * b) / (a * a) + 1.0 / (k * k)
        step = f / fp
        k_new = k - step
        while k_new <= 0:
            step /= 2
            k_new = k - step
        if abs(k_new - k) <= tol * k:
            k = k_new
            break
        k = k_new
    a = u.agg(F.sum(F.pow("u", k)).alias("a")).first().a
    u.unpersist()
    scale_u = (a / n) ** (1.0 / k)
    scale = scale_u * m
    loglik = (n * math.log(k) - n * k * math.log(scale) + (k - 1) * n * mean_log
              - a / scale_u ** k)
    return n, k, scale, loglik


def fit_weibull(df: DataFrame, x: str = "x") -> DataFrame:
    spark = df.sparkSession
    n, k, s, ll = weibull_mle(df, x)
    row = (n, k, s, ll, -2 * ll + 4, -2 * ll + 2 * math.log(n))
    return spark.createDataFrame(
        [row], "n BIGINT, shape DOUBLE, scale DOUBLE, loglik DOUBLE, aic DOUBLE, bic DOUBLE")


def fit_diagnostics(df: DataFrame, x: str = "x", probs=None) -> DataFrame:
    """Empirical against fitted quantiles and CDF values on a probability grid."""
    spark = df.sparkSession
    probs = probs or [round(i / 100, 2) for i in range(1, 100)]
    norm = fit_normal(df, x).first()
    n_w, k, s, _ = weibull_mle(df, x)
    grid_rows = []
    for p in probs:
        grid_rows.append(("normal", p, norm.mean + norm.sd * NormalDist().inv_cdf(p)))
        grid_rows.append(("weibull", p, s * (-math.log(1 - p)) ** (1 / k)))
    grid = spark.createDataFrame(grid_rows, "dist STRING, p DOUBLE, fitted_q DOUBLE")
    pieces = []
    for dist, rows in (("normal", df), ("weibull", df.where(F.col(x) > 0))):
        q = exact_quantiles(rows, x, probs)
        pieces.append(q.select(F.explode(F.array(*[
            F.struct(F.lit(dist).alias("dist"), F.lit(float(p)).alias("p"),
                     F.col(f"q{i}").alias("empirical_q")) for i, p in enumerate(probs)]))
            .alias("e")).select("e.*"))
    # one row for each distribution and probability, whatever the data's size
    normal = NormalDist(norm.mean, norm.sd)
    rows = []
    for r in pieces[0].unionByName(pieces[1]).join(grid, ["dist", "p"]).collect():
        q = r.empirical_q
        if q is None:
            cdf = None
        elif r.dist == "normal":
            cdf = normal.cdf(q)
        else:
            cdf = -math.expm1(-(q / s) ** k) if q > 0 else 0.0
        rows.append((r.dist, r.p, q, r.fitted_q, cdf))
    return spark.createDataFrame(
        rows, "dist STRING, p DOUBLE, empirical_q DOUBLE, fitted_q DOUBLE, fitted_cdf DOUBLE")


def _shape_from_moments(n, m2, m3, m4):
    g1 = m3 / m2 ** 1.5
    g2 = m4 / m2 ** 2 - 3
    skew = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    kurt = (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6) + 3
    return skew, kurt


def distribution_shape(df: DataFrame, x: str = "x") -> DataFrame:
    """Range, centre, spread, bias-corrected skewness and kurtosis of one column."""
    xd = F.col(x).cast("double")
    s = df.agg(F.count(xd).alias("n"), F.min(xd).alias("min"), F.max(xd).alias("max"),
               F.avg(xd).alias("mean"), F.stddev_samp(xd).alias("sd"),
               F.skewness(xd).alias("_g1"), F.kurtosis(xd).alias("_g2"))
    med = exact_quantiles(df.select(xd.alias("_x")), "_x", [0.5]).select(F.col("q0").alias("median"))
    n = F.col("n")
    skew = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    kurt = (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * F.col("_g2") + 6) + 3
    return (s.crossJoin(med)
            .select(n.cast("bigint").alias("n"), "min", "max", "median", "mean", "sd",
                    skew.alias("skewness"), kurt.alias("kurtosis")))


def bootstrap_shape(df: DataFrame, key: str, x: str = "x", replicates: int = 200,
                    seed: int = 1) -> DataFrame:
    """Skewness and kurtosis of ``replicates`` bootstrap resamples.

    Each row enters a replicate with a Poisson(1) multiplicity drawn from a
    hash of (seed, key, replicate), so no row is ever shuffled into one task
    and the result does not depend on the data layout.
    """
    mean = df.agg(F.avg(F.col(x).cast("double")).alias("_m"))
    u = keyed_uniform(seed, F.col(key), F.col("replicate"))
    mult = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        mult = F.when(u < _POISSON1_CDF[k], F.lit(k)).otherwise(mult)
    rows = (df.crossJoin(F.broadcast(mean))  # one-row scalar
            .select(key, (F.col(x).cast("double") - F.col("_m")).alias("d"))
            .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
            .withColumn("w", mult.cast("double")))
    sums = rows.groupBy("replicate").agg(*[F.sum(F.col("w") * F.pow("d", j)).alias(f"s{j}")
                                           for j in range(5)])
    nn = F.col("s0")
    mu = F.col("s1") / nn
    m2 = F.col("s2") / nn - mu ** 2
    m3 = F.col("s3") / nn - 3 * mu * F.col("s2") / nn + 2 * mu ** 3
    m4 = (F.col("s4") / nn - 4 * mu * F.col("s3") / nn + 6 * mu ** 2 * F.col("s2") / nn
          - 3 * mu ** 4)
    skew, kurt = _shape_from_moments(nn, m2, m3, m4)
    return sums.select("replicate", nn.cast("bigint").alias("n"), skew.alias("skewness"),
                       kurt.alias("kurtosis"))

"""Profiling and feature screening: histograms, correlations, variance, skewness."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import skewness_m3_s3


def _long(df: DataFrame, cols: Sequence[str], name: str = "feature") -> DataFrame:
    """(name, value) rows, one per column and input row."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*")


def _bin(value: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Equal-width bin of ``value`` in [lo, hi], the last bin closed; bin 0 when lo = hi."""
    w = (hi - lo) / bins
    return F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((value - lo) / w), bins - 1)).cast("int")


def histograms(df: DataFrame, bins: Mapping[str, int] | None = None,
               cols: Sequence[str] | None = None, name: str = "feature") -> DataFrame:
    """Equal-width histograms, one per column, each with its own bin count.

    With ``bins`` None each column gets ceil(log2(n) + 1) bins (Sturges).
    Every bin appears, empty ones with count 0; a constant column has a
    single bin 0.
    """
    cols = list(cols if cols is not None else bins)
    long = _long(df, cols, name).where(F.col("value").isNotNull())
    stats = long.groupBy(name).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                   F.count(F.lit(1)).alias("_n"))
    if bins is None:
        nb = F.ceil(F.log2("_n") + 1).cast("int")
    else:
        nb = F.lit(None).cast("int")
        for c, b in bins.items():
            nb = F.when(F.col(name) == c, F.lit(int(b))).otherwise(nb)
    # one row per column: small by construction
    stats = stats.withColumn("_b", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(nb))
    counts = (long.join(F.broadcast(stats), name)
              .withColumn("bin", _bin(F.col("value"), F.col("_lo"), F.col("_hi"), F.col("_b")))
              .groupBy(name, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
            .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_b")))
    return (grid.join(counts, [name, "bin"], "left")
            .select(name, "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts for every unordered pair of columns."""
    cols = sorted(cols)
    ranges = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}_lo") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"{c}_hi") for c in cols])
    binned = df.crossJoin(F.broadcast(ranges)).select(*[
        _bin(F.col(c).cast("double"), F.col(f"{c}_lo"), F.col(f"{c}_hi"), F.lit(bins)).alias(c)
        for c in cols])
    pairs = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
                      for a, b in itertools.combinations(cols, 2)])
    return (binned.select(F.explode(pairs).alias("p")).select("p.*")
            .groupBy("col_a", "col_b", "bin_a", "bin_b")
            .agg(F.count(F.lit(1)).alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair; null if either column is constant."""
    cols = list(cols)
    d = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.stddev_samp(d[c]).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for (i, a), (j, b) in itertools.combinations_with_replacement(enumerate(cols), 2):
        aggs.append(F.covar_samp(d[a], d[b]).alias(f"cov_{i}_{j}"))
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            sd_prod = F.col(f"sd_{i}") * F.col(f"sd_{j}")
            r = (F.when(sd_prod > 0, F.lit(1.0)) if i == j
                 else F.when(sd_prod > 0, F.col(f"cov_{lo}_{hi}") / sd_prod))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 r.alias("r")))
    return one.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def correlated_features(spark: SparkSession, corr: DataFrame, cutoff: float = 0.75) -> DataFrame:
    """Greedy removal of highly correlated columns over a p x p correlation table.

    Only the p x p matrix (p the number of columns) reaches the driver.
    """
    r = {(row.col_a, row.col_b): row.r for row in corr.collect()}
    names = sorted({a for a, _ in r})
    left, dropped = list(names), []

    def absr(a, b):
        v = r.get((a, b))
        return None if v is None else abs(v)

    while True:
        best = None
        for a, b in itertools.combinations(sorted(left), 2):
            v = absr(a, b)
            if v is not None and v > cutoff and (best is None or v > best[0]):
                best = (v, a, b)
        if best is None:
            break
        _, a, b = best

        def mean_abs(x):
            vals = [absr(x, y) for y in left if y != x]
            vals = [v for v in vals if v is not None]
            return sum(vals) / len(vals) if vals else 0.0
        ma, mb = mean_abs(a), mean_abs(b)
        drop = a if ma > mb else b
        dropped.append(drop)
        left.remove(drop)
    schema = "feature STRING, drop_order INT"
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(dropped)], schema)


def near_zero_variance(df: DataFrame, cols: Sequence[str], freq_cut: float = 19.0,
                       unique_cut: float = 10.0) -> DataFrame:
    """Top-to-second frequency ratio, percent distinct and near-zero-variance flags."""
    long = _long(df, cols)
    n_rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    top = counts.groupBy("feature").agg(F.max("_c").alias("_top"),
                                        F.count(F.lit(1)).alias("_distinct"))
    second = (counts.join(F.broadcast(top), "feature")
              .groupBy("feature")
              .agg(F.count(F.when(F.col("_c") == F.col("_top"), 1)).alias("_ntop"),
                   F.max(F.when(F.col("_c") < F.col("_top"), F.col("_c"))).alias("_next")))
    out = (top.join(second, "feature").crossJoin(F.broadcast(n_rows))
           .withColumn("_second", F.when(F.col("_ntop") >= 2, F.col("_top"))
                       .otherwise(F.col("_next")))
           .withColumn("freq_ratio", F.col("_top").cast("double") / F.col("_second"))
           .withColumn("percent_unique", 100.0 * F.col("_distinct") / F.col("_rows"))
           .withColumn("zero_var", F.col("_distinct") == 1)
           .withColumn("nzv", F.col("zero_var") | (F.coalesce(
               (F.col("freq_ratio") > freq_cut) & (F.col("percent_unique") <= unique_cut),
               F.lit(False)))))
    return out.select("feature", "freq_ratio", "percent_unique", "zero_var", "nzv")


def _grid_skew(df: DataFrame, cols: Sequence[str], grid: Sequence[float], key: str,
               make) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        for j, g in enumerate(grid):
            v = make(F.col(c).cast("double"), g)
            aggs += [F.count(v).alias(f"n_{i}_{j}"), skewness_m3_s3(v).alias(f"s_{i}_{j}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(float(g)).alias(key),
                     F.col(f"n_{i}_{j}").cast("bigint").alias("n_used"),
                     F.col(f"s_{i}_{j}").alias("skewness"))
            for i, c in enumerate(cols) for j, g in enumerate(grid)]
    return one.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def skew_by_log_shift(df: DataFrame, cols: Sequence[str],
                      shifts: Sequence[float] = (0.5, 1, 2, 5, 10, 20, 50, 100)) -> DataFrame:
    """Skewness (m3 / s^3) of ln(x + c) over a grid of shifts, with its square."""
    out = _grid_skew(df, cols, shifts, "c",
                     lambda x, c: F.when(x + F.lit(float(c)) > 0, F.log(x + F.lit(float(c)))))
    return out.withColumn("score", F.col("skewness") * F.col("skewness"))


def skew_by_power(df: DataFrame, cols: Sequence[str],
                  powers: Sequence[float] = (-1, -0.5, 0, 0.25, 0.5, 1, 2)) -> DataFrame:
    """Skewness (m3 / s^3) of x^lambda over rows where it is finite and real."""
    def make(x, p):
        ok = x > 0 if (p < 0 or not float(p).is_integer()) else x >= 0
        return F.when(ok, F.pow(x, F.lit(float(p))))
    return _grid_skew(df, cols, powers, "lambda", make)

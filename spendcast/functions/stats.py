"""Statistics as Spark expressions: exact quantiles, moments and keyed hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """Exact quantiles by linear interpolation at position 1 + p (n - 1).

    The values are first counted per distinct value, so a group's work grows
    with its number of distinct values rather than its rows. Running counts
    give each distinct value its rank interval; the order statistics needed
    by the probabilities are then picked out of those intervals. Returns one
    row per group with ``n`` and one column ``{prefix}{i}`` per probability,
    in the order given.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    w_cum = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_hi", F.sum("_c").over(w_cum))
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("n"))
    # the ranks each group needs: two per probability, one row per group
    pos = [F.lit(1.0) + F.lit(p) * (F.col("n") - 1) for p in probs]
    targets = sizes.withColumn("_t", F.array_distinct(F.array(
        *[F.floor(h) for h in pos], *[F.ceil(h) for h in pos])))
    # one row per group; without groups it is a one-row scalar
    joined = ranked.join(targets, by) if by else ranked.crossJoin(F.broadcast(targets))
    hits = (joined.withColumn("_k", F.explode(F.filter(
                "_t", lambda k: (k <= F.col("_hi")) & (k > F.col("_hi") - F.col("_c")))))
            .select(*by, "_k", F.col(value).cast("double").alias("_v")))
    at = hits.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias("_m"))
    out = sizes.join(at, by) if by else sizes.crossJoin(at)
    cols = [*by, F.col("n").cast("bigint").alias("n")]
    for i, h in enumerate(pos):
        lo = F.element_at("_m", F.floor(h))
        up = F.element_at("_m", F.ceil(h))
        cols.append((lo + (h - F.floor(h)) * (up - lo)).alias(f"{prefix}{i}"))
    return out.select(*cols)


def central_moment_aggs(x: Column, name: str) -> list[Column]:
    """Aggregates of n, sum x, sum x^2, sum x^3, sum x^4 for moment formulas."""
    xd = x.cast("double")
    return [F.count(xd).alias(f"{name}_n"), F.sum(xd).alias(f"{name}_s1"),
            F.sum(xd * xd).alias(f"{name}_s2"), F.sum(F.pow(xd, 3)).alias(f"{name}_s3"),
            F.sum(F.pow(xd, 4)).alias(f"{name}_s4")]


def skewness_m3_s3(x: Column) -> Column:
    """Aggregate skewness m3 / s^3 (s the sample sd); null if s = 0 or n < 3."""
    n = F.count(x)
    g = F.skewness(x)  # m3 / m2^1.5
    # m3 / s^3 = m3 / m2^1.5 * ((n - 1) / n)^1.5
    return F.when((n >= 3) & (F.stddev_samp(x) > 0),
                  g * F.pow((n - 1) / n, F.lit(1.5)))


def keyed_uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) from md5(seed:key...), the same whatever the layout."""
    parts = [F.lit(str(seed))] + [k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    # first 13 hex digits -> 52 bits
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / float(1 << 52)

"""Seeded, layout-independent splits: stratified hold-out and cross-validation folds.

Rows are ordered by md5(seed:key) inside each stratum. The rank is computed
without one task per stratum: rows are spread over hash buckets, ranked
inside (stratum, bucket), and offset by the running counts of earlier
buckets, a table of strata x buckets rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import exact_quantiles, keyed_uniform

BUCKETS = 256


def keyed_rank(df: DataFrame, by: Sequence[str], key: str, u: Column,
               buckets: int = BUCKETS) -> DataFrame:
    """Adds ``_rank`` (1-based, in order of ``u`` then key) and ``_m`` (group size)."""
    by = list(by)
    t = df.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("int"))
    counts = t.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    w_cum = (Window.partitionBy(*by).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_bc").over(w_cum), F.lit(0)))
               .withColumn("_m", F.sum("_bc").over(Window.partitionBy(*by))))
    # strata x buckets rows: small by construction
    local = Window.partitionBy(*by, "_bucket").orderBy("_u", key)
    return (t.join(F.broadcast(offsets.drop("_bc")), [*by, "_bucket"])
            .withColumn("_rank", F.col("_off") + F.row_number().over(local))
            .drop("_off", "_bucket", "_u"))


def quartile_strata(df: DataFrame, label: str) -> DataFrame:
    """Stratum 1..4 from the label's quartile breaks, right-closed; equal
    breaks are merged, so fewer strata may exist."""
    q = exact_quantiles(df.select(F.col(label).cast("double").alias("_y")), "_y",
                        [0.25, 0.5, 0.75])
    y = F.col(label).cast("double")
    # count distinct breaks strictly below y
    below = (F.when(y > F.col("q0"), 1).otherwise(0)
             + F.when((y > F.col("q1")) & (F.col("q1") > F.col("q0")), 1).otherwise(0)
             + F.when((y > F.col("q2")) & (F.col("q2") > F.col("q1")), 1).otherwise(0))
    return (df.crossJoin(F.broadcast(q.select("q0", "q1", "q2")))  # one-row scalar
            .withColumn("stratum", (below + 1).cast("int"))
            .drop("q0", "q1", "q2"))


def stratified_split(df: DataFrame, label: str, key: str = "contact_id", seed: int = 3456,
                     fraction: float = 0.8) -> DataFrame:
    """(key, stratum, in_train): ceil(fraction m) rows of each stratum train."""
    s = quartile_strata(df.select(key, label), label)
    r = keyed_rank(s, ["stratum"], key, keyed_uniform(seed, F.col(key)))
    return r.select(key, "stratum",
                    (F.col("_rank") <= F.ceil(F.col("_m") * F.lit(fraction))).alias("in_train"))


def cv_folds(df: DataFrame, label: str, key: str = "contact_id", folds: int = 10,
             repeats: int = 5, seed: int = 32) -> DataFrame:
    """(key, repeat, fold): in each repeat the rows of a stratum are dealt
    round-robin to the folds in hash order, so fold sizes differ by at most 1."""
    s = quartile_strata(df.select(key, label), label)
    reps = s.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    r = keyed_rank(reps, ["repeat", "stratum"], key,
                   keyed_uniform(seed, F.col("repeat"), F.col(key)))
    return r.select(key, "repeat", "stratum",
                    (((F.col("_rank") - 1) % folds) + 1).cast("int").alias("fold"))

"""Customer segments by k-means on log features."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import written


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The squared distance of each point to each centre, less the square of the point itself."""
    return (centres ** 2).sum(1) - 2 * points @ centres.T


def margins(points: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """How much farther the second nearest centre is than the nearest, by ``distances``."""
    two = np.partition(squares, 1, axis=1)[:, :2] + (points ** 2).sum(1)[:, None]
    return np.diff(np.sqrt(np.maximum(two, 0)), axis=1)[:, 0]


def cluster_sums(points: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Number and summed features of the points nearest to each centre."""
    own, k = squares.argmin(1), squares.shape[1]
    return np.column_stack([np.bincount(own, w, k) for w in (None, *points.T)])


@dataclass
class Search:
    """Centres on the move, and which points to return from the next pass: those that a centre's move by ``reach`` may reassign."""

    centres: np.ndarray
    reach: float
    share: float        # of these points that is returned
    rests: bool = False

    def follow(self, total: np.ndarray, near: np.ndarray, most: int, exact: bool) -> Search:
        """Moves the centres to the means of their points, again and again as far as the points ``near`` a border tell.

        If ``exact``, the next moves go only as far as ``most`` points, all returned, can tell.
        """
        others = total - cluster_sums(near, distances(near, self.centres)) / self.share
        now, sums, rests = self.centres, total, False
        for step in range(1000):
            n = sums[:, :1]
            # a share tells little of a cluster that has lost most of its points; its centre waits for the next pass
            new = np.where(n > total[:, :1] / 4, sums[:, 1:] / np.maximum(n, 0.5), now)
            rests = bool(np.abs(new - now).max() < 1e-13)
            moved = float(np.sqrt(((new - self.centres) ** 2).sum(1)).max())
            now = new
            if rests or moved > self.reach:
                break
            sums = others + cluster_sums(near, distances(near, now)) / self.share
        if rests and (step == 0 or self.share == 1):
            return Search(now, 0.0, 1.0, True)
        reach = moved if moved <= self.reach else 2 * moved
        gaps, few = np.sort(margins(near, distances(near, now))), int(most * self.share)
        if exact:
            return Search(now, gaps[few] / 2 if few < len(gaps) else max(reach, 2 * min(self.reach, reach)), 1.0)
        open_ones = np.searchsorted(gaps, 2 * reach, "right") / self.share * max(1.0, reach / self.reach)
        return Search(now, reach, min(1.0, most / max(1.0, open_ones)))


def settled(rows: DataFrame, centres: Sequence[np.ndarray], n: int, most: int = 20_000) -> list[np.ndarray]:
    """Each set of ``centres`` moved until all are the means of the points nearest to them.

    A pass over the ``n`` rows sums up all points for every set that does not rest yet, and returns about ``most`` points
    near the borders of its clusters. Only these can change sides when centres move a little, so one pass serves for
    many moves. A set rests once its sums are exact. A centre without points stays.
    """
    found = [Search(c, np.inf, min(1.0, most / n), len(c) == 1) for c in centres]
    for turn in itertools.count():
        moving = {i: s for i, s in enumerate(found) if not s.rests}
        if not moving:
            return [s.centres for s in found]

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            draw = np.random.default_rng(turn)
            sums, near = dict.fromkeys(moving, 0.0), {i: [] for i in moving}
            for batch in batches:
                x = batch.to_numpy(float)
                for i, s in moving.items():
                    squares = distances(x, s.centres)
                    sums[i] = sums[i] + cluster_sums(x, squares)
                    near[i].append(x[(margins(x, squares) <= 2 * s.reach) & (draw.random(len(x)) < s.share)])
            for i in moving:
                if near[i]:
                    yield pd.DataFrame({"i": [i], "sums": [sums[i].tobytes()], "near": [np.concatenate(near[i]).tobytes()]})

        parts = rows.mapInPandas(look, "i int, sums binary, near binary").toPandas()
        for i, own in parts.groupby("i"):
            width = found[i].centres.shape[1]
            total = sum(np.frombuffer(x).reshape(-1, width + 1) for x in own["sums"])
            near = np.frombuffer(b"".join(own["near"])).reshape(-1, width)
            # a share of the points may lead centres astray for long, where many lie near a border
            found[i] = found[i].follow(total, near, most, turn >= 8)


def first_centres(rows: DataFrame, features: list[str], k: int, seed: int) -> np.ndarray:
    if k == 1:
        return np.zeros((1, len(features)))
    return np.array(KMeans(k=k, seed=seed, featuresCol="point").fit(rows).clusterCenters())


def assign_each(points: DataFrame, features: list[str], ks: Sequence[int], seed: int = 25,
                sample_rows: int = 100_000) -> DataFrame:
    """``points`` once for each number of clusters ``k``, with their ``cluster``, from 0.

    Centres start from those of about ``sample_rows`` points and move over all points until they rest, so that
    each is the mean of its points. Points with a null feature are left out; no points give no rows.
    """
    points = points.dropna(subset=features)
    rows = written(points.select(*features), "segment_points")
    n = rows.count()
    if not n:
        return points.select("*", F.lit(0).alias("k"), F.lit(0).alias("cluster"))
    some = rows if n <= sample_rows else rows.sample(sample_rows / n, seed=seed)
    some = VectorAssembler(inputCols=features, outputCol="point").transform(some).select("point").cache()
    centres = settled(rows, [first_centres(some, features, k, seed) for k in ks], n)
    some.unpersist()

    @F.pandas_udf("array<int>")
    def clusters(x: pd.DataFrame) -> pd.Series:
        return pd.Series(list(np.column_stack([distances(x.to_numpy(float), c).argmin(1) for c in centres]).astype("i4")))

    found = F.arrays_zip(F.array(*map(F.lit, ks)), clusters(F.struct(*features)))
    return points.select("*", F.inline(found).alias("k", "cluster"))


def assign(points: DataFrame, features: list[str], k: int, seed: int = 25) -> DataFrame:
    """``points`` with the ``cluster`` of each among ``k``."""
    return assign_each(points, features, [k], seed).drop("k")


def within_squares(assigned: DataFrame, features: list[str]) -> DataFrame:
    """Columns k and wss: squared distances of the points to the mean of their cluster, summed for each ``k``."""
    spread = sum(F.var_pop(c) for c in features) * F.count("*")
    return assigned.groupBy("k", "cluster").agg(spread.alias("wss")).groupBy("k").agg(F.sum("wss").alias("wss"))

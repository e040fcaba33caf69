"""SimHash near-duplicates, found with vantage-point trees over Hamming distances.

Equal fingerprints are one point. Of ``bits + 1`` parts of their bits, two fingerprints
at most ``bits`` apart have one in common, and of ``bits + 2`` parts two; so a tree is grown
for each part or pair of parts. A node splits its points by their distance to a vantage
point within that part. Points that agree there are equally far and stay together, so a
tree holds each point once, however deep it is. The upper nodes, planned on a bounded
sample, deal all points out to shards, and each shard goes on splitting until its
leaves are small enough to compare exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import connected_components, saved

LEAF = 256


def common_parts(bits: int, shared: int = 1) -> np.ndarray:
    """Masks of a fingerprint's 64 bits; any two fingerprints at most ``bits`` apart agree under one of them.

    Each joins ``shared`` of ``bits + shared`` disjoint parts.
    """
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(64), bits + shared)]
    return np.array([sum(some) for some in itertools.combinations(parts, shared)], "u8")


def simhash(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if set in over half of their XXH64 values.

    A-Z are lower-cased; words end at ASCII white space; repeated shingles
    count each time. Fewer words than a shingle has make one shingle; none give 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and fingerprint, a signed long with the bits of the SimHash of each whole text."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, words) for x in texts], "u8").view("i8"))

    return docs.select(F.col(f"`{key}`").alias(key), of(F.col(f"`{text}`")).alias("fingerprint"))


@dataclass
class Split:
    """A node: points up to ``radius`` from ``vantage`` are inside."""

    vantage: np.uint64
    radius: int
    inside: Split | int = 0
    outside: Split | int = 0


def choose(points: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point and a radius with points on both sides, unless all are equal."""
    vantage = points[len(points) // 2]
    distance = np.bitwise_count(points ^ vantage)
    return vantage, min(int(np.median(distance)), int(distance.max()) - 1)


def plan_shards(sample: np.ndarray, depth: int, names: Iterator[int]) -> Split | int:
    """The upper ``depth`` levels of a tree, ending in numbered shards."""
    if depth <= 0 or len(sample) < 4:
        return next(names)
    vantage, radius = choose(sample)
    inside = np.bitwise_count(sample ^ vantage) <= radius
    if not inside.any():
        return next(names)
    return Split(vantage, radius, plan_shards(sample[inside], depth - 1, names),
                 plan_shards(sample[~inside], depth - 1, names))


def shards_of(tree: Split | int, points: np.ndarray) -> np.ndarray:
    """The shard of each point."""
    shards = np.empty(len(points), "i4")
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, int):
            shards[at] = node
        elif len(at):
            inside = np.bitwise_count(points[at] ^ node.vantage) <= node.radius
            todo += [(node.inside, at[inside]), (node.outside, at[~inside])]
    return shards


def leaf_links(points: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``points`` that chains of close pairs connect.

    A reached point is not compared again, so a dense group costs little and
    gives one link a point, not one a pair.
    """
    if len(points) <= LEAF:
        close = np.bitwise_count(points[:, None] ^ points) <= bits
        n = np.count_nonzero(close)
        if n == len(points):  # each is close to itself only
            return []
        if n <= 5 * len(points):
            a, b = np.nonzero(close)
            return [(points[a[a < b]], points[b[a < b]])]
    out, rest, todo = [], points, []
    while len(rest) or todo:
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        at = todo.pop()
        close = np.bitwise_count(rest ^ at) <= bits
        if close.any():
            found = rest[close]
            out.append((np.full(len(found), at), found))
            todo.extend(found)
            rest = rest[~close]
    return out


def tree_links(points: np.ndarray, part: np.uint64, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The links among a shard's distinct points, found by splitting it down to small leaves."""
    todo, out = [points], []
    while todo:
        now = todo.pop()
        if len(now) > LEAF:
            seen = now & part
            vantage, radius = choose(seen)
            inside = np.bitwise_count(seen ^ vantage) <= radius
            if inside.any():
                todo += [now[inside], now[~inside]]
                continue
        out += leaf_links(now, bits)
    return out


def close_links(points: DataFrame, bits: int = 4, shard_rows: int = 20_000, sample_rows: int = 20_000,
                shared: int | None = None) -> DataFrame:
    """Links (a, b) that connect the distinct longs in ``fingerprint`` as chains of pairs up to ``bits`` apart do.

    About ``sample_rows`` points serve to plan the shards, none to decide a link. ``shared`` is the number
    of parts that a tree's mask joins; by default it is 2 once there are too many points for
    one part to tell them apart.
    """
    n = points.count()
    if shared is None:
        shared = 1 if n <= LEAF << 64 // (bits + 1) else 2
    depth = max(0, int(np.ceil(np.log2(max(1, n) / shard_rows))))
    sample = points.sample(min(1.0, sample_rows / max(1, n)), seed=5).toPandas() if depth else pd.DataFrame()
    values = sample["fingerprint"].to_numpy("i8").view("u8") if depth else np.empty(0, "u8")
    names = itertools.count()
    parts = common_parts(bits, shared)
    trees = [plan_shards(values & part, depth, names) for part in parts]
    first = [min(_names(tree)) for tree in trees]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy("i8")
            shards = [shards_of(tree, own.view("u8") & part) for part, tree in zip(parts, trees)]
            yield pd.DataFrame({"shard": np.concatenate(shards), "fingerprint": np.tile(own, len(parts))})

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        part = parts[np.searchsorted(first, batch["shard"].iloc[0], "right") - 1]
        found = tree_links(batch["fingerprint"].to_numpy("i8").view("u8"), part, bits)
        a, b = (np.concatenate([np.empty(0, "u8"), *x]).view("i8") for x in (zip(*found) if found else ((), ())))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return (points.select("fingerprint").mapInPandas(deal, "shard int, fingerprint long")
            .groupBy("shard").applyInPandas(link, "a long, b long").distinct())


def _names(tree: Split | int) -> list[int]:
    return [tree] if isinstance(tree, int) else _names(tree.inside) + _names(tree.outside)


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Columns ``key``, fingerprint (long) and component_id for each row of ``docs``.

    Documents whose fingerprints differ in ``bits`` bits or fewer are linked;
    ``component_id`` is the smallest key that a chain of links reaches. ``key`` is a
    whole number. Null and empty texts have fingerprint 0 and are linked like others; repeated
    rows stay; a null key takes its fingerprint's component.
    """
    own = saved(fingerprints(docs, words, key, text))
    points = saved(own.groupBy("fingerprint").agg(F.min(key).cast("long").alias("first")))
    links = close_links(points, bits)
    names = points.select(F.col("fingerprint").alias("f"), "first")
    edges = (links.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    groups = connected_components(edges)
    found = (points.join(groups, F.col("first") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return own.join(found, "fingerprint").select(key, "fingerprint", "component_id")

"""Shared pieces of the corpus operators: words, saved intermediates, components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.store import written

#: What separates words: the ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def bound(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``value`` as ``name``, computed once and not for each element of a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def text_key(text: Column, *more: Column) -> Column:
    """A 128-bit content key, so that rows are told apart by what they hold."""
    return F.struct(F.xxhash64(F.lit(1), text, *more).alias("a"),
                    F.xxhash64(F.lit(2), text, *more).alias("b"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Lost executors then cost a reread and not a recomputation, and every
    later use sees the same rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows``, so that few texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slots(keys: DataFrame, column: str, bits: int = 18) -> DataFrame:
    """The distinct low ``bits`` of a hash column, for a broadcast prefilter.

    However many keys there are, at most ``2 ** bits`` integers remain, so the
    result may be broadcast. A row whose slot is absent has no match in
    ``keys``; a row whose slot is present still needs the exact join.
    """
    return F.broadcast(keys.select(slot(F.col(column), bits).alias("slot")).distinct())


def slot(key: Column, bits: int = 18) -> Column:
    return key.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def connected_components(edges: DataFrame) -> DataFrame:
    """Distributed union-find: (node, component) for every node of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``. Each round links every
    node's larger neighbours to its smallest one, then its smaller neighbours
    to the smallest, until all nodes hang from the least node of their
    component. Both steps aggregate before they shuffle and keep at most one
    row an edge, so neither a hot node nor a large component meets in one task.
    No edges give no rows. Null ends are ignored.
    """
    edges = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n")).select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = saved(small)
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

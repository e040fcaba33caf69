"""Operators without a SQL statement, checked against brute-force versions
on small rows built here (including ties, duplicates and missing values)."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions.linalg import gram
from spendcast.operators.features import yearly_customer_features
from spendcast.plans.common import scaled_years
from spendcast.sources.tables import PURCHASE_SCHEMA

FEATS = ["a", "b"]


def _rows(seed: int = 7, n: int = 60):
    rng = np.random.default_rng(seed)
    pts = np.round(rng.uniform(0, 10, size=(n, 2)), 1)
    pts[5] = pts[6] = pts[7]          # three identical vectors
    pts[20] = [1000.0, 1000.0]        # a far outlier
    labels = np.round(rng.uniform(0, 50, size=n), 2)
    return [(i, float(x), float(y), float(lab)) for i, ((x, y), lab) in enumerate(zip(pts, labels))]


def test_scaled_rows_are_stored(spark, tmp_path):
    """Neither the scaler nor a fit sums the order lines again."""
    lines = [(f"o{i}", f"c{i % 7}", dt.date(2012 + i % 2, 3, 1 + i % 28), f"p{i % 5}", 1, Decimal(i), None) for i in range(80)]
    spark.createDataFrame(lines, PURCHASE_SCHEMA).write.parquet(f"{tmp_path}/purchases.parquet")
    _, train, _ = scaled_years(spark, str(tmp_path))
    assert train.count() == 7
    assert not any("purchases.parquet" in file for file in train.inputFiles())


def _brute(train, query, k, exclude_self):
    out = {}
    for qk, qa, qb, _ in query:
        cand = sorted(((qa - ta) ** 2 + (qb - tb) ** 2, tk) for tk, ta, tb, _ in train
                      if not (exclude_self and tk == qk))
        out[qk] = [tk for _, tk in cand[:k]]
    return out


def test_gram_skips_incomplete_rows(spark):
    data = [(1.0, 2.0, 3.0), (2.0, None, 1.0), (3.0, 1.0, float("nan")), (4.0, 5.0, 2.0),
            (0.5, 0.5, 0.5)]
    df = spark.createDataFrame(data, "x1 DOUBLE, x2 DOUBLE, y DOUBLE")
    g = gram(df, [F.lit(1.0), "x1", "x2"], "y")
    full = np.array([[1, r[0], r[1], r[2]] for r in data
                     if r[1] is not None and not np.isnan(r[2])], dtype=float)
    x, y = full[:, :3], full[:, 3]
    assert g.n == 3
    np.testing.assert_allclose(g.xtx, x.T @ x)
    np.testing.assert_allclose(g.xty, x.T @ y)


def test_features_hold_each_line_once(spark):
    """Orders and products are counted without a copy of each line for each count."""
    lines = spark.sql("""SELECT contact_id, order_id, product_id, DATE'2012-01-01' + day AS purchase_date,
                                CAST(amount AS DECIMAL(18, 2)) AS sales_amount
                         FROM VALUES ('a', 'o1', 'p1', 0, 1.5), ('a', 'o1', 'p2', 0, 2), ('a', 'o2', 'p1', 9, 3), ('b', 'o3', 'p1', 11, 4),
                                     ('a', 'o4', 'p3', 400, 5), (NULL, 'o5', NULL, 1, 6)
                         AS t(contact_id, order_id, product_id, day, amount)""")
    found = yearly_customer_features(lines)
    assert {(r[0], r[1]): tuple(map(float, r[2:])) for r in found.collect()} == {
        (2012, "a"): (2, 2, 6.5, 2, 9), (2012, "b"): (0, 1, 4, 1, 0), (2013, "a"): (0, 1, 5, 1, 0), (2012, None): (10, 1, 6, 0, 0)}
    assert "Expand" not in found._jdf.queryExecution().toString()

"""Deliveries that run twice, streams that stop, and segments that are local optima."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spendcast.operators import delivery, segments
from spendcast.operators import features as feat
from spendcast.plans import delivery_jobs, feature_jobs, segment_jobs
from spendcast.session import work_dir
from spendcast.sources import store, tables
from spendcast.streaming import daily_sales

COLUMNS = "order_id string, contact_id string, purchase_date date, product_id string, quantity int, " \
          "sales_amount decimal(18,2), loaded_at timestamp"


def order(number: str, day: dt.date, amount: int = 5):
    return (number, "c" + number, day, "p", 1, Decimal(amount), dt.datetime(2014, 1, 1))


def test_each_bad_line_has_its_reason(spark):
    # made-up lines, each damaged in one way
    lines = {"1,2,2013-10-01,3,-4,5.5\r": None, "1,2,2013-10-01,3,4": "field_count", "1,,2013-10-01,3,4,5": "empty_id",
             "1,2,2013-02-30,3,4,5": "purchase_date", "1,2,2013-10-01,3,1.5,5": "quantity",
             "1,2,2013-10-01,3,9999999999,5": "quantity", "1,2,2013-10-01,3,4,1.234": "sales_amount"}
    rows = [("f", i, x, dt.datetime(2014, 1, 1)) for i, x in enumerate(["header", *lines, "", "\r"], 1)]
    out = delivery.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp"))
    assert {r.line: r.reason for r in out.collect()} == lines


def test_second_merge_adds_nothing_and_other_years_stay(spark):
    table, features = work_dir(spark, "merge-test"), work_dir(spark, "years-test")
    old = spark.createDataFrame([order("1", dt.date(2012, 5, 1)), order("2", dt.date(2013, 5, 1))], COLUMNS)
    store.write_table(old, table)
    store.write_partitions(feat.yearly_customer_features(tables.kept_lines(old)), features, "year")
    files = {r.year: r.file for r in spark.read.parquet(features).select("year", F.input_file_name().alias("file")).collect()}
    sent = spark.createDataFrame([order("2", dt.date(2013, 5, 1)), order("3", dt.date(2013, 6, 1)),
                                  order("3", dt.date(2013, 6, 1))], COLUMNS)
    sent = sent.withColumnRenamed("loaded_at", "received_at").withColumn("file_name", F.lit("f"))
    added = delivery_jobs.merge_delivery(spark, table, sent)
    assert [r.order_id for r in added.collect()] == ["3", "3"]
    assert delivery_jobs.refresh_years(features, spark.read.parquet(table), added) == [2013]
    assert delivery_jobs.merge_delivery(spark, table, sent).count() == 0 and spark.read.parquet(table).count() == 4
    now = spark.read.parquet(features).select("year", "contact_id", F.input_file_name().alias("file")).collect()
    assert {r.file for r in now if r.year == 2012} == {files[2012]}
    assert {r.contact_id for r in now if r.year == 2013} == {"c2", "c3"}


def test_stream_goes_on_after_a_stop(spark):
    source, sums, progress = (work_dir(spark, x) for x in ("stream-test", "sums-test", "progress-test"))
    day = dt.date(2013, 5, 1)
    for amount in (5, 7):
        store.write_table(spark.createDataFrame([order("1", day, amount)], COLUMNS), source, "append")
        daily_sales.keep_daily_sums(spark.readStream.schema(COLUMNS).parquet(source), sums, progress)
    assert [tuple(r) for r in daily_sales.daily_totals(spark, sums).collect()] == [(day, Decimal("12.00"), 2, 1)]


def test_segments_are_a_local_optimum(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.contact_id: r for r in segment_jobs.customer_segments(spark, folder).collect()}
    rows = [r for r in feature_jobs.labelled_customer_features(spark, folder).collect() if r.total_sales > -1]
    assert {r.contact_id for r in rows} == set(found)
    x = np.log1p(np.array([[float(r[c]) for c in feat.FEATURES] for r in rows]))
    cluster = np.array([found[r.contact_id].cluster for r in rows])
    centres = np.array([x[cluster == k].mean(0) for k in (1, 2)])
    far = ((x[:, None] - centres) ** 2).sum(2)
    assert (far[np.arange(len(x)), cluster - 1] <= far.min(1) + 1e-9).all()
    spend = np.array([float(r.total_sales) for r in rows])
    assert spend[cluster == 1].mean() > spend[cluster == 2].mean()
    assert {(r.cluster, r.segment) for r in found.values()} == {(1, "best"), (2, "other")}
    profiles = {r.cluster: r for r in segment_jobs.segment_profiles(spark, folder).collect()}
    assert all(np.isclose(profiles[k].mean_total_sales, spend[cluster == k].mean()) for k in (1, 2))
    curve = {r.k: r.wss for r in segment_jobs.elbow_curve(spark, folder, most=3).collect()}
    assert np.isclose(curve[1], ((x - x.mean(0)) ** 2).sum()) and np.isclose(curve[2], far.min(1).sum()) and curve[3] < curve[2]


def test_few_passes_bring_segments_to_rest(spark):
    x = np.random.default_rng(3).normal(size=(20_000, 2))
    rows = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"])).repartition(4).cache()

    def means(centres):
        own = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        return np.array([x[own == i].mean(0) for i in range(len(centres))])

    moves, centres = 0, x[:8]
    while np.abs(means(centres) - centres).max() > 0:
        moves, centres = moves + 1, means(centres)
    spark.sparkContext.setJobGroup("segments", "centres that come to rest")
    found = segments.settled(rows, [x[:1], x[:3], x[:8]], len(x), most=4000)
    passes = len(spark.sparkContext.statusTracker().getJobIdsForGroup("segments"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(np.allclose(means(c), c, rtol=0, atol=1e-11) for c in found[1:]) and [len(c) for c in found] == [1, 3, 8]
    assert moves > 50 and passes < moves / 3

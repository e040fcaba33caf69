"""Which customers are about to stop buying, and what that puts at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import transforms as tr
from ..operators import features as feat
from ..operators.logistic import fit_logistic, probability
from ..sources.tables import in_years
from .common import kept

KEY = "contact_id"


def lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer of 2013 with the chance of buying nothing next year, and the sales at risk.

    The chance is learned from the customers of 2012, of whom it is known who came back.
    """
    lines = kept(spark, data_dir)
    back = lines.where(in_years("purchase_date", 2013)).select(KEY).distinct().withColumn("back", F.lit(True))
    before = feat.customer_features(lines, 2012).join(back, KEY, "left").withColumn("lapsed", F.col("back").isNull().cast("int"))
    beta = fit_logistic(tr.log_transform(before, feat.FEATURES), feat.FEATURES, "lapsed")
    now = feat.customer_features(lines, 2013).withColumn("sales", F.col("total_sales").cast("decimal(28,2)"))
    scored = tr.log_transform(now, feat.FEATURES).withColumn("p_lapse", probability(beta, feat.FEATURES))
    return scored.select(KEY, F.col("sales").alias("total_sales"), "p_lapse",
                         (F.col("p_lapse") * F.col("sales").cast("double")).alias("sales_at_risk"))

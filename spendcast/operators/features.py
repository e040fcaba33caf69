"""Per-customer features: recency, frequency, monetary value, breadth, tenure.

Lines are summed per order, and orders per (year, customer); products are counted
beside that. Counting both as distinct values of one aggregate would hold each line
three times in a task's memory. The anchor date of recency (the year's latest kept
date) is a one-row-per-year table derived from the sums and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import in_years

FEATURES = ["days_since_last_purchase", "order_num", "total_sales", "product_num",
            "active_days"]
SPEC_LETTERS = {"r": "days_since_last_purchase", "f": "order_num", "m": "total_sales",
                "b": "product_num", "t": "active_days"}
# The four features of the revenue ensemble (tenure is left out).
ENSEMBLE_FEATURES = ["days_since_last_purchase", "order_num", "total_sales", "product_num"]
LABEL = "nexty_total_sales"


def feature_columns(spec: str = "rfmbt") -> list[str]:
    """Feature names for a spec of letters r, f, m, b, t, in letter order."""
    unknown = sorted(set(spec) - set(SPEC_LETTERS))
    if unknown:
        raise ValueError(f"unknown feature letters: {unknown}")
    if len(set(spec)) != len(spec):
        raise ValueError(f"repeated feature letters in {spec!r}")
    return [SPEC_LETTERS[c] for c in spec]


def yearly_customer_features(kept: DataFrame, first_year: int | None = None,
                             last_year: int | None = None, spec: str = "rfmbt") -> DataFrame:
    """One row per (year, contact_id) with a kept line in that year."""
    cols = feature_columns(spec)
    lines = kept.select("contact_id", "order_id", "product_id", "purchase_date",
                        "sales_amount")
    if first_year is not None:
        lines = lines.where(in_years("purchase_date", first_year, last_year))
    lines = lines.withColumn("year", F.year("purchase_date"))
    total = lines.groupBy().agg(F.sum("sales_amount").alias("total")).schema["total"].dataType
    orders = (lines.groupBy("year", "contact_id", "order_id")
              .agg(F.max("purchase_date").alias("_last"), F.min("purchase_date").alias("_first"),
                   F.sum("sales_amount").alias("_total")))
    per_customer = (orders.groupBy("year", "contact_id")
                    .agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"),
                         F.count("order_id").alias("order_num"),
                         F.sum("_total").cast(total).alias("total_sales")))
    if "product_num" in cols:
        products = (lines.groupBy("year", "contact_id", "product_id").agg(F.lit(1))
                    .groupBy(F.col("year").alias("_year"), F.col("contact_id").alias("_contact"))
                    .agg(F.count("product_id").alias("product_num")))
        same = F.col("year").eqNullSafe(F.col("_year")) & F.col("contact_id").eqNullSafe(F.col("_contact"))
        per_customer = per_customer.join(products, same).drop("_year", "_contact")
    # one row per calendar year: small by construction
    anchors = per_customer.groupBy("year").agg(F.max("_last").alias("_anchor"))
    out = (per_customer.join(F.broadcast(anchors), "year")
           .withColumn("days_since_last_purchase", F.datediff("_anchor", "_last"))
           .withColumn("active_days", F.datediff("_last", "_first")))
    return out.select("year", "contact_id", *cols)


def customer_features(kept: DataFrame, year: int, spec: str = "rfmbt") -> DataFrame:
    """Features of one year, without the year column."""
    return yearly_customer_features(kept, year, year, spec).drop("year")


def next_year_spend(kept: DataFrame, year: int) -> DataFrame:
    """Spend per customer over the kept lines of ``year + 1``."""
    return (kept.where(in_years("purchase_date", year + 1))
            .groupBy("contact_id").agg(F.sum("sales_amount").alias(LABEL)))


def labelled_customer_features(kept: DataFrame, year: int = 2012) -> DataFrame:
    """Features of ``year`` with next year's spend; lapsed customers get 0.00."""
    feats = customer_features(kept, year)
    label = next_year_spend(kept, year)
    return (feats.join(label, "contact_id", "left")
            .withColumn(LABEL, F.coalesce(F.col(LABEL), F.lit(0).cast("decimal(28,2)"))))


def retained_customer_features(kept: DataFrame, year: int = 2012) -> DataFrame:
    """Labelled features of customers with kept lines in both years."""
    return customer_features(kept, year).join(next_year_spend(kept, year), "contact_id")


def as_double(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})

"""Readers for the order-line tables and the cleaning rules every job shares.

*Valid* lines have all six business columns filled; *kept* lines are valid
lines that are not full returns (a line is dropped only when both its amount
and its quantity are negative).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUSINESS_COLUMNS = ["order_id", "contact_id", "purchase_date", "product_id",
                    "quantity", "sales_amount"]

PURCHASE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("contact_id", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sales_amount", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def valid_lines(purchases: DataFrame) -> DataFrame:
    """Lines whose six business columns are all non-null; ``loaded_at`` is dropped."""
    cond = None
    for c in BUSINESS_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return purchases.where(cond).select(*BUSINESS_COLUMNS)


def not_full_return() -> Column:
    """True unless both the amount and the quantity are negative."""
    return (F.col("sales_amount") >= 0) | (F.col("quantity") >= 0)


def kept_lines(purchases: DataFrame) -> DataFrame:
    """Valid lines without full returns."""
    return valid_lines(purchases).where(not_full_return())


def in_years(col: str, first: int, last: int | None = None) -> Column:
    """Half-open date range for calendar years ``first``..``last``.

    Written as a range rather than ``year(col) = y`` so that the predicate
    reaches the Parquet scan and its row-group statistics.
    """
    last = first if last is None else last
    return ((F.col(col) >= F.lit(dt.date(first, 1, 1)))
            & (F.col(col) < F.lit(dt.date(last + 1, 1, 1))))


def in_month(col: str, year: int, month: int) -> Column:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def clean_ids(col: Column) -> Column:
    """Caller-typed ids with surrounding blanks and tabs removed."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")

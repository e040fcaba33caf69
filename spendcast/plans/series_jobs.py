"""Jobs over the daily sales of each product category: trend, season and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales, series
from ..sources import tables
from .common import valid


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_daily_sales(valid(spark, data_dir), tables.read_table(spark, data_dir, "products"))


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily sales smoothed at ten days of every year."""
    daily = category_series(spark, data_dir).withColumns(
        {"year": F.year("purchase_date"), "day": F.dayofyear("purchase_date")})
    return series.smoothed_trend(daily, ["category", "year"], "day", "total_sales")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily sales as trend, yearly season and remainder."""
    return series.seasonal_decomposition(category_series(spark, data_dir), "category", "purchase_date", "total_sales")


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's sales on the 365 days after the last one, with 80% and 95% intervals."""
    return series.seasonal_forecast(category_series(spark, data_dir), "category", "purchase_date", "total_sales")

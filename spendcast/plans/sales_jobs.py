"""Jobs over the order lines: sales, seasonality, orders, prices, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales
from ..sources import tables
from .common import kept, valid


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(valid(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonal_profile(sales.daily_sales(valid(spark, data_dir)), "weekday")


def week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonal_profile(sales.daily_sales(valid(spark, data_dir)), "week")


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonal_profile(sales.daily_sales(valid(spark, data_dir)), "month")


def quarter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonal_profile(sales.daily_sales(valid(spark, data_dir)), "quarter")


def year_over_year_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.year_over_year_daily(valid(spark, data_dir))


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_order_counts(valid(spark, data_dir))


def quantity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.quantity_distribution(valid(spark, data_dir))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.unit_prices(valid(spark, data_dir))


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.price_dispersion(valid(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_totals(valid(spark, data_dir))


def order_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_amount_bands(valid(spark, data_dir))


def contingency_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.contingency_residuals(valid(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.yearly_summary(valid(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.column_summary(tables.read_purchases(spark, data_dir))


def purchase_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.purchase_preview(tables.read_purchases(spark, data_dir))


def month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.month_buyers(kept(spark, data_dir), 2012, 12)


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_daily_sales(valid(spark, data_dir),
                                      tables.read_table(spark, data_dir, "products"))

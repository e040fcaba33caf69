"""Sales exploration: daily totals, seasonal profiles, orders, prices, bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import amount_band, calendar_columns
from ..functions.stats import exact_quantiles
from ..sources.tables import BUSINESS_COLUMNS, in_month, in_years

PROFILE_UNITS = ("weekday", "week", "month", "quarter")


def daily_sales(valid: DataFrame) -> DataFrame:
    """Total sales per day with a line, with calendar columns."""
    daily = (valid.groupBy("purchase_date")
             .agg(F.sum("sales_amount").alias("total_sales")))
    return calendar_columns(daily)


def seasonal_profile(daily: DataFrame, unit: str) -> DataFrame:
    """Plain mean of daily totals per calendar year and ``unit``."""
    if unit not in PROFILE_UNITS:
        raise ValueError(f"unit must be one of {PROFILE_UNITS}")
    return (daily.groupBy("year", unit)
            .agg(F.avg("total_sales").cast("double").alias("mean_daily_sales"),
                 F.count(F.lit(1)).alias("n_days")))


def year_over_year_daily(valid: DataFrame, years: tuple[int, ...] = (2012, 2013)) -> DataFrame:
    """Daily totals by day of year, one column per year."""
    daily = daily_sales(valid.where(in_years("purchase_date", min(years), max(years))))
    return (daily.groupBy("day_num")
            .agg(*[F.sum(F.when(F.col("year") == y, F.col("total_sales"))).alias(f"total_{y}")
                   for y in years]))


def daily_order_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("purchase_date").agg(F.countDistinct("order_id").alias("n_orders"))


def quantity_distribution(valid: DataFrame, min_lines: int = 2) -> DataFrame:
    return (valid.groupBy("quantity").agg(F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_lines") >= min_lines))


def unit_prices(valid: DataFrame) -> DataFrame:
    """Lines with positive quantity and amount, with their unit price."""
    return (valid.where((F.col("quantity") > 0) & (F.col("sales_amount") > 0))
            .withColumn("unit_price",
                        F.col("sales_amount").cast("double") / F.col("quantity")))


def price_dispersion(valid: DataFrame) -> DataFrame:
    """Units, mean unit price and relative price spread per product."""
    return (unit_prices(valid).groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.avg("unit_price").alias("avg_price"),
                 F.max("unit_price").alias("_max"), F.min("unit_price").alias("_min"))
            .withColumn("diff_price", (F.col("_max") - F.col("_min")) / F.col("avg_price"))
            .drop("_max", "_min"))


def order_totals(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("order_id", "purchase_date")
            .agg(F.sum("sales_amount").alias("order_amount")))


def order_bands(valid: DataFrame) -> DataFrame:
    """Per order: its total, its line count and its band."""
    return (valid.groupBy("order_id")
            .agg(F.sum("sales_amount").alias("order_amount"),
                 F.count(F.lit(1)).alias("n_lines"))
            .withColumn("band", amount_band(F.col("order_amount"))))


def order_amount_bands(valid: DataFrame) -> DataFrame:
    """Lines and orders per band of the order's total.

    Each order is reduced to one row before banding, so the per-order total
    never needs a window over all of an order's lines.
    """
    return (order_bands(valid).groupBy("band")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.count(F.lit(1)).alias("n_orders")))


def contingency_residuals(valid: DataFrame) -> DataFrame:
    """Band-by-weekday cross table with expected counts and Pearson residuals.

    One pass per order gives its total and its line count per weekday, so the
    band of each line is known without joining lines back to orders.
    """
    wd = (F.weekday("purchase_date") + 1).cast("int")
    days = [str(d) for d in range(1, 8)]
    per_order = (valid.groupBy("order_id")
                 .agg(F.sum("sales_amount").alias("_amount"),
                      *[F.count(F.when(wd == int(d), 1)).alias(d) for d in days]))
    table = (per_order.withColumn("band", F.coalesce(amount_band(F.col("_amount")), F.lit("none")))
             .groupBy("band").agg(*[F.sum(d).alias(d) for d in days]))
    cells = (table.unpivot("band", days, "weekday", "observed")
             .withColumn("weekday", F.col("weekday").cast("int"))
             .withColumn("observed", F.col("observed").cast("bigint")))
    day_tot = (cells.groupBy("weekday").agg(F.sum("observed").alias("_dt"))
               .where(F.col("_dt") > 0))
    band_tot = cells.groupBy("band").agg(F.sum("observed").alias("_bt"))
    total = cells.agg(F.sum("observed").alias("_n"))
    out = (cells.join(day_tot, "weekday").join(band_tot, "band")
           .crossJoin(F.broadcast(total))  # a one-row scalar
           .withColumn("expected", F.col("_bt").cast("double") * F.col("_dt") / F.col("_n"))
           .withColumn("residual", (F.col("observed") - F.col("expected")) / F.sqrt("expected")))
    return out.select("band", "weekday", "observed", "expected", "residual")


def month_buyers(kept: DataFrame, year: int = 2012, month: int = 12) -> DataFrame:
    return kept.where(in_month("purchase_date", year, month)).select("contact_id").distinct()


def yearly_summary(valid: DataFrame) -> DataFrame:
    """Per calendar year: counts, amount statistics and mean quantity."""
    lines = valid.withColumn("year", F.year("purchase_date"))
    stats = (lines.groupBy("year")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("order_id").alias("orders"),
                  F.countDistinct("contact_id").alias("customers"),
                  F.countDistinct("product_id").alias("products"),
                  F.min("sales_amount").cast("double").alias("min"),
                  F.avg("sales_amount").cast("double").alias("mean"),
                  F.max("sales_amount").cast("double").alias("max"),
                  F.avg("quantity").alias("mean_quantity")))
    med = exact_quantiles(lines, "sales_amount", [0.5], by=["year"]).select(
        "year", F.col("q0").alias("median"))
    return (stats.join(med, "year")
            .withColumn("avg_prod_price", F.try_divide(F.col("mean"), F.col("mean_quantity")))
            .select("year", "rows", "orders", "customers", "products", "min", "mean",
                    "median", "max", "mean_quantity", "avg_prod_price"))


def column_summary(purchases: DataFrame, numeric=("quantity", "sales_amount")) -> DataFrame:
    """Row and null counts per column; order statistics for numeric columns."""
    cols = purchases.columns
    counts = purchases.agg(F.count(F.lit(1)).alias("_rows"),
                           *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    base = counts.selectExpr("_rows AS n", f"stack({len(cols)}, {stack}) AS (column, nulls)")
    pieces = []
    for c in numeric:
        q = exact_quantiles(purchases, c, [0.25, 0.5, 0.75])
        m = purchases.agg(F.min(c).cast("double").alias("min"),
                          F.avg(c).cast("double").alias("mean"),
                          F.max(c).cast("double").alias("max"))
        pieces.append(q.crossJoin(m).select(
            F.lit(c).alias("column"), "min", F.col("q0").alias("q1"),
            F.col("q1").alias("median"), "mean", F.col("q2").alias("q3"), "max"))
    numeric_stats = pieces[0]
    for p in pieces[1:]:
        numeric_stats = numeric_stats.unionByName(p)
    out = base.join(F.broadcast(numeric_stats), "column", "left")
    return out.select("column", F.col("n").cast("bigint"), F.col("nulls").cast("bigint"),
                      "min", "q1", "median", "mean", "q3", "max")


def purchase_preview(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines in a fixed order over all columns (a top-k)."""
    order = [F.col(c).asc_nulls_first() for c in BUSINESS_COLUMNS + ["loaded_at"]]
    return purchases.orderBy(*order).limit(n)


def category_daily_sales(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Daily sales per product category; unknown products and null categories
    are "unknown". The catalogue is joined after a per (product, day) partial
    sum, so the join sees one row per product and day."""
    per_product = (valid.groupBy("product_id", "purchase_date")
                   .agg(F.sum("sales_amount").alias("_s")))
    cats = products.select(
        "product_id",
        F.lower(F.regexp_replace("category", r"^\s+|\s+$", "")).alias("category"))
    return (per_product.join(cats, "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown")))
            .groupBy("category", "purchase_date")
            .agg(F.sum("_s").cast("decimal(28,2)").alias("total_sales")))

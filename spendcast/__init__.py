"""Customer revenue analytics on Spark.

From a table of order lines the package summarises sales and seasonality,
builds per-customer recency, frequency, monetary, breadth and tenure
features, profiles and transforms them, segments customers, fits and
compares regression models, and blends four of them to backtest and
forecast next year's revenue for any group of customers.
"""

__version__ = "0.1.0"

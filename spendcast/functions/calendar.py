"""Calendar columns of a date and right-closed amount bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Right-closed order-amount bands; the first also holds its lower edge 0.
AMOUNT_BREAKS = [0, 50, 100, 200, 500, 1000]


def calendar_columns(df: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Month, weekday (1 = Monday), ISO week, calendar year, quarter, day of year.

    The ISO week is paired with the calendar year, so 2012-01-01 is year 2012,
    week 52 and 2013-12-30 is year 2013, week 1.
    """
    d = F.col(date_col)
    return df.withColumns({
        "month": F.month(d),
        "weekday": (F.weekday(d) + 1).cast("int"),
        "week": F.weekofyear(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "day_num": F.dayofyear(d),
    })


def amount_band(amount: Column, breaks: list[float] = AMOUNT_BREAKS) -> Column:
    """Label of the right-closed band holding ``amount``; null outside all bands."""
    expr = None
    for i in range(len(breaks) - 1):
        lo, hi = breaks[i], breaks[i + 1]
        label = f"[{lo},{hi}]" if i == 0 else f"({lo},{hi}]"
        cond = (amount >= lo) & (amount <= hi) if i == 0 else (amount > lo) & (amount <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

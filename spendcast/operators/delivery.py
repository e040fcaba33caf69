"""Delivered order lines: parsing with a quarantine, checking, and merging each line once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import BUSINESS_COLUMNS

#: Why a delivered line is rejected, in the order in which it is checked. ``f`` holds its fields.
REJECTIONS = {
    "field_count": "size(f) <> 6",
    "empty_id": "f[0] = '' OR f[1] = '' OR f[3] = ''",
    "purchase_date": r"NOT f[2] RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z' OR try_cast(f[2] AS date) IS NULL",
    "quantity": r"NOT f[4] RLIKE '^-?[0-9]+\\z' OR try_cast(f[4] AS int) IS NULL",
    "sales_amount": r"NOT f[5] RLIKE '^-?[0-9]+([.][0-9]{1,2})?\\z' OR try_cast(f[5] AS decimal(18,2)) IS NULL",
}


def parse_lines(drops: DataFrame) -> DataFrame:
    """Every data line of the delivered CSV files with its typed fields and ``reason``, null for a valid line.

    The header (line 1) and empty lines are left out. Fields are bound by
    position, and quotes are part of the text. A rejected line has no typed fields.
    """
    reason = F.expr("CASE " + " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in REJECTIONS.items()) + " END")
    rows = (drops.where("line_no <> 1").withColumn("data", F.regexp_replace("line", r"\r\z", "")).where("data <> ''")
            .withColumn("f", F.split("data", ",", -1)).withColumn("reason", reason))

    def field(i: int, kind: str) -> Column:
        return F.when(F.col("reason").isNull(), F.expr(f"try_cast(get(f, {i}) AS {kind})"))

    kinds = ("string", "string", "date", "string", "int", "decimal(18,2)")
    return rows.select("file_name", "line_no", *(field(i, kind).alias(name) for i, (name, kind)
                                                 in enumerate(zip(BUSINESS_COLUMNS, kinds))),
                       "received_at", "line", "reason")


def new_lines(purchases: DataFrame, delivered: DataFrame) -> DataFrame:
    """The ``delivered`` valid lines that neither ``purchases`` nor an earlier file holds, as purchase rows.

    Repeats within one file all count. Once they are in ``purchases``, the same
    delivery has no new lines.
    """
    files = Window.partitionBy(*BUSINESS_COLUMNS).orderBy("received_at", "file_name")
    return (delivered.withColumn("file", F.rank().over(files)).where("file = 1")
            .join(purchases.select(*BUSINESS_COLUMNS), BUSINESS_COLUMNS, "left_anti")
            .select(*BUSINESS_COLUMNS, F.col("received_at").alias("loaded_at")))


def null_reasons(purchases: DataFrame) -> DataFrame:
    """``purchases`` with ``reasons``, one for each required field that is null; none for an accepted line."""
    return purchases.withColumn("reasons", F.array_compact(F.array(
        *(F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in BUSINESS_COLUMNS))))

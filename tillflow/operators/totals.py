"""Additive sales aggregates used by all revenue reports.

Totals consist of ``row_count``, ``amount_count`` and ``Total_Amount``. Rows with a missing amount count only
toward ``row_count``, so a group with no amounts has a sum of 0 and a null average.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, expr, lit, try_divide

from tillflow.functions.dates import get_sale_date_column_name, get_sale_date
from tillflow.functions.numbers import finite_or_null

TOTALS_COLUMNS = ("row_count", "amount_count", "Total_Amount")
TOTALS_SCHEMA = "row_count bigint, amount_count bigint, Total_Amount double"


def transaction_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from transactions."""
    amount = finite_or_null("Total_Amount")
    return [
        count("*").alias("row_count"),
        count(amount).alias("amount_count"),
        coalesce(F.sum(amount), lit(0.0)).alias("Total_Amount"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [expr(f"sum({name}) AS {name}") for name in TOTALS_COLUMNS]


def with_average(totals_df: DataFrame) -> DataFrame:
    """Replace ``amount_count`` with the mean amount, ``Avg_Order_Value``."""
    return totals_df.withColumn(
        "Avg_Order_Value", try_divide("Total_Amount", "amount_count")
    ).drop("amount_count")


def daily_totals(
    transactions: DataFrame, *group_cols: str, keep_undated: bool = False
) -> DataFrame:
    """Compute totals by ``group_cols`` and sale date, which is returned as ``Date``.

    Rows are pre-aggregated by raw date string, so dates are parsed once per group rather than once per row.
    """
    partial_df = transactions.groupBy(
        *group_cols, get_sale_date_column_name(transactions)
    ).agg(*transaction_aggregates())
    # The generator blocks predicate pushdown, so dates are parsed only after the first aggregation.
    parsed_df = partial_df.select(
        *group_cols,
        explode(array(get_sale_date(partial_df))).alias("Date"),
        *TOTALS_COLUMNS,
    )
    if not keep_undated:
        parsed_df = parsed_df.dropna(subset="Date")
    return parsed_df.groupBy(*group_cols, "Date").agg(*rollup_aggregates())

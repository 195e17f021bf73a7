"""Dashboard chart filters: date range, product category and product type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.functions.dates import format_year_month, parse_date_bound, get_sale_date
from tillflow.operators.cleaning import nullify_non_finite
from tillflow.operators.ranking import arrival_order


def filter_date_range(
    transactions: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Filter to sale dates from ``start`` to ``end`` inclusive, both given as year-month-day strings.

    The filter applies only if both bounds are set. An unparseable or reversed range matches nothing. If the
    store is partitioned by ``sale_month``, partitions outside the range are pruned.
    """
    if not (start and end):
        return transactions
    start_date = parse_date_bound(lit(start))
    end_date = parse_date_bound(lit(end))
    if "sale_month" in transactions.columns:
        transactions = transactions.filter(
            col("sale_month").between(
                format_year_month(start_date), format_year_month(end_date)
            )
        )
    return transactions.filter(
        get_sale_date(transactions).between(start_date, end_date)
    )


def filter_product(
    transactions: DataFrame,
    product_type: str | None = None,
    product_category: str | None = None,
) -> DataFrame:
    """Filter by exact match on product type, category or both. Empty filter values are ignored."""
    for field, filter_value in (
        ("Product_Type", product_type),
        ("Product_Category", product_category),
    ):
        if filter_value:
            transactions = transactions.filter(col(field) == filter_value)
    return transactions


def filter_transactions(
    transactions: DataFrame,
    start: str | None = None,
    end: str | None = None,
    product_type: str | None = None,
    product_category: str | None = None,
) -> DataFrame:
    """Return the transactions that match a chart's filters."""
    filtered_df = filter_date_range(
        filter_product(transactions, product_type, product_category), start, end
    )
    return nullify_non_finite(
        filtered_df.select(
            *arrival_order(filtered_df),
            get_sale_date(filtered_df).alias("sale_date"),
            "Customer_ID",
            col("Product_Type").alias("product"),
            col("products").alias("product_name"),
            "Total_Amount",
        )
    )

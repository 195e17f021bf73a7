"""Sales reports: revenue over time, by product and by order status, and the latest transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, get, grouping_id, lit, trunc

from tillflow.functions.dates import format_year_month
from tillflow.functions.numbers import RANKING_DECIMALS, rounded_desc
from tillflow.operators.cleaning import UNKNOWN
from tillflow.operators.filters import filter_date_range, filter_product
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import (
    SortOrder,
    arrival_order,
    rank_rows,
    top_rows,
    top_rows_per_group,
)
from tillflow.operators.totals import (
    TOTALS_COLUMNS,
    daily_totals,
    transaction_aggregates,
    rollup_aggregates,
    with_average,
)
from tillflow.runtime import checkpoint

LATEST_COUNT = 20
ROLLUP_LEVELS = ("product", "category", "month", "total")


def get_latest_rows(
    df: DataFrame, count: int = LATEST_COUNT, recency: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest ``count`` rows in a single pass, numbered by ``position`` from newest to oldest."""
    return top_rows(
        df, [desc(name) for name in recency or arrival_order(df)], count, "position"
    )


def latest_transactions(
    transactions: DataFrame,
    count: int = LATEST_COUNT,
    recency: Sequence[str] | None = None,
) -> DataFrame:
    """Return the most recently ingested transactions, newest first, regardless of sale date.

    ``recency`` may name other non-null columns to order by, such as the ``_id`` of a document store.
    A single-column scan finds the cutoff first, so full records are read only from the newest files.
    """
    order_col = (recency or arrival_order(transactions))[0]
    cutoff_df = (
        transactions.select(order_col)
        .orderBy(desc(order_col))
        .limit(count)
        .agg(F.min(order_col))
    )
    return get_latest_rows(
        transactions.filter(col(order_col) >= cutoff_df.scalar()), count, recency
    )


def daily_sales(
    transactions: DataFrame,
    start: str | None = None,
    end: str | None = None,
    product_type: str | None = None,
    product_category: str | None = None,
) -> DataFrame:
    """Return revenue per day, oldest first. Days without rows are not filled in."""
    filtered_df = filter_date_range(
        filter_product(transactions, product_type, product_category), start, end
    )
    return daily_totals(filtered_df).select("Date", "Total_Amount").orderBy("Date")


def avg_order_value(transactions: DataFrame) -> DataFrame:
    """Return the average transaction amount per day, oldest first."""
    return (
        with_average(daily_totals(transactions))
        .select("Date", "Avg_Order_Value")
        .orderBy("Date")
    )


def daily_sales_by_category(transactions: DataFrame) -> DataFrame:
    """Return daily totals and average order value for each product category."""
    return with_average(
        daily_totals(
            transactions.filter("Product_Category IS NOT NULL"), "Product_Category"
        )
    )


def product_totals(transactions: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``total_sales`` per product type. Also supports streaming input."""
    totals_df = (
        transactions.filter("Product_Type IS NOT NULL")
        .groupBy("Product_Type")
        .agg(*transaction_aggregates())
    )
    return totals_df.selectExpr(
        "Product_Type AS product", "row_count", "Total_Amount AS total_sales"
    )


def product_ranking_order() -> SortOrder:
    """Return the sort order for all product rankings: revenue descending, then name."""
    return [rounded_desc("total_sales"), "product"]


def product_popularity(
    transactions: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Rank all product types by revenue. Rows with unparseable dates are included unless a date range is set."""
    totals_df = product_totals(filter_date_range(transactions, start, end))
    return rank_rows(totals_df.drop("row_count"), product_ranking_order())


def best_sellers(transactions: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` product types by revenue."""
    return top_rows(
        product_totals(transactions).drop("row_count"), product_ranking_order(), count
    )


def order_status_distribution(transactions: DataFrame) -> DataFrame:
    """Count rows per order status, most frequent first. An order stored with two statuses is counted in both."""
    grouped = transactions.filter("Order_Status IS NOT NULL").groupBy("Order_Status")
    return rank_rows(
        grouped.agg(F.count("*").alias("Count")), [desc("Count"), "Order_Status"]
    )


def sales_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up sales by month, category and product type, with subtotals at each ``level``."""
    group_cols = ("sale_month", "Product_Category", "Product_Type")
    daily_df = daily_totals(transactions, *group_cols[1:]).withColumn(
        "sale_month", format_year_month(col("Date"))
    )
    level = get(lit(list(ROLLUP_LEVELS)), bit_count(grouping_id()))
    totals_df = (
        daily_df.fillna(UNKNOWN, group_cols[1:])
        .rollup(*group_cols)
        .agg(level.alias("level"), *rollup_aggregates())
    )
    return with_average(totals_df.select("level", *group_cols, *TOTALS_COLUMNS))


def monthly_top_products(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return each month's best-selling product types, with their rank in the previous calendar month.

    The previous rank is one plus the number of products that ranked higher. Counting these for only the top
    products avoids sorting a month's entire catalogue in a single task.
    """
    daily_df = daily_totals(
        transactions.filter("Product_Type IS NOT NULL"), "Product_Type"
    )
    monthly_df = checkpoint(
        daily_df.groupBy(
            trunc("Date", "month").alias("month"), col("Product_Type").alias("product")
        ).agg(F.sum("Total_Amount").alias("total_sales"))
    )
    top_products_df = top_rows_per_group(
        monthly_df, ["month"], product_ranking_order(), count
    )
    previous_month_df = monthly_df.selectExpr(
        "add_months(month, 1) AS month",
        "product",
        f"struct(-round(total_sales, {RANKING_DECIMALS}) AS shortfall, product) AS standing",
    )
    top_products_df = checkpoint(
        top_products_df.join(previous_month_df, ["month", "product"], "left")
    )
    previous_sort_keys_df = previous_month_df.selectExpr("month", "standing AS rival")
    previous_ranks_df = (
        lookup_join(previous_sort_keys_df, top_products_df, ["month"], "inner")
        .filter("rival <= standing")
        .groupBy("month", "product")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_products_df.join(previous_ranks_df, ["month", "product"], "left").select(
        format_year_month(col("month")).alias("sale_month"),
        "product",
        "rank",
        "total_sales",
        "previous_rank",
    )

"""Customer reports. Map-side partial aggregation prevents skew from high-volume customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, months_between, trunc

from tillflow.functions.dates import format_year_month, get_sale_date
from tillflow.functions.numbers import finite_or_null, rounded_desc
from tillflow.operators.ranking import (
    SortOrder,
    arrival_order,
    top_rows,
    top_rows_per_group,
)
from tillflow.operators.totals import transaction_aggregates, rollup_aggregates

TOP_CUSTOMER_COUNT = 10


def filter_identified_customers(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null, finite ``Customer_ID``."""
    return transactions.filter(isnotnull(finite_or_null("Customer_ID")))


def customer_totals(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum spend by customer ID and name, so an ID with two names counts as two customers. Supports streaming."""
    keys = [*group_cols, "Customer_ID", "Name"]
    totals_df = (
        filter_identified_customers(transactions)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*transaction_aggregates())
    )
    return totals_df.select(*keys, "Total_Amount")


def customer_ranking_order() -> SortOrder:
    """Return the sort order for all customer rankings: spend descending, then ID, then name."""
    return [rounded_desc("Total_Amount"), "Customer_ID", "Name"]


def top_customers(
    transactions: DataFrame, count: int = TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return the top ``count`` customers by total spend."""
    return top_rows(customer_totals(transactions), customer_ranking_order(), count)


def top_customers_by_category(
    transactions: DataFrame, count: int = TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return the top ``count`` customers by total spend in each product category."""
    totals_df = customer_totals(transactions, "Product_Category")
    top_customers_df = top_rows_per_group(
        totals_df, ["Product_Category"], customer_ranking_order(), count
    )
    return top_customers_df.select(
        "Product_Category", "rank", "Customer_ID", "Name", "Total_Amount"
    )


def name_conflicts(transactions: DataFrame) -> DataFrame:
    """Find customer IDs with multiple names, whose spend is split in the top-customers report."""
    named_df = filter_identified_customers(transactions).filter("Name IS NOT NULL")
    customers_df = (
        named_df.groupBy("Customer_ID", "Name")
        .agg(*transaction_aggregates())
        .groupBy("Customer_ID")
        .agg(
            F.count("*").alias("name_count"),
            expr("min(struct(-row_count, Name, Total_Amount)) AS main"),
            *rollup_aggregates(),
        )
    )
    return customers_df.filter("name_count > 1").selectExpr(
        "Customer_ID",
        "name_count",
        "row_count",
        "main.Name AS main_name",
        "Total_Amount",
        "main.Total_Amount AS main_name_amount",
    )


def customer_profiles(transactions: DataFrame) -> DataFrame:
    """Return each customer's latest name and segment, spend, mean rating, active period and favourite product type."""
    order_sql = ", ".join(arrival_order(transactions))
    sales_df = filter_identified_customers(transactions).withColumns(
        {"day": get_sale_date(transactions), "Ratings": finite_or_null("Ratings")}
    )
    product_stats_df = sales_df.groupBy("Customer_ID", "Product_Type").agg(
        *transaction_aggregates(),
        expr(f"max(IF(Name IS NULL, NULL, struct({order_sql}, Name))) AS named"),
        expr(
            f"max(IF(Customer_Segment IS NULL, NULL, struct({order_sql}, Customer_Segment))) AS classed"
        ),
        expr("sum(Ratings) AS rating_sum"),
        expr("count(Ratings) AS rating_count"),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
    )
    return product_stats_df.groupBy("Customer_ID").agg(
        expr("max(named).Name AS Name"),
        expr("max(classed).Customer_Segment AS Customer_Segment"),
        expr("sum(row_count) AS row_count"),
        expr("sum(Total_Amount) AS Total_Amount"),
        expr("try_divide(sum(Total_Amount), sum(amount_count)) AS Avg_Order_Value"),
        expr("try_divide(sum(rating_sum), sum(rating_count)) AS avg_rating"),
        expr("min(first_day) AS first_day"),
        expr("max(last_day) AS last_day"),
        expr(
            "min_by(Product_Type, struct(-row_count, Product_Type)) FILTER (WHERE Product_Type IS NOT NULL)"
        ).alias("favourite_product"),
    )


def retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first purchase month.

    Rows are pre-aggregated by customer and month, so both windows run over monthly totals, not raw transactions.
    """
    sales_df = filter_identified_customers(transactions).withColumn(
        "sale_month", trunc(get_sale_date(transactions), "month")
    )
    monthly_df = (
        sales_df.dropna(subset="sale_month")
        .groupBy("Customer_ID", "sale_month")
        .agg(*transaction_aggregates())
    )
    first_month = F.min("sale_month").over(Window.partitionBy("Customer_ID"))
    months_since = (
        months_between("sale_month", "first_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_df.withColumn("first_month", first_month)
        .groupBy(
            format_year_month(col("first_month")).alias("cohort_month"), months_since
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("Total_Amount").alias("Total_Amount"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_customers"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "Total_Amount",
        )
    )

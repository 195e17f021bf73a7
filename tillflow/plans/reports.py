"""Sales and customer reports over the transaction store."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import dashboard
from tillflow.operators import (
    baskets,
    chart_requests,
    customers,
    filters,
    orders,
    sales,
    sketches,
)
from tillflow.plans.dataset import Dataset
from tillflow.sources.json_records import export_report


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 20 most recently ingested transactions."""
    data = Dataset(spark, data_dir)
    return export_report(
        sales.latest_transactions(data.transactions()), data.new_folder("latest")
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily revenue."""
    data = Dataset(spark, data_dir)
    return export_report(
        sales.daily_sales(data.transactions()), data.new_folder("daily-sales")
    )


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the average order value per day."""
    data = Dataset(spark, data_dir)
    return export_report(
        sales.avg_order_value(data.transactions()), data.new_folder("order-value")
    )


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all product types, ranked by revenue."""
    data = Dataset(spark, data_dir)
    return export_report(
        sales.product_popularity(data.transactions()), data.new_folder("popularity")
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top ten customers by total spend."""
    data = Dataset(spark, data_dir)
    return export_report(
        customers.top_customers(data.transactions()), data.new_folder("top-customers")
    )


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export row counts by order status."""
    data = Dataset(spark, data_dir)
    return export_report(
        sales.order_status_distribution(data.transactions()),
        data.new_folder("statuses"),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six dashboard panels from a single snapshot of the store."""
    data = Dataset(spark, data_dir)
    return dashboard.refresh_dashboard(spark, data.store, data.new_folder("dashboard"))


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily report in two increments split at the ``ingest_seq`` midpoint, and return the second result."""
    data = Dataset(spark, data_dir)
    transactions_df = data.transactions()
    report_path = data.new_folder("daily-report")
    min_seq, max_seq = transactions_df.selectExpr(
        "min(ingest_seq)", "max(ingest_seq)"
    ).first()
    if min_seq is not None:
        dashboard.update_daily_report(
            transactions_df, report_path, up_to=(min_seq + max_seq) // 2
        )
    return dashboard.update_daily_report(transactions_df, report_path)


def filter_transactions(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-06-30",
    product_type: str = "Lamps",
    product_category: str = "Home Decor",
) -> DataFrame:
    """Filter transactions by date range and product; defaults to lamps sold in the first half of 2024."""
    transactions_df = Dataset(spark, data_dir).transactions()
    return filters.filter_transactions(
        transactions_df, start, end, product_type, product_category
    )


def daily_sales_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales for each logged chart request."""
    data = Dataset(spark, data_dir)
    return chart_requests.daily_sales_by_request(
        data.transactions(), data.report_requests()
    )


def product_popularity_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product popularity for each logged chart request."""
    data = Dataset(spark, data_dir)
    return chart_requests.product_popularity_by_request(
        data.transactions(), data.report_requests()
    )


def chart_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged chart request's date range and product filter could be applied."""
    data = Dataset(spark, data_dir)
    return chart_requests.audit_requests(data.transactions(), data.report_requests())


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their first and last stored status."""
    return orders.status_flow(Dataset(spark, data_dir).transactions())


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily sales time series for each product category."""
    return sales.daily_sales_by_category(Dataset(spark, data_dir).transactions())


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sales rollup by month, category and product type, with subtotals for drill-down."""
    data = Dataset(spark, data_dir)
    return data.new_table("rollup").replace(sales.sales_rollup(data.transactions()))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five best sellers with their rank in the previous month."""
    return sales.monthly_top_products(Dataset(spark, data_dir).transactions())


def top_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each product category."""
    return customers.top_customers_by_category(Dataset(spark, data_dir).transactions())


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into one profile row per customer."""
    return customers.customer_profiles(Dataset(spark, data_dir).transactions())


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.retention(Dataset(spark, data_dir).transactions())


def customers_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product type, return the five others with the highest customer overlap."""
    return baskets.also_bought(Dataset(spark, data_dir).transactions())


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per category and month."""
    return sketches.monthly_customers(Dataset(spark, data_dir).transactions())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median, 90th and 99th percentile of order value."""
    return sketches.order_value_quantiles(Dataset(spark, data_dir).transactions())


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that account for more than 0.1% of all rows."""
    return sketches.frequent_customers(Dataset(spark, data_dir).transactions())

"""The dashboard's six panels, numbered and formatted for display."""

from pyspark.sql import DataFrame

from tillflow.functions.numbers import format_money
from tillflow.operators import customers, sales
from tillflow.operators.cleaning import nullify_non_finite
from tillflow.operators.ranking import rank_rows
from tillflow.operators.totals import daily_totals, with_average
from tillflow.runtime import checkpoint, run_concurrently

# The columns of the live table, and all record fields required by the panels.
FEED_FIELDS = (
    "Transaction_ID",
    "Customer_ID",
    "Name",
    "Product_Category",
    "Amount",
    "Ratings",
    "Order_Status",
)
PANEL_FIELDS = (*FEED_FIELDS, "Date", "Product_Type", "Total_Amount")

# Maps each panel to the (label, value) columns of its chart.
PANELS = {
    "latest": ("Name", "Amount"),
    "daily_sales": ("Date", "Total_Amount"),
    "avg_order_value": ("Date", "Avg_Order_Value"),
    "product_popularity": ("product", "total_sales"),
    "top_customers": ("Name", "Total_Amount"),
    "order_status": ("Order_Status", "Count"),
}


def compute_panels(transactions: DataFrame) -> dict[str, DataFrame]:
    """Compute all panels concurrently. Rows are in display order, numbered by ``position``."""
    latest_df, daily_df, products_df, top_customers_df, statuses_df = run_concurrently(
        transactions.sparkSession,
        [
            lambda: checkpoint(sales.latest_transactions(transactions)),
            lambda: rank_rows(with_average(daily_totals(transactions)), ["Date"]),
            lambda: sales.product_popularity(transactions),
            lambda: checkpoint(customers.top_customers(transactions)),
            lambda: sales.order_status_distribution(transactions),
        ],
    )
    panels = {
        "latest": nullify_non_finite(latest_df),
        "daily_sales": daily_df.select("rank", "Date", "Total_Amount"),
        "avg_order_value": daily_df.select("rank", "Date", "Avg_Order_Value"),
        "product_popularity": products_df,
        "top_customers": top_customers_df.withColumn(
            "shown", format_money("Total_Amount")
        ),
        "order_status": statuses_df,
    }
    return {
        name: panel.withColumnRenamed("rank", "position")
        for name, panel in panels.items()
    }


def to_chart_points(name: str, panel: DataFrame) -> DataFrame:
    """Convert a panel to the common schema ``report, position, label, value, shown``. Dates become ISO strings."""
    label_col, value_col = PANELS[name]
    return panel.selectExpr(
        f"'{name}' AS report",
        "position",
        f"string({label_col}) AS label",
        f"double({value_col}) AS value",
        "shown" if "shown" in panel.columns else "string(NULL) AS shown",
    )

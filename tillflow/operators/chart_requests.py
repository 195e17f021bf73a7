"""Batch processing of logged chart requests, each with its own date range.

Matching ranges to days is a range join, which Spark would run as a nested loop over every request and day.
This module rewrites it as an equi-join. Dates are bucketed into aligned blocks of 1, 4, 16, ... days; each day
belongs to one block of each size, and any range decomposes exactly into a few blocks of each size. The source is
scanned once, regardless of the number of requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lit,
    nullif,
    row_number,
    when,
)

from tillflow.functions.dates import parse_date_bound
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import rank_large_groups
from tillflow.operators.sales import product_ranking_order
from tillflow.operators.totals import daily_totals
from tillflow.runtime import checkpoint, get_parallelism

SALES_ROUTE = "historical_sales"
POPULARITY_ROUTE = "product_popularity"

BLOCK_GROWTH = 4
# The largest block spans all four-digit years. Day numbers start at 1; 0 is reserved for rows with a null date.
BLOCK_SIZES = [BLOCK_GROWTH**level for level in range(12)]
BLOCK_KEY = ["block_size", "block"]
ANY_PRODUCT = ""
# Maximum number of products in a chart that is ranked by a single task.
PRODUCTS_PER_TASK = 1_000_000


def _day_number(day: Column) -> Column:
    return datediff(day, expr("DATE'0001-01-01'")) + 1


def _explode_days_to_blocks(daily_df: DataFrame) -> DataFrame:
    """Explode each row into one row per block containing its ``Date``."""
    indexed_df = daily_df.withColumn(
        "day_number", coalesce(_day_number(col("Date")), lit(0))
    )
    return indexed_df.withColumn("block_size", explode(lit(BLOCK_SIZES))).withColumn(
        "block", expr("day_number div block_size")
    )


def _explode_ranges_to_blocks(requests: DataFrame) -> DataFrame:
    """Explode each request into the disjoint blocks covering its date range, or all dates if it has no range."""
    has_range = expr("start_text != '' AND end_text != ''")
    ranges_df = requests.withColumns(
        {
            "since": when(
                has_range, _day_number(parse_date_bound(col("start_text")))
            ).otherwise(0),
            "until": when(
                has_range, _day_number(parse_date_bound(col("end_text"))) + 1
            ).otherwise(BLOCK_SIZES[-1]),
        }
    )
    # Blocks in [low, high) fit within the range. Those in [inner_low, inner_high) are covered by larger blocks.
    bounds_df = ranges_df.withColumn(
        "block_size", explode(lit(BLOCK_SIZES))
    ).selectExpr(
        "*",
        "ceil(since / block_size) AS low",
        "floor(until / block_size) AS high",
        f"ceil(low / {BLOCK_GROWTH}) * {BLOCK_GROWTH} AS inner_low",
        f"floor(high / {BLOCK_GROWTH}) * {BLOCK_GROWTH} AS inner_high",
    )
    edges_df = bounds_df.filter("low < high").selectExpr(
        "*",
        "stack(2, low, least(inner_low, high), greatest(inner_low, inner_high), high) AS (edge, edge_end)",
    )
    return edges_df.filter("edge < edge_end").withColumn(
        "block", expr("explode(sequence(edge, edge_end - 1))")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate logged requests and repartition for full parallelism, as results are far larger than requests."""
    return (
        requests.drop("requested_at")
        .distinct()
        .repartition(get_parallelism(requests.sparkSession), "request_id")
    )


def daily_sales_by_request(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return daily revenue for each sales-chart request. A request's ``category`` filters on product type."""
    daily_df = daily_totals(transactions, "Product_Type")
    category_expr = explode(
        array(lit(ANY_PRODUCT), nullif("Product_Type", lit(ANY_PRODUCT)))
    )
    series_df = (
        daily_df.withColumn("category", category_expr)
        .dropna(subset="category")
        .groupBy("category", "Date")
        .agg(F.sum("Total_Amount").alias("Total_Amount"))
    )
    blocks_df = _explode_days_to_blocks(checkpoint(series_df)).drop("day_number")
    deduped_df = deduplicate_requests(
        requests.filter(col("route") == SALES_ROUTE)
    ).fillna(ANY_PRODUCT, "category")
    joined_df = lookup_join(
        _explode_ranges_to_blocks(deduped_df),
        blocks_df,
        ["category", *BLOCK_KEY],
        "inner",
    )
    return joined_df.select("request_id", "Date", "Total_Amount")


def product_popularity_by_request(
    transactions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Rank products for each popularity-chart request. Rows with a null date are included when no range applies."""
    daily_df = daily_totals(
        transactions.filter("Product_Type IS NOT NULL"),
        "Product_Type",
        keep_undated=True,
    )
    blocks_df = checkpoint(
        _explode_days_to_blocks(daily_df)
        .groupBy(*BLOCK_KEY, col("Product_Type").alias("product"))
        .agg(F.sum("Total_Amount").alias("total_sales"))
    )
    deduped_df = deduplicate_requests(requests.filter(col("route") == POPULARITY_ROUTE))
    totals_df = (
        lookup_join(
            _explode_ranges_to_blocks(deduped_df), blocks_df, BLOCK_KEY, "inner"
        )
        .groupBy("request_id", "product")
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    # The largest block has one row per product, so its row count is an upper bound on chart size.
    if (
        blocks_df.filter(col("block_size") == BLOCK_SIZES[-1]).count()
        > PRODUCTS_PER_TASK
    ):
        return rank_large_groups(totals_df, "request_id", product_ranking_order())
    rank_window = Window.partitionBy("request_id").orderBy(*product_ranking_order())
    return totals_df.withColumn("rank", row_number().over(rank_window))


def audit_requests(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify how each request's date range and ``category`` were handled, to explain empty or unfiltered charts.

    ``range_outcome`` is one of none, lone_bound, unreadable, reversed or applied. ``filter_outcome`` is one of none,
    ignored (by the popularity chart), applied, product_category (given instead of a product type) or unknown.
    """
    lookup_df = (
        transactions.selectExpr(
            "stack(2, Product_Type, true, Product_Category, false) AS (category, is_type)"
        )
        .groupBy("category")
        .agg(bool_or("is_type").alias("is_type"))
    )
    start_date = parse_date_bound(col("start_text"))
    end_date = parse_date_bound(col("end_text"))
    range_outcome = (
        when(expr("start_text = '' AND end_text = ''"), "none")
        .when(expr("start_text = '' OR end_text = ''"), "lone_bound")
        .when(start_date <= end_date, "applied")
        .when(start_date > end_date, "reversed")
        .otherwise("unreadable")
    )
    filter_outcome = expr(f"""CASE WHEN category = '' THEN 'none'
                 WHEN route != '{SALES_ROUTE}' THEN 'ignored'
                 WHEN is_type THEN 'applied'
                 WHEN NOT is_type THEN 'product_category'
                 ELSE 'unknown' END""")
    return lookup_join(
        deduplicate_requests(requests).fillna(""), checkpoint(lookup_df), ["category"]
    ).select(
        "request_id",
        "route",
        range_outcome.alias("range_outcome"),
        filter_outcome.alias("filter_outcome"),
    )

"""Approximate aggregations using mergeable sketches, with one scan and a fixed shuffle size per task and group."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillflow.functions.dates import format_year_month, get_sale_date
from tillflow.functions.numbers import finite_or_null

# 2**15 registers give a standard error of 0.6%, so the chance of a 5% error is negligible.
DISTINCT_SKETCH_BITS = 15
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256
# A frequent-items sketch with m counters has a maximum error of 3.5 * rows / m.
FREQUENCY_ERROR_FACTOR = 3.5


def frequent_values(df: DataFrame, value_col: Column, share: float) -> DataFrame:
    """Return ``value, estimated_rows, total_rows`` for values that exceed ``share`` of the non-null rows.

    The estimation error is at most ``share / 5`` of those rows. Every value above ``share`` is returned and
    none below ``share / 2``, so the result has at most ``2 / share`` rows.
    """
    num_counters = math.ceil(5 * FREQUENCY_ERROR_FACTOR / share)
    values_df = df.select(value_col.alias("value")).dropna()
    partial_sketches_df = (
        values_df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            expr("count(*) AS row_count"),
        )
    )
    # Without a grouping key, Spark 4.1 fails on any partition that has no sketch to combine.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(row_count) AS total_rows"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))",
            "total_rows",
        )
        .filter(col("count") > col("total_rows") * (0.75 * share))
        .selectExpr("item AS value", "count AS estimated_rows", "total_rows")
    )


def frequent_customers(transactions: DataFrame, share: float = 0.001) -> DataFrame:
    """Find customers with a disproportionate share of the rows, who skew rankings and training."""
    # Adding zero normalizes -0.0 to 0.0, which the sketch would otherwise count separately.
    customers_df = frequent_values(
        transactions, finite_or_null("Customer_ID") + 0.0, share
    )
    return customers_df.withColumnRenamed("value", "Customer_ID")


def monthly_customers(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct customers in each category, per month and across ``all`` months."""
    purchases_df = transactions.select(
        "Product_Category",
        format_year_month(get_sale_date(transactions)).alias("sale_month"),
        finite_or_null("Customer_ID").alias("customer"),
    ).dropna()
    monthly_df = purchases_df.groupBy("Product_Category", "sale_month").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("customer"), DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_df.withColumn("sale_month", explode(array("sale_month", lit("all"))))
        .groupBy("Product_Category", "sale_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def order_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the daily median and upper percentiles of order value, which show skew that the average hides."""
    amounts_df = transactions.select(
        get_sale_date(transactions).alias("Date"),
        finite_or_null("Total_Amount").alias("amount"),
    )
    percentiles = percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        amounts_df.dropna()
        .groupBy("Date")
        .agg(
            count("*").alias("amount_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

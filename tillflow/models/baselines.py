"""Group-mean and majority-class baselines for evaluating the trained models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from tillflow.models.metrics import (
    RegressionMetrics,
    grouped_regression_metrics,
    aggregate_label_stats,
)
from tillflow.operators.cleaning import drop_incomplete, fill_defaults
from tillflow.operators.joins import lookup_join
from tillflow.runtime import checkpoint, run_concurrently, create_small_dataframe

# Maps each target to the (label column, grouping column) of its group-mean baseline.
REGRESSION_BASELINES = {
    "revenue": ("Total_Amount", "Total_Purchases"),
    "ratings": ("Ratings", "Product_Type"),
}
PAYMENT_BASELINE_GROUPS = ("Customer_Segment", "Shipping_Method", "Income")


def compute_mean_predictions(
    transactions: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Return the mean ``label`` of each ``by`` group as ``prediction``, ignoring rows with a missing key or label."""
    complete_df = drop_incomplete(transactions.select(*by, label), [*by, label])
    return complete_df.groupBy(*by).agg(avg(label).alias("prediction"))


def attach_predictions(
    df: DataFrame, predictions: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``prediction`` onto ``df`` by ``join_keys``, leaving it null for unmatched rows.

    Predictions with duplicate keys are averaged first, so the join preserves the row count.
    """
    deduplicated_df = predictions.groupBy(*join_keys).agg(
        avg("prediction").alias("prediction")
    )
    return lookup_join(df, checkpoint(deduplicated_df), join_keys)


def group_mean_metrics(
    transactions: DataFrame, label: str, by: str
) -> RegressionMetrics:
    """Compute regression metrics for predicting ``label`` as its mean per ``by`` group, after filling defaults."""
    stats_df = aggregate_label_stats(
        fill_defaults(transactions.select(by, label)), [by], label
    )
    return grouped_regression_metrics(stats_df, prediction="label_mean")


def evaluate_regression_baselines(transactions: DataFrame) -> DataFrame:
    """Compute RMSE and R squared for the group-mean revenue and ratings baselines."""
    spark = transactions.sparkSession
    jobs = [
        partial(group_mean_metrics, transactions, *columns)
        for columns in REGRESSION_BASELINES.values()
    ]
    results = zip(REGRESSION_BASELINES, run_concurrently(spark, jobs))
    return create_small_dataframe(
        spark,
        [{"target": target, **metrics._asdict()} for target, metrics in results],
        "target string, row_count bigint, rmse double, r2 double",
    )


def count_majority_class_outcomes(
    transactions: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Return ``actual, predicted, row_count`` for predicting each group's majority class. Ties break by code point."""
    labelled_df = fill_defaults(
        transactions.select(*by, col(label).alias("actual"))
    ).dropna(subset="actual")
    counts_df = checkpoint(
        labelled_df.groupBy(*by, "actual").agg(expr("count(*) AS row_count"))
    )
    predictions_df = counts_df.groupBy(*by).agg(
        expr("min(struct(-row_count, actual)).actual AS predicted")
    )
    return lookup_join(counts_df, checkpoint(predictions_df), by).select(
        "actual", "predicted", "row_count"
    )

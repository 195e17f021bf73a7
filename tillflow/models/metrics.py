"""Evaluation metrics for regression and classification.

Metrics are computed on groups of rows that share a prediction, so a model is run once per group rather than per row.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillflow.runtime import checkpoint


class RegressionMetrics(NamedTuple):
    """Regression evaluation results. Metrics are ``None`` for empty input, and so is ``r2`` for a constant label."""

    row_count: int
    rmse: float | None = None
    r2: float | None = None
    label_mean: float | None = None
    label_stddev: float | None = None

    def rmse_of_constant(self, constant: float) -> float | None:
        """Return the RMSE on the same rows of a baseline that always predicts ``constant``."""
        return (
            math.hypot(self.label_stddev, self.label_mean - constant)
            if self.row_count
            else None
        )


def with_metrics(rows: DataFrame, **metrics: float | None) -> DataFrame:
    """Add overall metrics, such as a model's error, to ``rows`` as constant columns."""
    return rows.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.items()}
    )


def aggregate_label_stats(
    rows: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute ``row_count, label_mean, label_variance`` per group: the sufficient statistics for squared error."""
    return rows.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"),
        # Clamp the mean to the label range so it is exact when all labels are equal.
        expr(
            f"least(greatest(avg(`{label}`), min(`{label}`)), max(`{label}`)) AS label_mean"
        ),
        expr(f"var_pop(`{label}`) AS label_variance"),
    )


def grouped_regression_metrics(
    label_stats: DataFrame, prediction: str = "prediction"
) -> RegressionMetrics:
    """Compute metrics over all rows summarised by :func:`aggregate_label_stats`, given one ``prediction`` per group.

    The mean is computed first and subtracted before squaring, to preserve precision for large labels with low variance.
    """
    row_count, mean = label_stats.selectExpr(
        "sum(row_count)",
        "least(greatest(sum(row_count * label_mean) / sum(row_count), min(label_mean)), max(label_mean))",
    ).first()
    if not row_count:
        return RegressionMetrics(0)

    def mean_squared_error(estimate: Column) -> Column:
        return (
            F.sum(
                col("row_count")
                * (col("label_variance") + (col("label_mean") - estimate) ** 2)
            )
            / row_count
        )

    mse, variance = label_stats.select(
        mean_squared_error(col(prediction)), mean_squared_error(lit(mean))
    ).first()
    r2 = 1 - mse / variance if variance else None
    return RegressionMetrics(row_count, math.sqrt(mse), r2, mean, math.sqrt(variance))


def regression_metrics(
    scored: DataFrame, label: str, prediction: str = "prediction"
) -> RegressionMetrics:
    """Compute regression metrics over the rows that have both a label and a prediction."""
    single_row_groups = scored.dropna(subset=[label, prediction]).selectExpr(
        "1L AS row_count",
        f"`{label}` AS label_mean",
        "0D AS label_variance",
        f"`{prediction}` AS prediction",
    )
    return grouped_regression_metrics(single_row_groups)


def count_outcomes(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return the non-zero confusion matrix cells for the labelled rows as ``actual, predicted, row_count``."""
    outcomes = scored.selectExpr(
        f"`{label}` AS actual", f"`{prediction}` AS predicted"
    ).dropna(subset="actual")
    return outcomes.groupBy("actual", "predicted").agg(expr("count(*) AS row_count"))


def classification_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute counts and F1 per actual class, plus overall accuracy and weighted F1, from :func:`count_outcomes`."""
    stacked_counts = outcomes.selectExpr(
        """stack(2, actual, row_count, 0L, IF(actual = predicted, row_count, 0L),
                    predicted, 0L, row_count, 0L) AS (label, actual_rows, predicted_rows, correct_rows)"""
    )
    class_metrics = checkpoint(
        stacked_counts.groupBy("label")
        .agg(*(expr(f"sum({name}) AS {name}") for name in stacked_counts.columns[1:]))
        .filter("actual_rows > 0")
        .withColumn(
            "label_f1", expr("2 * correct_rows / (actual_rows + predicted_rows)")
        )
    )
    overall_metrics = class_metrics.selectExpr(
        "sum(correct_rows) / sum(actual_rows) AS accuracy",
        "sum(label_f1 * actual_rows) / sum(actual_rows) AS f1",
    )
    return with_metrics(class_metrics, **overall_metrics.first().asDict())

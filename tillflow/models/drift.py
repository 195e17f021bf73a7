"""Categorical feature drift between training data and live data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillflow.models.dictionaries import count_labels
from tillflow.models.features import INPUT_CATEGORIES
from tillflow.operators.cleaning import fill_defaults
from tillflow.runtime import checkpoint


def compute_feature_drift(
    training: DataFrame, live: DataFrame, features: Sequence[str] = INPUT_CATEGORIES
) -> DataFrame:
    """Return each label's count and share in both datasets, with its feature's total variation distance as ``drift``."""

    def count_feature_labels(
        df: DataFrame, train_count_expr: str, live_count_expr: str
    ) -> DataFrame:
        return count_labels(fill_defaults(df.select(*features)), features).selectExpr(
            "column_name AS feature",
            "label",
            f"{train_count_expr} AS train_rows",
            f"{live_count_expr} AS live_rows",
        )

    label_counts = checkpoint(
        count_feature_labels(training, "row_count", "0L")
        .union(count_feature_labels(live, "0L", "row_count"))
        .groupBy("feature", "label")
        .agg(expr("sum(train_rows) AS train_rows"), expr("sum(live_rows) AS live_rows"))
    )
    # Both broadcast tables are small, with one row per feature.
    totals = label_counts.groupBy("feature").agg(
        expr("sum(train_rows) AS train_total"), expr("sum(live_rows) AS live_total")
    )
    shares = label_counts.join(broadcast(totals), "feature").selectExpr(
        *label_counts.columns,
        "try_divide(train_rows, train_total) AS train_share",
        "try_divide(live_rows, live_total) AS live_share",
        "train_rows = 0 AS unseen",
    )
    distances = shares.groupBy("feature").agg(
        expr("sum(abs(train_share - live_share)) / 2 AS drift")
    )
    return shares.join(broadcast(distances), "feature")

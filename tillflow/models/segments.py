"""Transaction and customer segmentation, with segment profiles and silhouette evaluation."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, desc

from tillflow.models import clustering
from tillflow.models.clustering import CLUSTERS, SEED, Centres
from tillflow.models.dictionaries import Dictionaries
from tillflow.models.features import (
    get_categorical_features,
    coordinate_columns,
    with_coordinates,
)
from tillflow.operators.cleaning import fill_defaults, value_or_default
from tillflow.operators.customers import filter_identified_customers
from tillflow.operators.ranking import rank_rows
from tillflow.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    create_small_dataframe,
)
from tillflow.sources import files

# Transaction clustering features (unscaled) and their column names in reports.
FEATURES = (
    "Customer_Segment",
    "Shipping_Method",
    "Income",
    "Gender",
    "Total_Amount",
    "Age",
)
COORDINATE_NAMES = (
    "segment_index",
    "shipping_index",
    "income_index",
    "gender_index",
    "Total_Amount",
    "Age",
)
AMOUNT_AXIS = FEATURES.index("Total_Amount")

CANDIDATE_COUNTS = range(2, 7)
PAYMENT_METHOD_COUNT = 4


class Examples(NamedTuple):
    """Encoded transaction features and the category dictionaries used to encode them."""

    dictionaries: Dictionaries
    points: DataFrame


def prepare_training_data(
    transactions: DataFrame, folder: str | None = None
) -> Examples:
    """Encode transactions for reuse across fits and evaluations. Large datasets are materialised in ``folder``."""
    categorical_cols = get_categorical_features(FEATURES)
    dictionaries = Dictionaries.fit(
        fill_defaults(transactions.select(*categorical_cols)), categorical_cols
    )
    encoded_df = with_coordinates(
        transactions.select(*FEATURES), FEATURES, dictionaries
    )
    return Examples(
        dictionaries,
        clustering.materialise_points(encoded_df, len(FEATURES), folder, AMOUNT_AXIS),
    )


@dataclass(frozen=True)
class Segmenter:
    """Assigns transactions to segments, numbered from 0 in ascending order of their centre's ``Total_Amount``."""

    dictionaries: Dictionaries
    centres: Centres

    @classmethod
    def fit(
        cls, training: Examples, k: int = CLUSTERS, seed: int = SEED
    ) -> "Segmenter":
        """Fit a k-means model with ``k`` segments."""
        return cls(
            training.dictionaries,
            clustering.kmeans(training.points, AMOUNT_AXIS, k, seed),
        )

    def save(self, path: str) -> None:
        """Save the centres and dictionaries to ``path``, overwriting any existing ones."""
        spark = self.dictionaries.table.sparkSession
        self.dictionaries.save(f"{path}/dictionaries")
        files.write_text(spark, f"{path}/centres.json", json.dumps(self.centres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmenter":
        """Load a segmenter using only the files saved in ``path``."""
        centres = json.loads(files.read_text(spark, f"{path}/centres.json"))
        return cls(Dictionaries.load(spark, f"{path}/dictionaries"), centres)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the nearest ``cluster`` and its ``centre`` to a batch or streaming DataFrame."""
        feature_cols = coordinate_columns(len(FEATURES))
        encoded_df = with_coordinates(df, FEATURES, self.dictionaries).withColumn(
            "features", array(*feature_cols)
        )
        clustered_df = clustering.assign_clusters(encoded_df, self.centres).drop(
            "squared_distance", *feature_cols
        )
        return clustering.with_centre(clustered_df, self.centres)

    def silhouettes(self, training: Examples) -> DataFrame:
        """Return each segment's centre, size and mean silhouette score on the training data."""
        clustered_df = clustering.assign_clusters(training.points, self.centres)
        scores_df = clustering.silhouettes(
            clustered_df, len(FEATURES), len(self.centres)
        )
        return clustering.with_centre(scores_df, self.centres).select(
            "cluster", "centre", *scores_df.columns[1:]
        )

    def payment_profile(self, transactions: DataFrame) -> DataFrame:
        """Count rows by segment and payment method. Null payment methods form a separate group."""
        return self._count_by(transactions, "Payment_Method").orderBy(
            "cluster", "Payment_Method"
        )

    def income_profile(self, transactions: DataFrame) -> DataFrame:
        """Count rows by segment and income class, ranked by highest-spend segment, then by descending count."""
        counts_df = self._count_by(
            transactions.withColumn("Income", value_or_default("Income")), "Income"
        )
        ranked_df = rank_rows(
            counts_df, [desc("cluster"), desc("count"), "Income"], "position"
        )
        return ranked_df.select("cluster", "Income", "count", "position", "centre")

    def _count_by(self, transactions: DataFrame, group_col: str) -> DataFrame:
        counts_df = self.assign(transactions).groupBy("cluster", group_col).count()
        return clustering.with_centre(counts_df, self.centres)


def fit_deterministic_segments(training: Examples, k: int = CLUSTERS) -> DataFrame:
    """Return segment sizes and centres from a fixed initialisation, independent of Spark cluster and row order."""
    with cached(training.points) as points:
        centres, sizes = clustering.refine_centres(
            points, clustering.init_centres_along_axis(points, AMOUNT_AXIS, k)
        )
    return create_small_dataframe(
        training.points.sparkSession,
        [
            {
                "cluster": cluster_id,
                "row_count": size,
                **dict(zip(COORDINATE_NAMES, centre)),
            }
            for cluster_id, (size, centre) in enumerate(zip(sizes, centres))
        ],
        ", ".join(
            [
                "cluster int",
                "row_count bigint",
                *(f"{name} double" for name in COORDINATE_NAMES),
            ]
        ),
    )


def compare_segment_counts(
    training: Examples, k_values: Sequence[int] = CANDIDATE_COUNTS
) -> DataFrame:
    """Return the centres, cost and silhouette score for each k, flagging the highest score as ``chosen``."""

    def evaluate_k(k: int) -> dict:
        segmenter = Segmenter.fit(training, k)
        clustered_df = clustering.assign_clusters(training.points, segmenter.centres)
        stats_df = clustered_df.selectExpr(
            "count(*) AS row_count", "sum(squared_distance) AS cost"
        )
        silhouette = segmenter.silhouettes(training).first().silhouette
        return {
            "k": k,
            "centres": segmenter.centres,
            "silhouette": silhouette,
            **stats_df.first().asDict(),
        }

    spark = training.points.sparkSession
    trials = run_concurrently(spark, (partial(evaluate_k, k) for k in sorted(k_values)))
    scored_trials = [trial for trial in trials if trial["silhouette"] is not None]
    best_trial = max(
        scored_trials, key=lambda trial: trial["silhouette"], default=trials[0]
    )
    return create_small_dataframe(
        spark,
        [{**trial, "chosen": trial is best_trial} for trial in trials],
        "k int, row_count bigint, centres array<array<double>>, cost double, silhouette double, chosen boolean",
    )


def declared_segment_silhouettes(training: Examples) -> DataFrame:
    """Return silhouette scores for the source ``Customer_Segment`` labels, as a baseline for the learned segments."""
    column = "Customer_Segment"
    index_col = coordinate_columns(len(FEATURES))[FEATURES.index(column)]
    clustered_df = training.points.withColumn("cluster", col(index_col).cast("int"))
    scores_df = clustering.silhouettes(
        clustered_df, len(FEATURES), training.dictionaries.size(column)
    )
    return training.dictionaries.decode(scores_df, column, "cluster", column).select(
        column, *scores_df.columns[1:]
    )


def segment_customers(
    transactions: DataFrame,
    num_methods: int = PAYMENT_METHOD_COUNT,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by the ``shares`` of their transactions paid with each of the most frequent methods."""
    payments_df = filter_identified_customers(transactions).filter(
        "Payment_Method IS NOT NULL"
    )
    method_counts_df = (
        payments_df.groupBy("Payment_Method")
        .count()
        .orderBy(desc("count"), "Payment_Method")
    )
    top_methods = [row.Payment_Method for row in method_counts_df.take(num_methods)]
    if not top_methods:
        raise ValueError("There are no rows to cluster")
    feature_cols = coordinate_columns(len(top_methods))
    share_exprs = (
        count_if(col("Payment_Method") == method) / count("*") for method in top_methods
    )
    customers_df = checkpoint(
        payments_df.groupBy("Customer_ID").agg(
            count("*").alias("row_count"),
            *(share.alias(name) for share, name in zip(share_exprs, feature_cols)),
        )
    )
    centres = clustering.kmeans(
        clustering.materialise_points(customers_df, len(feature_cols)), 0, k, seed
    )
    clustered_df = clustering.with_centre(
        clustering.assign_clusters(customers_df, centres), centres
    )
    return clustered_df.select(
        "Customer_ID",
        "row_count",
        array(*feature_cols).alias("shares"),
        "cluster",
        "centre",
    )

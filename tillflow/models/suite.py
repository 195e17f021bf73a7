"""Training, scoring and versioning of the training job's three models as a single suite."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import revenue, segments
from tillflow.models.predictor import Predictor
from tillflow.models.ratings import aggregate_ratings
from tillflow.models.recommender import Recommender
from tillflow.models.segments import Segmenter
from tillflow.operators.cleaning import (
    REQUIRED_NUMBERS,
    drop_incomplete,
    value_or_default,
)
from tillflow.runtime import checkpoint, run_concurrently, create_small_dataframe
from tillflow.sources import files
from tillflow.sources.versions import VersionStore

# All input columns read during training.
TRAINING_FIELDS = tuple(
    dict.fromkeys(
        [
            *segments.FEATURES,
            *revenue.FEATURES,
            "Customer_ID",
            "Product_Type",
            "Payment_Method",
        ]
    )
)
MISSING_POLICIES = ("fill", "drop")


@dataclass(frozen=True)
class TrainingData:
    """The prepared training dataset for each model."""

    points: segments.Examples
    amounts: DataFrame
    ratings: DataFrame

    @classmethod
    def of(
        cls, transactions: DataFrame, missing: str = "fill", folder: str | None = None
    ) -> "TrainingData":
        """Build the training datasets, imputing missing numeric values (``fill``) or excluding their rows (``drop``).

        Large datasets are materialised in ``folder``, which defaults to the shared folder.
        """
        if missing not in MISSING_POLICIES:
            raise ValueError(
                f"missing must be one of {MISSING_POLICIES}, not {missing!r}"
            )

        def get_model_input(model_name: str) -> DataFrame:
            return (
                drop_incomplete(transactions, REQUIRED_NUMBERS[model_name])
                if missing == "drop"
                else transactions
            )

        tasks = [
            lambda: segments.prepare_training_data(get_model_input("segments"), folder),
            lambda: revenue.examples(get_model_input("revenue"), folder=folder),
            lambda: aggregate_ratings(get_model_input("recommender")),
        ]
        return cls(*run_concurrently(transactions.sparkSession, tasks))


@dataclass(frozen=True)
class ModelSuite:
    """The segmentation model, revenue random forest and recommender."""

    segmenter: Segmenter
    forest: Predictor
    recommender: Recommender

    @classmethod
    def fit(cls, data: TrainingData) -> "ModelSuite":
        """Fit the three models concurrently."""
        tasks = [
            lambda: Segmenter.fit(data.points),
            lambda: revenue.fit_forest(data.amounts),
            lambda: Recommender.fit(data.ratings),
        ]
        return cls(*run_concurrently(data.amounts.sparkSession, tasks))

    def save(self, path: str) -> None:
        """Save each model and its dictionaries to its own subdirectory of ``path``, overwriting any existing ones."""
        tasks = [
            lambda: self.segmenter.save(f"{path}/segments"),
            lambda: self.forest.save(f"{path}/revenue"),
            lambda: self.recommender.save(f"{path}/recommender"),
        ]
        run_concurrently(self.recommender.customers.sparkSession, tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelSuite":
        """Load the models written by :meth:`save`."""
        tasks = [
            lambda: Segmenter.load(spark, f"{path}/segments"),
            lambda: Predictor.load(spark, f"{path}/revenue"),
            lambda: Recommender.load(spark, f"{path}/recommender"),
        ]
        return cls(*run_concurrently(spark, tasks))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` (null for an unseen customer or product), ``cluster`` and ``predicted_amount``."""
        pairs_df = df.withColumn("product", value_or_default("Product_Type"))
        model = self.recommender.for_customers(df)
        predictions_df = replace(model, customers=checkpoint(model.customers)).predict(
            pairs_df, keep_unknown=True
        )
        rated_df = predictions_df.selectExpr(
            *df.columns, "prediction AS predicted_rating"
        )
        return self.forest.score(
            self.segmenter.assign(rated_df).drop("features", "centre"),
            "predicted_amount",
        )

    def quality(self, data: TrainingData) -> DataFrame:
        """Evaluate the suite on its training data, returning one row per model and metric."""
        spark = data.amounts.sparkSession
        tasks = [
            lambda: self.segmenter.silhouettes(data.points),
            lambda: revenue.evaluate(self.forest, data.amounts),
            lambda: self.recommender.evaluate(data.ratings),
        ]
        silhouettes_df, revenue_metrics, rating_metrics = run_concurrently(spark, tasks)
        silhouette, clustered_row_count = silhouettes_df.selectExpr(
            "max(silhouette)", "sum(row_count)"
        ).first()
        columns = ("model", "metric", "value", "training_rows", "label_stddev")
        metric_rows = [
            ("segments", "silhouette", silhouette, clustered_row_count, None),
            (
                "revenue",
                "rmse",
                revenue_metrics.rmse,
                revenue_metrics.row_count,
                revenue_metrics.label_stddev,
            ),
            (
                "revenue",
                "r2",
                revenue_metrics.r2,
                revenue_metrics.row_count,
                revenue_metrics.label_stddev,
            ),
            (
                "recommender",
                "rmse",
                rating_metrics.rmse,
                rating_metrics.row_count,
                rating_metrics.label_stddev,
            ),
        ]
        return create_small_dataframe(
            spark,
            [dict(zip(columns, row)) for row in metric_rows],
            "model string, metric string, value double, training_rows bigint, label_stddev double",
        )


class ModelVersions(VersionStore):
    """A directory of versioned model suites. Assumes a single writer."""

    def training_rows(self, version: int) -> int:
        """Return the number of transactions that ``version`` was trained on."""
        return json.loads(
            files.read_text(self.spark, f"{self.folder(version)}/training.json")
        )["rows"]

    def load(self, version: int) -> ModelSuite:
        """Load the model suite for ``version``."""
        return ModelSuite.load(self.spark, self.folder(version))

    def publish(self, suite: ModelSuite, train_row_count: int) -> int:
        """Save ``suite`` as the next version and return the version number."""

        def write_version(folder: str) -> None:
            suite.save(folder)
            files.write_text(
                self.spark,
                f"{folder}/training.json",
                json.dumps({"rows": train_row_count}),
            )

        return self.add(write_version)

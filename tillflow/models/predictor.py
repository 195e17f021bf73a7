"""A Spark ML model bundled with the feature names and dictionaries needed to score raw records."""

import json
import math
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit

from tillflow.functions.constants import array_literal
from tillflow.models.bagging import Forest, fit_forests_from_cell_stats, with_bin
from tillflow.models.dictionaries import Dictionaries
from tillflow.models.features import (
    coordinate_columns,
    feature_vector,
    repartition_for_fitting,
    with_coordinates,
)
from tillflow.operators.joins import lookup_join
from tillflow.runtime import cached, checkpoint, run_concurrently
from tillflow.schema import TEXT_FIELDS
from tillflow.sources import files

MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        LinearRegressionModel,
        RandomForestRegressionModel,
        RandomForestClassificationModel,
    )
}
MODEL_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_target",
    "predictionCol": "_prediction",
}

# Skip pre-aggregation up to this row count: the aggregates across all trees would outnumber the input rows.
UNTALLIED_ROWS = 250_000
# Maximum number of bin combinations for which a forest's predictions are precomputed and broadcast.
TABULATED_CELLS = 200_000
# Matches a numeric split in a forest's debug string, which prints thresholds at full precision.
THRESHOLD_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Predictor:
    """Predicts ``label`` from ``features``. Categorical predictions are always decoded from indices to strings."""

    features: tuple[str, ...]
    label: str
    dictionaries: Dictionaries
    model: Model

    def score(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction to every row of a batch or stream, including rows with missing or unseen values.

        For a forest with few bin combinations, predictions are precomputed and joined from a lookup table.
        """
        feature_cols = coordinate_columns(len(self.features))
        encoded_df = self._encode(rows)
        if self._all_predictions is None:
            return self._predict(encoded_df, output).drop(*feature_cols)
        predictions = self._all_predictions.withColumnRenamed("_prediction", output)
        return lookup_join(
            self._by_cell(encoded_df), predictions, ["_cell"], fits=True
        ).drop("_cell")

    def score_table(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Like :meth:`score`, but run the model once per distinct input and join the predictions back.

        This is much faster for a forest, provided that ``rows`` is cheap to scan twice. Numeric features are
        binned by the split thresholds first, so the number of predictions is bounded regardless of the row count.
        """
        if self._all_predictions is not None:
            return self.score(rows, output)
        feature_cols = coordinate_columns(len(self.features))
        binned_df = self._by_bin(self._encode(rows))
        predictions = checkpoint(
            self._predict(binned_df.select(*feature_cols).distinct(), output)
        )
        return lookup_join(binned_df, predictions, feature_cols).drop(*feature_cols)

    @cached_property
    def _bin_values(self) -> dict[str, list[float]]:
        """One value per bin for each numeric forest feature: the split thresholds, plus one above the largest."""
        if isinstance(self.model, LinearRegressionModel):
            return {}
        splits = set(THRESHOLD_PATTERN.findall(self.model.toDebugString))
        bin_values = {}
        for index, col_name in enumerate(coordinate_columns(len(self.features))):
            if self.features[index] not in TEXT_FIELDS:
                thresholds = np.unique(
                    [
                        float(threshold)
                        for feature, threshold in splits
                        if int(feature) == index
                    ]
                )
                # Inputs are finite, so a threshold that has overflowed cannot split them.
                thresholds = thresholds[
                    (thresholds > -math.inf) & (thresholds < sys.float_info.max)
                ].tolist()
                bin_values[col_name] = (
                    [*thresholds, math.nextafter(thresholds[-1], math.inf)]
                    if thresholds
                    else [0.0]
                )
        return bin_values

    @cached_property
    def _all_predictions(self) -> DataFrame | None:
        """Lookup table of a forest's ``_prediction`` for every possible ``_cell``, or ``None`` if too large."""
        if isinstance(self.model, LinearRegressionModel):
            return None
        values_by_col = {
            col_name: self._bin_values.get(
                col_name, range(self.dictionaries.size(feature) + 1)
            )
            for col_name, feature in zip(
                coordinate_columns(len(self.features)), self.features
            )
        }
        if math.prod(map(len, values_by_col.values())) > TABULATED_CELLS:
            return None
        grid_df = self.dictionaries.table.sparkSession.range(1, numPartitions=1)
        for col_name, values in values_by_col.items():
            grid_df = grid_df.withColumn(
                col_name, explode(array_literal(list(values), "array<double>"))
            )
        return checkpoint(
            self._by_cell(self._predict(grid_df.select(*values_by_col), "_prediction"))
        )

    def _by_cell(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``_cell``, a cheaper join key combining bin and category indices."""
        feature_cols = coordinate_columns(len(self.features))
        cell_id = lit(0)
        for col_name, feature in zip(feature_cols, self.features):
            if bin_values := self._bin_values.get(col_name):
                encoded_df = with_bin(
                    encoded_df, col_name, bin_values[:-1], f"{col_name}_bin"
                )
                cell_id = cell_id * len(bin_values) + col(f"{col_name}_bin")
            else:
                cell_id = cell_id * (self.dictionaries.size(feature) + 1) + col(
                    col_name
                )
        return encoded_df.withColumn("_cell", cell_id.cast("long")).drop(
            *feature_cols, *(f"{c}_bin" for c in feature_cols)
        )

    def _by_bin(self, encoded_df: DataFrame) -> DataFrame:
        """Replace each numeric feature with its bin value, which follows the same decision path in every tree."""
        for col_name, bin_values in self._bin_values.items():
            value = get(
                array_literal(bin_values, "array<double>"), col("_bin").cast("int")
            )
            encoded_df = (
                with_bin(encoded_df, col_name, bin_values[:-1], "_bin")
                .withColumn(col_name, value)
                .drop("_bin")
            )
        return encoded_df

    def _encode(self, rows: DataFrame) -> DataFrame:
        return with_coordinates(rows, self.features, self.dictionaries)

    def _predict(self, encoded_df: DataFrame, output: str) -> DataFrame:
        scored_df = self.model.transform(
            encoded_df.withColumn("_features", feature_vector(len(self.features)))
        )
        if self.label in TEXT_FIELDS:
            scored_df = self.dictionaries.decode(
                scored_df, self.label, "_prediction", "_prediction"
            )
        return scored_df.drop("_features").withColumnRenamed("_prediction", output)

    def save(self, path: str) -> None:
        """Save the predictor to a directory, overwriting any existing one."""
        spark = self.dictionaries.table.sparkSession
        run_concurrently(
            spark,
            [
                lambda: self.model.write().overwrite().save(f"{path}/model"),
                lambda: self.dictionaries.save(f"{path}/dictionaries"),
            ],
        )
        class_name = type(self.model).__name__
        metadata = {"kind": class_name, "features": self.features, "label": self.label}
        files.write_text(spark, f"{path}/predictor.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load a predictor from the self-contained directory written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/predictor.json"))
        model = MODEL_CLASSES[metadata["kind"]].load(f"{path}/model")
        dictionaries = Dictionaries.load(spark, f"{path}/dictionaries")
        return cls(tuple(metadata["features"]), metadata["label"], dictionaries, model)


def _build_feature_metadata(
    features: tuple[str, ...], dictionaries: Dictionaries
) -> dict:
    """Build vector metadata that marks categorical features as nominal, so trees split on category subsets."""
    attrs_by_type = {"numeric": [], "nominal": []}
    for index, name in enumerate(features):
        cardinality = dictionaries.size(name)
        if cardinality > 1:
            attrs_by_type["nominal"].append(
                {"idx": index, "name": name, "num_vals": cardinality}
            )
        else:
            attrs_by_type["numeric"].append({"idx": index, "name": name})
    non_empty_attrs = {
        attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
    }
    return {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(features)}}


def fit_forest_predictors(
    forests: Sequence[Forest],
    rows: DataFrame,
    features: tuple[str, ...],
    label: str,
    dictionaries: Dictionaries,
) -> list[Predictor]:
    """Fit ``forests`` that differ only in depth on all ``rows``, which must have a numeric ``_target`` column.

    ``maxBins`` is raised to cover the highest-cardinality feature, so categorical features always stay categorical.
    Large inputs are pre-aggregated by bin. Small inputs, or those whose rows rarely share bins, go directly to Spark ML.
    """
    row_count = rows.count()
    if not row_count:
        raise ValueError(f"There are no rows to learn {label} from")
    max_bins = max(
        forests[0].getMaxBins(), *(dictionaries.size(name) + 1 for name in features)
    )
    forests = [
        forest.setParams(maxBins=max_bins, **MODEL_COLUMNS) for forest in forests
    ]
    encoded_df, models = with_coordinates(rows, features, dictionaries), None
    if row_count > UNTALLIED_ROWS:
        num_classes = max(dictionaries.size(label), 2) if label in TEXT_FIELDS else 0
        models = fit_forests_from_cell_stats(
            forests,
            encoded_df,
            row_count,
            [dictionaries.size(name) for name in features],
            num_classes,
        )
    if models is None:
        vector = feature_vector(len(features)).alias(
            "_features", metadata=_build_feature_metadata(features, dictionaries)
        )
        with cached(
            repartition_for_fitting(encoded_df, row_count).select(vector, "_target")
        ) as train_df:
            models = run_concurrently(
                rows.sparkSession, (partial(forest.fit, train_df) for forest in forests)
            )
    return [Predictor(features, label, dictionaries, model) for model in models]

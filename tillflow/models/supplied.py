"""Scoring with externally trained models saved in Spark ML's native format, such as a ``PipelineModel``."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tillflow.models.predictor import Predictor
from tillflow.runtime import checkpoint
from tillflow.sources import files

# Param values that make a stage drop rows it cannot handle.
ROW_DROPPING_PARAMS = {"handleInvalid": "skip", "coldStartStrategy": "drop"}


def _iter_param_values(model: Transformer, param_name: str) -> Iterator[str]:
    """Yield the value of ``param_name`` from each stage that defines it."""
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            yield from _iter_param_values(stage, param_name)
    elif model.hasParam(param_name):
        yield model.getOrDefault(param_name)


@dataclass(frozen=True)
class ExternalModel:
    """Wraps a Spark ML model with its own feature stages, assuming only that it adds a prediction column."""

    model: Transformer

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the last stage's prediction to a batch DataFrame. Rows that the model drops get a null prediction.

        Input values are preserved even if the model's stages impute or overwrite them.
        """
        *_, prediction_col = "prediction", *_iter_param_values(
            self.model, "predictionCol"
        )
        if not any(
            value in _iter_param_values(self.model, name)
            for name, value in ROW_DROPPING_PARAMS.items()
        ):
            scored_df = self.model.transform(df.withColumn("_record", struct("*")))
            return scored_df.select("_record.*", col(prediction_col).alias(output_col))
        indexed_df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        predictions_df = self.model.transform(indexed_df).select(
            "_row", col(prediction_col).alias(output_col)
        )
        return indexed_df.join(predictions_df, "_row", "left").drop("_row")


def load_model(spark: SparkSession, path: str) -> Predictor | ExternalModel:
    """Load a model saved at ``path`` by either this library or Spark ML."""
    if files.exists(spark, f"{path}/metadata"):
        return ExternalModel(DefaultParamsReader.loadParamsInstance(path, spark))
    return Predictor.load(spark, path)

"""Read and write results as JSON Lines: one strict JSON object per line, with explicit nulls and ISO dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, json_object_keys, size

from tillflow.operators.cleaning import nullify_non_finite
from tillflow.operators.messages import JSON_OPTIONS
from tillflow.runtime import checkpoint
from tillflow.sources.location import Schema


def write_json_records(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``rows`` as JSON Lines. Sort order is preserved if files are read in name order."""
    nullify_non_finite(rows).write.options(**JSON_OPTIONS).json(
        folder, mode="overwrite"
    )


def read_json_records(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read a JSON Lines export, adding a per-line ``key_count`` so callers can verify that no field was omitted."""
    record = from_json("value", schema, JSON_OPTIONS)
    key_count = size(json_object_keys("value")).alias("key_count")
    return spark.read.text(folder).select(inline(array(record)), key_count)


def export_report(report_df: DataFrame, folder: str) -> DataFrame:
    """Checkpoint a report to avoid recomputation, write it as JSON Lines, and return the written rows."""
    report_df = checkpoint(report_df)
    write_json_records(report_df, folder)
    return report_df

"""Retrain models as the store grows, without interrupting live scoring.

Training and scoring are separate queries that share only a directory of model versions, so they can run in
different applications, and scoring never blocks on training.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.models.suite import (
    TRAINING_FIELDS,
    ModelSuite,
    ModelVersions,
    TrainingData,
)
from tillflow.operators.messages import decode_records
from tillflow.runtime import cached, scratch_folder
from tillflow.schema import ENVELOPE_SCHEMA
from tillflow.sources.location import Location
from tillflow.sources.store import read_store_snapshot
from tillflow.streaming.running import start, start_foreach_batch

RETRAIN_GROWTH_THRESHOLD = 0.05


def retrain_if_grown(
    transactions: DataFrame,
    versions: ModelVersions,
    growth: float = RETRAIN_GROWTH_THRESHOLD,
) -> int:
    """Train and publish models if none exist or the row count has grown by more than the fraction ``growth``.

    Returns the current version. The check uses the persisted training row count, so a retry does not retrain.
    """
    row_count = transactions.count()
    latest_version = versions.latest()
    if latest_version is not None and row_count <= versions.training_rows(
        latest_version
    ) * (1 + growth):
        return latest_version
    with scratch_folder(transactions.sparkSession, "training") as scratch_dir:
        return versions.publish(
            ModelSuite.fit(TrainingData.of(transactions, folder=scratch_dir)), row_count
        )


def start_retraining_stream(
    store: Location,
    versions: ModelVersions,
    checkpoint: str,
    every: str | None = None,
    growth: float = RETRAIN_GROWTH_THRESHOLD,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Monitor the store that ingestion appends to, and retrain on it plus any older ``history`` as it grows.

    The store's row count is tracked in streaming state, so its records are read only when training is due.
    """
    spark, history_count, latest_version = (
        versions.spark,
        0 if history is None else history.count(),
        versions.latest(),
    )

    def retrain_if_due(count_df: DataFrame, _batch_id: int) -> None:
        nonlocal latest_version
        ((store_count,),) = count_df.collect()
        if history_count + store_count > (
            versions.training_rows(latest_version) * (1 + growth)
            if latest_version
            else 0
        ):
            snapshot_df = read_store_snapshot(spark, store, TRAINING_FIELDS).select(
                *TRAINING_FIELDS
            )
            training_df = (
                snapshot_df
                if history is None
                else snapshot_df.union(history.select(*TRAINING_FIELDS))
            )
            latest_version = retrain_if_grown(training_df, versions, growth)

    running_count_df = store.read_stream(spark, ENVELOPE_SCHEMA).groupBy().count()
    return start(
        running_count_df.writeStream.outputMode("complete").foreachBatch(
            retrain_if_due
        ),
        checkpoint,
        every,
    )


def score_with_latest_models(
    messages: DataFrame,
    versions: ModelVersions,
    predictions: Location,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append every record with its segment, predicted amount and rating, and the ``model_version`` used.

    Each batch is scored entirely by the latest version available when the batch starts.
    """
    if (version := versions.latest()) is None:
        raise ValueError(f"No models have been published to {versions.path}")
    suite = versions.load(version)
    predictions.open_for_appending(versions.spark)

    def score_batch(batch_df: DataFrame, batch_key: str) -> None:
        nonlocal version, suite
        if (latest_version := versions.latest(version)) != version:
            version, suite = latest_version, versions.load(latest_version)
        # Compressing a batch costs nearly as much as decoding it. The setting affects only this stream's own session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        with cached(batch_df):
            predictions.append_once(
                suite.score(batch_df).withColumn("model_version", lit(version)),
                batch_key,
            )

    return start_foreach_batch(decode_records(messages), score_batch, checkpoint, every)

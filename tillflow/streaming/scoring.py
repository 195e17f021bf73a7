"""Streaming inference: apply loaded models to incoming messages and recommendation requests.

Models are applied per micro-batch, so that a join with a large lookup table can detect and split skewed label keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.models.predictor import Predictor
from tillflow.models.recommendations import recommend_for_requests
from tillflow.models.recommender import Recommender
from tillflow.models.segments import Segmenter
from tillflow.models.supplied import ExternalModel
from tillflow.operators.messages import decode_records
from tillflow.runtime import cached
from tillflow.sources.location import Location
from tillflow.sources.topic import forward_batch
from tillflow.streaming.copies import deduplicate_stream
from tillflow.streaming.ingest import INGESTED_SCHEMA
from tillflow.streaming.running import fan_out, start_foreach_batch

SEGMENT_ASSIGNMENT_SCHEMA = (
    f"{INGESTED_SCHEMA}, features array<double>, cluster int, centre array<double>"
)
RECOMMENDATION_RESPONSE_SCHEMA = (
    "request_id bigint, customer_text string, Customer_ID double, status string, "
    "recommended array<string>, scores array<double>, rating_count bigint, model_version int"
)


def score_to_store_and_topic(
    messages: DataFrame,
    predictor: Predictor | ExternalModel,
    store: Location,
    topic: Location,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Add a ``prediction`` to each record, then append the full record to ``store`` and publish it to ``topic``.

    Each message produces exactly one row in each sink.
    """
    for sink in (store, topic):
        sink.open_for_appending(messages.sparkSession)
    sinks = {
        "store": lambda batch_df, batch_key: store.append_once(
            predictor.score(batch_df), batch_key
        ),
        "topic": lambda batch_df, batch_key: forward_batch(
            predictor.score(batch_df), topic, batch_key
        ),
    }
    return fan_out(decode_records(messages), sinks, checkpoint, every)


def assign_segments(
    messages: DataFrame,
    segmenter: Segmenter,
    sink: Location,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each record to ``sink`` with its features and segment. Messages never update the cluster centroids."""
    sink.open_for_appending(messages.sparkSession)

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        sink.append_once(segmenter.assign(batch_df), batch_key)

    return start_foreach_batch(decode_records(messages), write_batch, checkpoint, every)


def serve_recommendations(
    requests: DataFrame,
    recommender: Recommender,
    sink: Location,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append exactly one response per ``request_id`` to ``sink``, even if the request is logged more than once.

    If the recommender was loaded from a directory, each batch is served entirely by the latest version saved there.
    """
    sink.open_for_appending(requests.sparkSession)

    def write_responses(batch_df: DataFrame, batch_key: str) -> None:
        nonlocal recommender
        recommender = recommender.newest()
        with cached(batch_df):
            responses = recommend_for_requests(
                recommender, batch_df, with_rating_count=True
            )
            sink.append_once(
                responses.withColumn(
                    "model_version", lit(recommender.version).cast("int")
                ),
                batch_key,
            )

    unique_requests = deduplicate_stream(
        requests.select("request_id", "customer_text"), "request_id"
    )
    return start_foreach_batch(unique_requests, write_responses, checkpoint, every)

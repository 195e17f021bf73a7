"""The message topic: Kafka, or a directory of message files when there is no broker.

Both are read as ``topic_partition, topic_offset, sent_at, payload``. A Kafka location takes the connector's own
options; its ``topic`` option is used for both reading and writing.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.messages import encode_messages
from tillflow.operators.ranking import PARTITION_ROW_INDEX
from tillflow.schema import MESSAGE_KEY, MESSAGE_ORDER, MESSAGE_SCHEMA
from tillflow.sources import files
from tillflow.sources.location import Location

KAFKA = "kafka"
KAFKA_SUBSCRIPTIONS = {"subscribe", "subscribepattern", "assign"}


def with_kafka_read_options(topic: Location) -> Location:
    """Return ``topic`` configured for reading from Kafka, starting at the earliest offset by default."""
    options = {"startingOffsets": "earliest", **topic.options}
    topic_name = options.pop("topic", None)
    if topic_name and KAFKA_SUBSCRIPTIONS.isdisjoint(key.lower() for key in options):
        options["subscribe"] = topic_name
    return replace(topic, options=options)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the message schema."""
    return kafka_df.selectExpr(
        "partition AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS sent_at",
        "value AS payload",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Encode records as keyless rows for the Kafka connector."""
    return encode_messages(records).withColumnRenamed("payload", "value")


def read_topic(spark: SparkSession, topic: Location) -> DataFrame:
    """Read all messages retained by the topic as a batch DataFrame."""
    if topic.format == KAFKA:
        return from_kafka(with_kafka_read_options(topic).read(spark))
    return topic.spread(topic.read(spark, MESSAGE_SCHEMA), *MESSAGE_KEY)


def read_topic_stream(
    spark: SparkSession, topic: Location, spread: bool = True
) -> DataFrame:
    """Read the topic as a stream, starting from its first message or resuming from a checkpoint.

    Consumers that decode only a few messages can pass ``spread=False`` to skip repartitioning a small file topic.
    """
    if topic.format == KAFKA:
        return from_kafka(with_kafka_read_options(topic).read_stream(spark))
    messages = topic.read_stream(spark, MESSAGE_SCHEMA)
    return topic.spread(messages, *MESSAGE_KEY) if spread else messages


def _next_offset(spark: SparkSession, topic: Location) -> int:
    if not files.exists(spark, topic.path):
        return 0
    max_offset = topic.read(spark, MESSAGE_SCHEMA).agg(F.max("topic_offset")).first()[0]
    return 0 if max_offset is None else max_offset + 1


def publish(records: DataFrame, topic: Location) -> None:
    """Publish each record as a keyless JSON message, from all tasks in parallel.

    A file topic allows one publisher at a time. Each task writes to its own topic partition, with offsets
    above all existing ones.
    """
    if topic.format == KAFKA:
        topic.append(to_kafka(records))
        return
    start_offset = _next_offset(records.sparkSession, topic)
    topic.append(
        encode_messages(records).selectExpr(
            "spark_partition_id() AS topic_partition",
            f"{start_offset} + {PARTITION_ROW_INDEX} AS topic_offset",
            "current_timestamp() AS sent_at",
            "payload",
        )
    )


def forward_batch(records: DataFrame, topic: Location, batch_key: str) -> None:
    """Forward a batch of decoded messages, identified by ``batch_key``, to another topic as full-row JSON.

    The JSON includes the source partition and offset, which consumers can use to detect redeliveries.
    """
    messages = (
        to_kafka(records)
        if topic.format == KAFKA
        else encode_messages(records, keep=MESSAGE_ORDER)
    )
    topic.append_once(messages, batch_key)

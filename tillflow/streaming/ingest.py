"""Ingestion: decode the topic's messages into typed rows and append them to the store.

Each stored row gets the next ``ingest_seq`` and keeps its topic partition and offset. Writes to file stores are
exactly-once; in a sink that may replay a batch after a failure, the partition and offset identify duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.messages import (
    decode_messages,
    decode_records,
    is_blank_record,
    with_rejection_reason,
)
from tillflow.runtime import cached
from tillflow.schema import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, fields_ddl
from tillflow.sources.location import Location
from tillflow.sources.store import StoreWriter
from tillflow.streaming.copies import deduplicate_stream
from tillflow.streaming.running import start_foreach_batch

INGESTED_SCHEMA = f"{ENVELOPE_SCHEMA}, {fields_ddl()}"
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, payload_bytes int, reason string"


def ingest(
    messages: DataFrame, store: Location, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append one typed row per message to the store. A malformed message becomes a row of nulls."""
    writer = StoreWriter(messages.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        store.append_once(decode_records(writer.number(batch_df)), batch_key)

    return start_foreach_batch(messages, write_batch, checkpoint, every)


def ingest_with_quarantine(
    messages: DataFrame,
    store: Location,
    quarantine: Location,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Store messages that are valid for reporting, and quarantine the rest with their payload and rejection reason."""
    writer = StoreWriter(messages.sparkSession, store)
    quarantine.open_for_appending(messages.sparkSession)
    sized_df = messages.withColumn(
        "payload_bytes", expr("coalesce(length(payload), 0)")
    )
    validated_df = with_rejection_reason(decode_messages(sized_df))

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(
            batch_df.withColumn("payload", expr("IF(reason IS NULL, NULL, payload)"))
        ) as df:
            store.append_once(
                writer.number(df.filter("reason IS NULL").drop("payload", "reason")),
                batch_key,
            )
            quarantine.append_once(
                df.filter("reason IS NOT NULL").select(*sized_df.columns, "reason"),
                batch_key,
            )

    return start_foreach_batch(validated_df, write_batch, checkpoint, every)


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Keep the first message for each payload, regardless of when or in which partition duplicates arrive.

    Payloads are compared by SHA-256 digest, so the state grows by one 32-byte key per distinct payload.
    """
    hashed_df = messages.withColumn(
        "digest", expr("unhex(sha2(coalesce(payload, X''), 256))")
    )
    return deduplicate_stream(hashed_df, "digest").drop("digest")


def ingest_deduplicated(
    messages: DataFrame, store: Location, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Store each distinct parseable payload once, even if a restarted publisher resends it."""
    writer = StoreWriter(messages.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(batch_df):
            store.append_once(
                decode_records(writer.number(batch_df)).filter(~is_blank_record()),
                batch_key,
            )

    return start_foreach_batch(
        deduplicate_payloads(messages), write_batch, checkpoint, every
    )

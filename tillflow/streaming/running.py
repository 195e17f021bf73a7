"""Helpers for starting streaming queries and awaiting their termination."""

import json
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.sources import files

FAILURE_CHECK_SECONDS = 1

BatchHandler = Callable[[DataFrame, str], None]


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query or resume it from ``checkpoint``, with trigger interval ``every`` or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch key that is stable on retry and unique across queries."""

    @cache
    def get_query_id() -> str:
        return json.loads(
            files.read_text(stream.sparkSession, f"{checkpoint}/metadata")
        )["id"]

    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, f"{get_query_id()}/{batch_id}")
    )
    return start(writer, checkpoint, every)


def fan_out(
    stream: DataFrame,
    sinks: Mapping[str, BatchHandler],
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start one query per named sink, each with its own checkpoint, so that no sink blocks another."""
    queries = []
    try:
        for sink_name, handler in sinks.items():
            queries.append(
                start_foreach_batch(stream, handler, f"{checkpoint}/{sink_name}", every)
            )
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(FAILURE_CHECK_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()

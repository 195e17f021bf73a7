"""A directory with one Parquet table each for the store, the topic, the export lines and the two request logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.messages import decode_records
from tillflow.runtime import new_folder
from tillflow.schema import (
    RECOMMEND_REQUEST_SCHEMA,
    RECORD_FIELDS,
    REPORT_REQUEST_SCHEMA,
    STORE_SCHEMA,
)
from tillflow.sources.location import Location
from tillflow.sources.store import read_store
from tillflow.sources.topic import read_topic, read_topic_stream

TABLES = (
    "retail_transactions",
    "retail_messages",
    "retail_csv_lines",
    "report_requests",
    "recommend_requests",
)


@dataclass(frozen=True)
class Dataset:
    """Input tables for the named queries, and new output paths in the shared directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> Location:
        """Return the location of a table listed in ``TABLES``."""
        return Location(f"{self.data_dir}/{name}.parquet")

    @property
    def store(self) -> Location:
        """Location of the transactions table."""
        return self.table("retail_transactions")

    @property
    def topic(self) -> Location:
        """Location of the messages table."""
        return self.table("retail_messages")

    @property
    def exports(self) -> Location:
        """Location of the table of CSV export lines."""
        return self.table("retail_csv_lines")

    def transactions(self) -> DataFrame:
        """Read the transactions from the store."""
        return read_store(self.spark, self.store, STORE_SCHEMA)

    def message_records(self, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
        """Read the topic as a batch and decode its messages."""
        return decode_records(read_topic(self.spark, self.topic), fields)

    def message_stream(self, spread: bool = True) -> DataFrame:
        """Read the topic as a stream of raw messages."""
        return read_topic_stream(self.spark, self.topic, spread)

    def report_requests(self) -> DataFrame:
        """Read the chart request log."""
        return self.table("report_requests").read(self.spark, REPORT_REQUEST_SCHEMA)

    def recommend_requests(self) -> DataFrame:
        """Read the recommendation request log."""
        return self.table("recommend_requests").read(
            self.spark, RECOMMEND_REQUEST_SCHEMA
        )

    def recommend_request_stream(self) -> DataFrame:
        """Read the recommendation request log as a stream."""
        return self.table("recommend_requests").read_stream(
            self.spark, RECOMMEND_REQUEST_SCHEMA
        )

    def new_folder(self, purpose: str) -> str:
        """Return an unused directory path for a model, export or checkpoint."""
        return new_folder(self.spark, purpose)

    def new_table(self, purpose: str) -> Location:
        """Return an unused location for a Parquet table."""
        return Location(self.new_folder(purpose))

"""The transaction store, in any format that Spark can read.

Batch and streamed rows share one table and one ingestion sequence, ``ingest_seq``. A store allows one writer at a time.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillflow.functions.numbers import parse_number
from tillflow.operators.joins import lookup_join
from tillflow.runtime import new_folder, create_small_dataframe
from tillflow.schema import NUMERIC_FIELDS, RECORD_FIELDS, RECORD_SCHEMA, STORE_SCHEMA
from tillflow.sources import files
from tillflow.sources.location import Location, Schema


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Cast record fields to their declared types and add missing ones as nulls. Other columns are unchanged.

    Document stores have no fixed schema: a field may be missing, or hold numbers as strings.
    """
    actual_types = dict(df.dtypes)
    conversions = {}
    for field in RECORD_SCHEMA:
        if field.name not in actual_types:
            conversions[field.name] = lit(None).cast(field.dataType)
        elif field.name in NUMERIC_FIELDS and actual_types[field.name] == "string":
            conversions[field.name] = parse_number(field.name)
        elif actual_types[field.name] != field.dataType.simpleString():
            conversions[field.name] = col(field.name).try_cast(field.dataType)
    return df.withColumns(conversions) if conversions else df


def read_store(
    spark: SparkSession, store: Location, schema: Schema | None = None
) -> DataFrame:
    """Read all stored transactions. A store with no data yet reads as an empty DataFrame."""
    try:
        return conform_to_schema(store.read(spark, schema))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return store.read(spark, STORE_SCHEMA)


def read_store_snapshot(
    spark: SparkSession, store: Location, fields: Sequence[str]
) -> DataFrame:
    """Read a snapshot of the store, isolated from later appends, dropping record fields not in ``fields``.

    A file-based DataFrame keeps its original file listing. Any other source is copied to the shared directory.
    """
    df = read_store(spark, store).drop(
        *(name for name in RECORD_FIELDS if name not in fields)
    )
    return (
        df if store.is_files else Location(new_folder(spark, "store-state")).replace(df)
    )


class StoreWriter:
    """Assigns sequence numbers to a store's incoming rows in arrival order, continuing after its existing rows."""

    def __init__(self, spark: SparkSession, store: Location):
        store.open_for_appending(spark)
        self._spark = spark
        self._mark = (
            f"{store.path}/_deliveries/next_ingest_seq" if store.is_files else None
        )
        self._next = (
            store.read(spark, "ingest_seq bigint")
            .selectExpr("coalesce(max(ingest_seq), 0) + 1")
            .first()[0]
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``ingest_seq``. The range is reserved immediately, so a batch that completes late keeps its numbers."""
        saved_seq = (
            self._mark
            and files.exists(self._spark, self._mark)
            and files.read_text(self._spark, self._mark)
        )
        sequenced_df, self._next = with_ingest_seq(
            df, max(self._next, int(saved_seq or 0))
        )
        if self._mark:
            files.write_text(self._spark, self._mark, str(self._next))
        return sequenced_df


def with_ingest_seq(df: DataFrame, start_seq: int = 1) -> tuple[DataFrame, int]:
    """Add ``ingest_seq`` and return the DataFrame with the next available sequence number.

    Messages are ordered by partition and offset, and export records by ``line_id``. Each partition's offsets are
    shifted to follow the previous partition's, preserving gaps. This costs one extra pass over ``df`` and collects
    one row per topic partition, but avoids a sort.
    """
    partition_expr, offset_col = (
        ("topic_partition", "topic_offset")
        if "topic_offset" in df.columns
        else ("0", "line_id")
    )
    tagged_df = df.drop("ingest_seq").withColumn("_run", expr(partition_expr))
    offset_shifts = []
    for partition, min_offset, max_offset in sorted(
        tagged_df.groupBy("_run").agg(F.min(offset_col), F.max(offset_col)).collect()
    ):
        offset_shifts.append(
            {"_run": partition, "_lowest": min_offset, "_first": start_seq}
        )
        start_seq += max_offset - min_offset + 1
    shifts_df = create_small_dataframe(
        df.sparkSession, offset_shifts, "_run int, _lowest bigint, _first bigint"
    )
    sequenced_df = lookup_join(tagged_df, shifts_df, ["_run"]).withColumn(
        "ingest_seq", expr(f"{offset_col} - _lowest + _first")
    )
    return sequenced_df.drop(*shifts_df.columns), start_seq

"""Helpers for scratch tables, document keys, bounded sampling and summing vectors across partitions."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillflow.llm.words import sanitise_text
from tillflow.runtime import checkpoint, new_folder

MAX_DOC_ID = 2**63 - 1
SLICE_LENGTH = 2**10
# Applied while writing a scratch table, unless already set on the session: clean up shuffle files after the write
# and keep Arrow batches small.
TEMPORARY_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def document_key() -> Column:
    """Build the key that identifies and orders documents: ``doc_id`` (nulls last), with a text hash as tiebreaker."""
    rank = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(rank.alias("rank"), xxhash64("text").alias("tie"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the ``rank`` and ``tie`` of :func:`document_key`, sanitised ``text`` and any ``extra_cols``.

    If the ids are already unique, ``tie`` is a constant 0 and so takes no space in a shuffle.
    """
    keyed_df = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        sanitise_text().alias("text"),
        *extra_cols,
    )
    num_duplicate_ids = keyed_df.groupBy("key.rank").count().filter("count > 1").count()
    tiebreaker = col("key.tie") if num_duplicate_ids else lit(0).cast("long")
    return keyed_df.select(
        "doc_id", "key.rank", tiebreaker.alias("tie"), *keyed_df.columns[2:]
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived only from ``seeds``, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows by smallest hash, independent of row order and partitioning."""
    hashed_df = rows.withColumn("draw", deterministic_uniform(*rows.columns))
    # Pre-filter to likely candidates; otherwise the top-k would take `limit` rows from every task.
    candidates_df = hashed_df.select("draw").filter(
        col("draw") < (2 * limit + 100) / max(rows.count(), 1)
    )
    cutoff = (
        candidates_df.distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled_df = hashed_df.filter(col("draw") <= lit(cutoff)).dropDuplicates(["draw"])
    return checkpoint(sampled_df.drop("draw"))


def sum_partition_vectors(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_fn`` computes from each partition's batches.

    The vectors are shuffled in slices and summed on the executors, so only the total is collected to the driver.
    """

    def to_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if slices:
            yield pa.record_batch(
                {"start": list(slices), "values": list(slices.values())}
            )

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        slices = (
            (start, vector[start : start + SLICE_LENGTH])
            for start in range(0, size, SLICE_LENGTH)
        )
        return to_batches({start: values for start, values in slices if values.any()})

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + values.values.to_numpy()
        return to_batches(sums)

    schema = "start long, values array<double>"
    total = np.zeros(size)
    slice_sums = (
        rows.mapInArrow(emit_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
        .toArrow()
    )
    for start, values in zip(slice_sums["start"].to_pylist(), slice_sums["values"]):
        total[start : start + SLICE_LENGTH] = values.values
    return total


@contextmanager
def _temporary_settings(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in TEMPORARY_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, TEMPORARY_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class ScratchTable:
    """A DataFrame materialised to a new Parquet directory on shared storage, so it survives executor loss.

    Unlike a checkpoint, the table is compressed, releases its upstream shuffle files once written and can be deleted,
    so an iterative job only needs disk space for one iteration. Pass ``bucket_by`` as (number of buckets, column) to
    avoid a shuffle when later steps group by that column.
    """

    def __init__(
        self,
        rows: DataFrame,
        purpose: str,
        options: dict | None = None,
        bucket_by: tuple[int, str] | None = None,
    ):
        spark = rows.sparkSession
        writer = rows.write.options(**options or {})
        self._folder = new_folder(spark, purpose)
        with _temporary_settings(spark):
            if bucket_by is None:
                writer.parquet(self._folder)
                self.rows = spark.read.schema(rows.schema).parquet(self._folder)
            else:
                # Bucketing metadata requires a catalog table. The resolved DataFrame retains it after the drop.
                table_name = f"scratch_{uuid.uuid4().hex}"
                writer.bucketBy(*bucket_by).saveAsTable(
                    table_name, "parquet", path=self._folder
                )
                self.rows = spark.table(table_name)
                spark.sql(f"DROP TABLE {table_name}")

    def discard(self) -> None:
        """Delete the directory created for this table. Its rows cannot be read afterwards."""
        spark = self.rows.sparkSession
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

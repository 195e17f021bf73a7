"""Table locations: a Spark data source format, its options and, for file sources, a path."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.sources import files

Schema = StructType | str

FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv"}
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# A shuffle is worthwhile if it raises parallelism by this factor, with at least this many input bytes per task.
SPREAD_GAIN = 4
SPREAD_BYTES_PER_TASK = 128 * 2**10
# Tables with more files than this are assumed to have enough read parallelism.
REPARTITION_MAX_FILES = 8


@dataclass(frozen=True)
class Location:
    """A caller-specified table location. Options may hold credentials, so they are excluded from ``repr``.

    >>> store = Location("s3a://shop/store")
    >>> topic = Location(format="kafka", options={"kafka.bootstrap.servers": "broker:9092", "topic": "sales"})
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_files(self) -> bool:
        """Whether the table is a plain directory of files rather than a connector-backed source."""
        return self.path is not None and self.format in FILE_FORMATS

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.options(**self.options).load(self.path, self.format, schema)

    def read_stream(
        self, spark: SparkSession, schema: Schema | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly appended rows."""
        path = self.path
        if self.is_files and files.is_file(spark, path):
            # Spark streams only directories and globs, so use a glob that matches just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return spark.readStream.options(**self.options).load(path, self.format, schema)

    def open_for_appending(self, spark: SparkSession) -> None:
        """Ensure that the table directory exists and that appended files will be visible to readers."""
        if not self.is_files:
            return
        if files.is_file(spark, self.path) or files.glob_exists(
            spark, f"{self.path}/{{_spark_metadata,*=*}}"
        ):
            raise ValueError(
                f"{self.path} is not a plain folder of files; rewrite it as one before adding to it"
            )
        files.ensure_directory(spark, self.path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        rows.write.options(**self.options).save(self.path, self.format, "append")

    def append_once(self, rows: DataFrame, batch_key: str) -> None:
        """Append ``rows`` with ``batch_key`` as the idempotency key. Retries are idempotent for file tables only.

        The rows are committed to a hidden staging directory named after the key and then moved into the table, so
        batch and streaming writers share one layout. The emptied staging directory remains as the commit record.
        """
        if not self.is_files:
            self.append(rows)
            return
        spark = rows.sparkSession
        staging_path = f"{self.path}/_deliveries/{batch_key}"
        if files.exists(spark, f"{staging_path}/_SUCCESS"):
            # Force evaluation: a stateful stream commits its state only when its micro-batch is computed.
            rows.write.format("noop").mode("append").save()
        else:
            rows.write.options(**self.options, **SUCCESS_MARKER_OPTIONS).save(
                staging_path, self.format, "overwrite"
            )
        files.move_parts(spark, staging_path, self.path)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return the table as written."""
        writer = rows.write.options(
            **{"partitionOverwriteMode": "static", **self.options}
        )
        writer.save(self.path, self.format, "overwrite", list(partition_by) or None)
        return self.read(rows.sparkSession, rows.schema)

    def spread(self, rows: DataFrame, *key_cols: str) -> DataFrame:
        """Repartition this table's rows before expensive per-row work, if its layout would leave most cores idle.

        A Parquet row group is read by a single task. Tables with enough row groups are not repartitioned, so large
        inputs never incur this shuffle.
        """
        if self.format != "parquet" or not self.path:
            return rows
        spark = rows.sparkSession
        file_sizes = files.get_data_file_sizes(
            spark, self.path, at_most=REPARTITION_MAX_FILES + 1
        )
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            sum(file_sizes.values()) // SPREAD_BYTES_PER_TASK,
        )
        if (
            not 0
            < len(file_sizes)
            <= min(REPARTITION_MAX_FILES, num_tasks // SPREAD_GAIN)
        ):
            return rows
        num_row_groups = sum(
            files.count_row_groups(spark, file_path) for file_path in file_sizes
        )
        return (
            rows.repartition(num_tasks, *key_cols)
            if num_row_groups * SPREAD_GAIN <= num_tasks
            else rows
        )

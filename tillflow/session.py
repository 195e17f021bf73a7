"""SparkSession factory with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillflow.runtime import is_local_mode

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams would otherwise accumulate checkpoint files indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch or training job can need more than the default 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen over all record fields can hit this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches are grouped by day or month; above this many groups, a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # State for deduplication and customer totals is too large to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "tillflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

"""Load exports and stream the topic into one shared store, then run the reporting and maintenance jobs on it."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.dates import get_sale_date
from tillflow.jobs.dashboard import refresh_dashboard, update_daily_report
from tillflow.jobs.maintenance import compact_store, export_store, validate_store
from tillflow.operators.joins import lookup_join
from tillflow.runtime import run_concurrently
from tillflow.schema import MESSAGE_KEY
from tillflow.sources.exports import read_numbered_exports
from tillflow.sources.location import Location
from tillflow.sources.store import StoreWriter, read_store
from tillflow.sources.topic import read_topic_stream
from tillflow.streaming.ingest import INGESTED_SCHEMA, ingest
from tillflow.streaming.running import await_queries

# Batch-loaded rows have a line ID and streamed rows have a topic position; the other source's columns read as null.
TRACED_STORE_SCHEMA = f"ingest_seq bigint, line_id bigint, {INGESTED_SCHEMA}"


def ingest_and_maintain_store(
    spark: SparkSession,
    exports: Location,
    topic: Location,
    store: Location,
    checkpoint_dir: str,
    output_dir: str,
) -> DataFrame:
    """Load the exports once, ingest the topic until caught up, and refresh all derived outputs.

    Writes the daily report, validation findings, a compacted copy, the dashboard panels and a JSON export to
    ``output_dir``. Reruns add only new messages. Returns each stored row's lineage, the total for its day, its
    violation count and whether compaction retained it.
    """
    store.append_once(
        StoreWriter(spark, store).number(read_numbered_exports(spark, exports)),
        "first-load",
    )
    update_daily_report(read_store(spark, store), f"{output_dir}/daily")
    await_queries(ingest(read_topic_stream(spark, topic), store, checkpoint_dir))

    transactions = read_store(spark, store, TRACED_STORE_SCHEMA)
    jobs = [
        lambda: update_daily_report(transactions, f"{output_dir}/daily"),
        lambda: validate_store(transactions, Location(f"{output_dir}/findings")),
        lambda: compact_store(transactions, Location(f"{output_dir}/compacted")),
        lambda: refresh_dashboard(spark, store, f"{output_dir}/panels"),
        lambda: export_store(transactions, f"{output_dir}/records"),
    ]
    daily, violations, compacted, *_ = run_concurrently(spark, jobs)

    output_cols = [
        "line_id",
        *MESSAGE_KEY,
        "ingest_seq",
        "Transaction_ID",
        "Total_Amount",
        "sale_date",
    ]
    with_dates = transactions.withColumn(
        "sale_date", get_sale_date(transactions)
    ).select(output_cols)
    return (
        lookup_join(
            with_dates,
            daily.selectExpr("Date AS sale_date", "Total_Amount AS day_total"),
            ["sale_date"],
        )
        .join(violations.groupBy("ingest_seq").count(), "ingest_seq", "left")
        .join(compacted.select("ingest_seq", "copies"), "ingest_seq", "left")
        .selectExpr(
            *output_cols,
            "day_total",
            "int(coalesce(count, 0)) AS findings",
            "copies IS NOT NULL AS kept",
        )
    )

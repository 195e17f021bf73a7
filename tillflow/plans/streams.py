"""Streaming plans. Each processes all available messages on the topic and returns its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from tillflow.jobs.shared_store import ingest_and_maintain_store
from tillflow.models import revenue, segments
from tillflow.models.segments import Segmenter
from tillflow.models.supplied import load_model
from tillflow.plans.dataset import Dataset
from tillflow.runtime import run_concurrently
from tillflow.schema import MESSAGE_KEY, MESSAGE_SCHEMA, fields_ddl
from tillflow.sources.location import Location
from tillflow.streaming import ingest, live_reports, scoring
from tillflow.streaming.running import await_queries


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new store."""
    data = Dataset(spark, data_dir)
    store = data.new_table("store")
    await_queries(
        ingest.ingest(data.message_stream(), store, data.new_folder("checkpoint"))
    )
    return store.read(spark, ingest.INGESTED_SCHEMA).drop("sent_at")


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new store, deduplicating messages by payload."""
    data = Dataset(spark, data_dir)
    store = data.new_table("store")
    await_queries(
        ingest.ingest_deduplicated(
            data.message_stream(), store, data.new_folder("checkpoint")
        )
    )
    stored_df = store.read(spark, ingest.INGESTED_SCHEMA)
    return stored_df.select(
        "Transaction_ID", "Customer_ID", "Date", "Time", "Order_Status", "Total_Amount"
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new store and a quarantine table, and return each message's destination."""
    data = Dataset(spark, data_dir)
    store = data.new_table("store")
    quarantine = data.new_table("quarantine")
    checkpoint_path = data.new_folder("checkpoint")
    await_queries(
        ingest.ingest_with_quarantine(
            data.message_stream(), store, quarantine, checkpoint_path
        )
    )

    def read_with_destination(table: Location, destination: str) -> DataFrame:
        df = table.read(spark, ingest.QUARANTINE_SCHEMA)
        return df.selectExpr(
            *MESSAGE_KEY, f"'{destination}' AS destination", "reason", "payload_bytes"
        )

    return read_with_destination(store, "store").union(
        read_with_destination(quarantine, "quarantine")
    )


def shared_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports and the topic into one store, and return the maintenance job results for each row."""
    data = Dataset(spark, data_dir)
    output_locations = (
        data.new_table("store"),
        data.new_folder("checkpoint"),
        data.new_folder("upkeep"),
    )
    return ingest_and_maintain_store(spark, data.exports, data.topic, *output_locations)


def _run_streaming_report(
    kind: type[live_reports.LiveReport], data: Dataset, spread: bool = True
) -> DataFrame:
    report = kind(data.spark, data.new_folder("live-report"))
    await_queries(
        report.start(
            data.message_stream(spread), data.new_folder("checkpoint"), every=None
        )
    )
    return report.read()


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a feed of the 20 latest messages."""
    return _run_streaming_report(
        live_reports.LiveFeed, Dataset(spark, data_dir), spread=False
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue and average order value per day."""
    return _run_streaming_report(live_reports.LiveDailySales, Dataset(spark, data_dir))


def stream_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ranking of product types by revenue."""
    return _run_streaming_report(
        live_reports.LiveProductPopularity, Dataset(spark, data_dir)
    )


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten customers by total spend."""
    return _run_streaming_report(
        live_reports.LiveTopCustomers, Dataset(spark, data_dir)
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain message counts and current order counts by status."""
    return _run_streaming_report(live_reports.LiveOrderStatus, Dataset(spark, data_dir))


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain total, malformed and late message counts per hour."""
    return _run_streaming_report(
        live_reports.LiveHourlyIntake, Dataset(spark, data_dir)
    )


def _score_to_both_sinks(
    data: Dataset, model: str, output_cols: list[str]
) -> DataFrame:
    """Score the topic with the model saved at ``model``, and return predictions and ``output_cols`` per ``sink``."""
    spark = data.spark
    store = data.new_table("predictions")
    topic = data.new_table("scored-topic")
    await_queries(
        *scoring.score_to_store_and_topic(
            data.message_stream(),
            load_model(spark, model),
            store,
            topic,
            data.new_folder("checkpoint"),
        )
    )
    schema = f"topic_partition int, topic_offset bigint, {fields_ddl(output_cols)}, prediction double"
    stored_df = store.read(spark, schema).select(lit("store").alias("sink"), "*")
    payload_fields = inline(array(from_json(col("payload").cast("string"), schema)))
    return stored_df.union(
        topic.read(spark, MESSAGE_SCHEMA).select(lit("topic"), payload_fields)
    )


def stream_score_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with a forest trained on the store's shopper features, and return the output of both sinks."""
    data = Dataset(spark, data_dir)
    feature_cols = revenue.SHOPPER_FEATURES
    model_path = data.new_folder("shopper-model")
    revenue.fit_shopper_forest(
        revenue.examples(data.transactions(), feature_cols)
    ).save(model_path)
    return _score_to_both_sinks(data, model_path, [*feature_cols, revenue.LABEL])


def stream_score_supplied_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with two saved Spark ML pipelines, passing only their paths to the scoring job."""
    data = Dataset(spark, data_dir)

    def fit_and_score(model_name: str, feature_cols: tuple[str, ...]) -> DataFrame:
        model_path = data.new_folder(f"{model_name}-pipeline")
        revenue.fit_linear_pipeline(data.transactions(), feature_cols).save(model_path)
        scored_df = _score_to_both_sinks(
            data, model_path, ["Transaction_ID", revenue.LABEL]
        )
        return scored_df.select(lit(model_name).alias("model"), "*")

    model_specs = {"shopper": revenue.SHOPPER_FEATURES, "revenue": revenue.FEATURES}
    return DataFrame.union(
        *run_concurrently(
            spark, (partial(fit_and_score, *spec) for spec in model_specs.items())
        )
    )


def stream_segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a segment using a model fitted on the stored transactions."""
    data = Dataset(spark, data_dir)
    model_path = data.new_folder("segments")
    table = data.new_table("assigned")
    Segmenter.fit(segments.prepare_training_data(data.transactions())).save(model_path)
    segmenter = Segmenter.load(spark, model_path)
    await_queries(
        scoring.assign_segments(
            data.message_stream(), segmenter, table, data.new_folder("checkpoint")
        )
    )
    return table.read(spark, scoring.SEGMENT_ASSIGNMENT_SCHEMA).select(
        *MESSAGE_KEY, "features", "cluster", "centre"
    )

"""CLI commands. Each runs one job against the given locations and may return a DataFrame.

A parameter annotated with a dictionary becomes a positional argument whose choices are the dictionary's keys.
Streaming commands other than ``live`` run until caught up, or with ``--every "5 seconds"`` until they are stopped.
"""

from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import dashboard as dashboard_jobs
from tillflow.jobs import loading, maintenance, training
from tillflow.jobs.shared_store import ingest_and_maintain_store
from tillflow.models.drift import compute_feature_drift
from tillflow.models.features import INPUT_CATEGORIES
from tillflow.models.recommendations import recommend_for_requests
from tillflow.models.recommender import RECOMMENDATION_COUNT, Recommender
from tillflow.models.segments import Segmenter
from tillflow.models.suite import ModelVersions
from tillflow.models.supplied import load_model
from tillflow.operators import (
    baskets,
    customers,
    filters,
    orders,
    quality,
    sales,
    sketches,
)
from tillflow.operators.messages import decode_records
from tillflow.plans import get_named_queries
from tillflow.runtime import create_small_dataframe
from tillflow.schema import RECOMMEND_REQUEST_SCHEMA, REPORT_REQUEST_SCHEMA
from tillflow.sources.exports import read_exports
from tillflow.sources.json_records import export_report
from tillflow.sources.location import Location
from tillflow.sources.store import read_store
from tillflow.sources.topic import read_topic, read_topic_stream
from tillflow.streaming import ingest as ingestion
from tillflow.streaming import live_reports, model_refresh, scoring
from tillflow.streaming.running import await_queries

REPORTS = {
    "latest": sales.latest_transactions,
    "transactions": filters.filter_transactions,
    "daily-sales": sales.daily_sales,
    "daily-sales-by-category": sales.daily_sales_by_category,
    "avg-order-value": sales.avg_order_value,
    "order-value-quantiles": sketches.order_value_quantiles,
    "product-popularity": sales.product_popularity,
    "monthly-top-products": sales.monthly_top_products,
    "order-status": sales.order_status_distribution,
    "order-status-flow": orders.status_flow,
    "rollup": sales.sales_rollup,
    "top-customers": customers.top_customers,
    "top-customers-by-category": customers.top_customers_by_category,
    "customer-profiles": customers.customer_profiles,
    "customer-retention": customers.retention,
    "also-bought": baskets.also_bought,
    "monthly-customers": sketches.monthly_customers,
    "frequent-customers": sketches.frequent_customers,
    "name-conflicts": customers.name_conflicts,
    "missing-values": quality.missing_value_profile,
}
LIVE_REPORTS = {
    "latest": live_reports.LiveFeed,
    "daily-sales": live_reports.LiveDailySales,
    "product-popularity": live_reports.LiveProductPopularity,
    "top-customers": live_reports.LiveTopCustomers,
    "order-status": live_reports.LiveOrderStatus,
    "hourly-intake": live_reports.LiveHourlyIntake,
}
FLAG_HELP = {
    "answers": "the table that answers are appended to",
    "append": "add to the store rather than replacing it",
    "checkpoint": "the folder in which the stream records its progress",
    "count": "the length of a list",
    "customer": "a customer id",
    "data": "the folder that holds the tables",
    "drop_incomplete": "leave out rows that lack a number, rather than filling it with 0",
    "drop_replays": "store each distinct payload once",
    "end": "the last day, as year-month-day",
    "every": "run until stopped, a batch at this interval, such as '5 seconds'",
    "exports": "the CSV exports",
    "findings": "the table of broken rules",
    "growth": "the share of new rows that makes retraining due",
    "history": "older transactions to train on as well",
    "infer_types": "take the column types from the cells, not from the declared schema",
    "model": "the folder of one saved model",
    "models": "the folder that the models and their reports are saved in",
    "output": "where the result is written",
    "predictions": "the table of scored records",
    "product_category": "only this product category",
    "product_type": "only this product type",
    "quarantine": "the table that rejected input is set aside in",
    "requests": "the log of requests",
    "scored_topic": "the topic that scored records are published to",
    "source": "the transactions: a store, or CSV exports",
    "start": "the first day, as year-month-day",
    "store": "the transaction store",
    "table": "the table that the job maintains",
    "topic": "the message topic",
    "until_caught_up": "stop once every waiting message has been processed",
    "versions": "the folder of numbered model versions",
}


def _read_records(spark: SparkSession, source: Location) -> DataFrame:
    return (
        read_exports(spark, source)
        if source.format == "csv"
        else read_store(spark, source)
    )


def load(
    spark: SparkSession,
    exports: Location,
    table: Location,
    quarantine: Location | None = None,
    infer_types: bool = False,
    append: bool = False,
) -> DataFrame:
    """Load CSV exports into a store, mapping columns by each file's header.

    With ``--quarantine``, rows that do not match the declared schema go to the quarantine table instead.
    """
    if quarantine and infer_types:
        raise ValueError(
            "A quarantine checks lines against the declared types, so it rules out inferring them"
        )
    if quarantine:
        return loading.load_sound_exports(spark, exports, table, quarantine, append)
    return loading.load_exports(spark, exports, table, infer_types, append)


def publish(spark: SparkSession, exports: Location, topic: Location) -> None:
    """Publish all records from CSV exports to a topic."""
    loading.publish_exports(spark, exports, topic)


def ingest(
    spark: SparkSession,
    topic: Location,
    store: Location,
    checkpoint: str,
    every: str | None = None,
    quarantine: Location | None = None,
    drop_replays: bool = False,
) -> None:
    """Stream a topic into the store.

    ``--quarantine`` routes invalid messages to a quarantine table; ``--drop-replays`` deduplicates by payload.
    """
    messages = read_topic_stream(spark, topic)
    if quarantine:
        messages = (
            ingestion.deduplicate_payloads(messages) if drop_replays else messages
        )
        await_queries(
            ingestion.ingest_with_quarantine(
                messages, store, quarantine, checkpoint, every
            )
        )
    elif drop_replays:
        await_queries(ingestion.ingest_deduplicated(messages, store, checkpoint, every))
    else:
        await_queries(ingestion.ingest(messages, store, checkpoint, every))


def backfill(spark: SparkSession, topic: Location, store: Location) -> DataFrame:
    """Overwrite a store with all parseable messages retained in a topic."""
    return loading.backfill_store(spark, topic, store)


def chain(
    spark: SparkSession,
    exports: Location,
    topic: Location,
    store: Location,
    checkpoint: str,
    output: str,
) -> DataFrame:
    """Publish CSV exports, ingest them and export daily sales in a single run."""
    return loading.exports_to_daily_sales(
        spark, exports, topic, store, checkpoint, output
    )


def upkeep(
    spark: SparkSession,
    exports: Location,
    topic: Location,
    store: Location,
    checkpoint: str,
    output: str,
) -> None:
    """Bootstrap a store from exports, ingest a topic, and refresh reports, validation results and derived tables."""
    ingest_and_maintain_store(spark, exports, topic, store, checkpoint, output)


def report(
    spark: SparkSession,
    name: Annotated[str, REPORTS],
    store: Location,
    output: str | None = None,
    start: str | None = None,
    end: str | None = None,
    product_type: str | None = None,
    product_category: str | None = None,
) -> DataFrame:
    """Compute a report, and export it as JSON records if ``--output`` is set.

    ``--start`` and ``--end`` use year-month-day format and apply only when both are set.
    """
    transactions = filters.filter_product(
        _read_records(spark, store), product_type, product_category
    )
    result = REPORTS[name](filters.filter_date_range(transactions, start, end))
    return export_report(result, output) if output else result


def dashboard(spark: SparkSession, store: Location, output: str) -> None:
    """Export all six dashboard panels from a single snapshot of the store."""
    dashboard_jobs.refresh_dashboard(spark, store, output)


def answer_charts(
    spark: SparkSession, store: Location, requests: Location, output: str
) -> None:
    """Export JSON responses to logged chart requests, applying each request's date range and filter."""
    requests_df = requests.read(spark, REPORT_REQUEST_SCHEMA)
    dashboard_jobs.answer_chart_requests(read_store(spark, store), requests_df, output)


def update_daily(spark: SparkSession, store: Location, table: str) -> DataFrame:
    """Incrementally update a daily report table with newly ingested rows."""
    return dashboard_jobs.update_daily_report(read_store(spark, store), table).filter(
        "action != 'kept'"
    )


def live(
    spark: SparkSession,
    name: Annotated[str, LIVE_REPORTS],
    topic: Location,
    table: str,
    checkpoint: str,
    every: str = live_reports.LIVE_INTERVAL,
    until_caught_up: bool = False,
) -> DataFrame:
    """Update a report table from a topic, by default every five seconds until stopped."""
    live_report = LIVE_REPORTS[name](spark, table)
    await_queries(
        live_report.start(
            read_topic_stream(spark, topic),
            checkpoint,
            None if until_caught_up else every,
        )
    )
    return live_report.read()


def show_live(
    spark: SparkSession,
    name: Annotated[str, LIVE_REPORTS],
    table: str,
    output: str | None = None,
) -> DataFrame:
    """Read a live report as of its latest batch, and export it as JSON records if ``--output`` is set."""
    report_df = LIVE_REPORTS[name](spark, table).read()
    return export_report(report_df, output) if output else report_df


def partition(spark: SparkSession, store: Location, table: Location) -> None:
    """Rewrite the store partitioned by sale month to speed up date-range reports."""
    maintenance.partition_by_month(read_store(spark, store), table)


def compact(spark: SparkSession, store: Location, table: Location) -> None:
    """Rewrite the store without duplicates or blank rows."""
    maintenance.compact_store(read_store(spark, store), table)


def validate(spark: SparkSession, store: Location, findings: Location) -> DataFrame:
    """Report stored rows that violate a data quality rule."""
    return (
        maintenance.validate_store(read_store(spark, store), findings)
        .groupBy("rule")
        .count()
    )


def reconcile(
    spark: SparkSession,
    exports: Location,
    topic: Location,
    store: Location,
    table: Location,
) -> DataFrame:
    """Reconcile orders across the exports, topic and store to find missing or duplicate records."""
    key_columns = [orders.ORDER_KEY]
    published = decode_records(read_topic(spark, topic), key_columns)
    reconciled = quality.reconcile(
        read_exports(spark, exports, key_columns), published, read_store(spark, store)
    )
    return table.replace(reconciled).groupBy("status").count()


def export(spark: SparkSession, store: Location, output: str) -> None:
    """Export the whole store as JSON records."""
    maintenance.export_store(read_store(spark, store), output)


def merge_orders(
    spark: SparkSession, topic: Location, table: str, store: Location | None = None
) -> DataFrame:
    """Upsert records from a topic into the current orders table.

    With ``--store``, the table is first rebuilt from that store.
    """
    if store:
        maintenance.build_current_orders(read_store(spark, store), table)
    return (
        maintenance.merge_current_orders(read_topic(spark, topic), table)
        .groupBy("action")
        .count()
    )


def train(
    spark: SparkSession, source: Location, models: str, drop_incomplete: bool = False
) -> DataFrame:
    """Train and save the segmentation model, the revenue random forest and the recommender.

    The source is a store, or CSV exports with ``--source-format csv``.
    """
    return training.train_all_models(
        _read_records(spark, source), models, "drop" if drop_incomplete else "fill"
    )


def train_predictor(
    spark: SparkSession,
    kind: Annotated[str, training.PREDICTORS],
    source: Location,
    model: str,
) -> None:
    """Train and save one revenue or payment model."""
    training.PREDICTORS[kind](_read_records(spark, source)).save(model)


def drift(
    spark: SparkSession, store: Location, topic: Location, output: str
) -> DataFrame:
    """Measure categorical feature drift between the store and a topic to check whether retraining is needed."""
    incoming_df = decode_records(read_topic(spark, topic), INPUT_CATEGORIES)
    drift_df = export_report(
        compute_feature_drift(read_store(spark, store), incoming_df), output
    )
    return drift_df.select("feature", "drift").distinct()


def score(
    spark: SparkSession, source: Location, model: str, predictions: Location
) -> None:
    """Score every record with a saved tillflow model or Spark ML pipeline."""
    predictions.replace(load_model(spark, model).score(_read_records(spark, source)))


def score_stream(
    spark: SparkSession,
    topic: Location,
    model: str,
    predictions: Location,
    scored_topic: Location,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Score a topic with a saved model or Spark ML pipeline, writing to a table and an output topic."""
    messages = read_topic_stream(spark, topic)
    predictor = load_model(spark, model)
    await_queries(
        *scoring.score_to_store_and_topic(
            messages, predictor, predictions, scored_topic, checkpoint, every
        )
    )


def assign_segments(
    spark: SparkSession,
    topic: Location,
    model: str,
    table: Location,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Assign a segment to each message in a topic using a saved segmentation model."""
    segmenter = Segmenter.load(spark, model)
    await_queries(
        scoring.assign_segments(
            read_topic_stream(spark, topic), segmenter, table, checkpoint, every
        )
    )


def recommend(
    spark: SparkSession, model: str, customer: str, count: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Return the top product recommendations for one customer from the saved recommender."""
    request = create_small_dataframe(
        spark, [{"customer_text": customer}], "customer_text string"
    )
    return recommend_for_requests(
        Recommender.load(spark, model), request, count
    ).selectExpr(
        "Customer_ID",
        "status",
        "inline_outer(arrays_zip(recommended, scores)) AS (product, score)",
    )


def recommend_all(
    spark: SparkSession, model: str, table: Location, count: int = RECOMMENDATION_COUNT
) -> None:
    """Write the top product recommendations for every customer to a table."""
    table.replace(Recommender.load(spark, model).recommend(count))


def answer_lookups(
    spark: SparkSession, model: str, requests: Location, output: str
) -> None:
    """Export JSON responses to logged recommendation requests."""
    requests_df = requests.read(spark, RECOMMEND_REQUEST_SCHEMA)
    training.answer_logged_requests(Recommender.load(spark, model), requests_df, output)


def serve_lookups(
    spark: SparkSession,
    model: str,
    requests: Location,
    answers: Location,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Serve a stream of recommendation requests, loading each newly saved model without a restart."""
    stream = requests.read_stream(spark, RECOMMEND_REQUEST_SCHEMA)
    await_queries(
        scoring.serve_recommendations(
            stream, Recommender.load(spark, model), answers, checkpoint, every
        )
    )


def retrain(
    spark: SparkSession,
    store: Location,
    versions: str,
    checkpoint: str,
    every: str | None = None,
    growth: float = model_refresh.RETRAIN_GROWTH_THRESHOLD,
    history: Location | None = None,
) -> None:
    """Publish a new model version whenever the store has grown by the fraction given in ``--growth``."""
    history_df = _read_records(spark, history) if history else None
    model_versions = ModelVersions(spark, versions)
    await_queries(
        model_refresh.start_retraining_stream(
            store, model_versions, checkpoint, every, growth, history_df
        )
    )


def score_latest(
    spark: SparkSession,
    topic: Location,
    versions: str,
    predictions: Location,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Score a topic, loading each new model version without a restart."""
    messages = read_topic_stream(spark, topic)
    model_versions = ModelVersions(spark, versions)
    await_queries(
        model_refresh.score_with_latest_models(
            messages, model_versions, predictions, checkpoint, every
        )
    )


def query(
    spark: SparkSession,
    name: Annotated[str, get_named_queries()],
    data: str,
    output: Location | None = None,
) -> DataFrame:
    """Run a named query over a directory of tables, and save the result if ``--output`` is set."""
    result = get_named_queries()[name](spark, data)
    return output.replace(result) if output else result


COMMANDS = (
    *(load, publish, ingest, backfill, chain, upkeep),
    *(report, dashboard, answer_charts, update_daily, live, show_live),
    *(partition, compact, validate, reconcile, export, merge_orders),
    *(
        train,
        train_predictor,
        drift,
        score,
        score_stream,
        assign_segments,
        retrain,
        score_latest,
    ),
    *(recommend, recommend_all, answer_lookups, serve_lookups),
    query,
)

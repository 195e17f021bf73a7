"""Test that streaming results are consistent across batch boundaries, restarts and batch replays."""

import json
import re
import shutil
from collections import Counter
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, col, from_json, inline, raise_error

from tests.support import (
    run_sql,
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    get_executed_plan,
    make_messages,
    transactions,
    collect_tuples,
)
from tillflow.jobs.shared_store import ingest_and_maintain_store
from tillflow.models import revenue, segments
from tillflow.models.factorisation import FactorisationSettings
from tillflow.models.ratings import aggregate_ratings
from tillflow.models.recommendations import recommend_for_requests
from tillflow.models.recommender import Recommender
from tillflow.models.suite import ModelVersions
from tillflow.models.supplied import load_model
from tillflow.operators.messages import decode_records
from tillflow.plans import sql
from tillflow.plans.dataset import Dataset
from tillflow.runtime import create_small_dataframe
from tillflow.schema import MESSAGE_KEY, RECOMMEND_REQUEST_SCHEMA, RECORD_FIELDS
from tillflow.sources.location import Location
from tillflow.sources.store import read_store
from tillflow.sources.topic import read_topic, read_topic_stream
from tillflow.streaming import ingest, live_reports, model_refresh, scoring
from tillflow.streaming.running import start, await_queries

LIVE_REPORTS = {
    "stream_latest": live_reports.LiveFeed,
    "stream_daily_sales": live_reports.LiveDailySales,
    "stream_product_popularity": live_reports.LiveProductPopularity,
    "stream_top_customers": live_reports.LiveTopCustomers,
    "stream_order_status": live_reports.LiveOrderStatus,
    "stream_hourly_intake": live_reports.LiveHourlyIntake,
}


@pytest.fixture
def table(tmp_path):
    return lambda name: Location(str(tmp_path / name))


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path):
    """Run a job once per input file, simulating a crash after the second batch is written but before it commits."""

    def run(job, table_name="retail_messages", read_stream=read_topic_stream):
        source = tmp_path / "source"
        checkpoint = tmp_path / "checkpoint"
        source.mkdir()
        for file_index, part_file in enumerate(
            sorted((Path(awkward_dir) / f"{table_name}.parquet").iterdir())
        ):
            shutil.copy(part_file, source)
            for attempt in range(2 if file_index else 1):
                queries = job(
                    read_stream(spark, Location(str(source))), str(checkpoint)
                )
                await_queries(*queries if isinstance(queries, list) else [queries])
                if (file_index, attempt) == (1, 0):
                    commits = [
                        *checkpoint.glob("**/commits/1"),
                        *checkpoint.glob("**/commits/.1.crc"),
                    ]
                    assert commits
                    for commit in commits:
                        commit.unlink()

    return run


@pytest.mark.parametrize("name", LIVE_REPORTS)
def test_live_report_recovers_from_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, interrupted, name
):
    def make_report():
        return LIVE_REPORTS[name](spark, str(tmp_path / "report"))

    interrupted(
        lambda stream, checkpoint: make_report().start(stream, checkpoint, every=None)
    )
    assert_same_rows(make_report().read(), run_reference_query(name, awkward_dir))


def test_live_report_writes_periodic_full_snapshots(spark, awkward_dir, tmp_path):
    topic = Location(
        f"{awkward_dir}/retail_messages.parquet", options={"maxFilesPerTrigger": "1"}
    )
    report = live_reports.LiveDailySales(spark, str(tmp_path))
    report.table.max_change_sets = 1
    await_queries(
        report.start(
            read_topic_stream(spark, topic), str(tmp_path / "checkpoint"), every=None
        )
    )
    assert sorted(path.name for path in (tmp_path / "report").iterdir()) == [
        "changes_1",
        "full_0",
        "full_2",
    ]
    assert_same_rows(
        report.read(), run_reference_query("stream_daily_sales", awkward_dir)
    )


def test_live_feed_is_readable_while_query_is_active(spark, awkward_dir, tmp_path):
    feed = live_reports.LiveFeed(spark, str(tmp_path))
    query = feed.start(
        Dataset(spark, awkward_dir).message_stream(), str(tmp_path / "checkpoint")
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_same_rows(feed.read(), run_reference_query("stream_latest", awkward_dir))
    finally:
        query.stop()


def test_ingestion_stores_each_message_exactly_once(
    spark, awkward_dir, table, interrupted
):
    interrupted(
        lambda stream, checkpoint: ingest.ingest(stream, table("store"), checkpoint)
    )
    assert_same_rows(
        table("store").read(spark).drop("sent_at", "ingest_seq"),
        run_reference_query("stream_ingest", awkward_dir),
    )


def test_ingestion_appends_to_batch_written_store(
    spark, awkward_dir, table, interrupted
):
    store = table("store")
    data = Dataset(spark, awkward_dir)
    initial_seqs = sorted(
        collect_tuples(store.replace(data.transactions()), "ingest_seq")
    )
    interrupted(lambda stream, checkpoint: ingest.ingest(stream, store, checkpoint))
    all_seqs = sorted(collect_tuples(read_store(spark, store), "ingest_seq"))
    assert (
        len(set(all_seqs))
        == len(all_seqs)
        == len(initial_seqs) + data.message_records().count()
    )
    assert all_seqs[: len(initial_seqs)] == initial_seqs


def test_shared_store_jobs_match_reference_and_are_idempotent(
    spark, awkward_dir, table, tmp_path
):
    data = Dataset(spark, awkward_dir)
    conn = connect_duckdb(awkward_dir)
    locations = (
        data.exports,
        data.topic,
        table("store"),
        str(tmp_path / "checkpoint"),
        str(tmp_path / "output"),
    )
    first_result = ingest_and_maintain_store(spark, *locations).toArrow()
    assert_same_rows(ingest_and_maintain_store(spark, *locations), first_result)

    fields = ", ".join(RECORD_FIELDS)
    sort_keys = "line_id, topic_partition, topic_offset"
    union_sql = f"SELECT line_id, {fields} FROM export_records UNION ALL BY NAME FROM decoded_messages"
    rows = run_sql(
        conn,
        f"SELECT row_number() OVER (ORDER BY {sort_keys}) AS ingest_seq, {fields} FROM ({union_sql})",
    )
    conn.register("retail_transactions", rows)
    findings, compacted = (
        conn.sql(sql.load(name)).df()
        for name in ("validate_transactions", "compact_store")
    )
    actual = first_result.sort_by("ingest_seq").to_pandas()
    assert actual.ingest_seq.is_unique and len(actual) == len(rows)
    assert actual.findings.tolist() == [
        (findings.ingest_seq == index + 1).sum() for index in actual.index
    ]
    assert set(actual.index[actual.kept] + 1) == set(compacted.ingest_seq)
    daily_totals = dict(
        conn.sql(
            f"SELECT Date, Total_Amount FROM ({sql.load('daily_sales')})"
        ).fetchall()
    )
    assert dict(actual[["sale_date", "day_total"]].dropna().values) == pytest.approx(
        daily_totals
    )


@pytest.fixture
def deliver_to(spark, table, tmp_path):
    """Provide a helper that publishes messages, updates a live report and returns the number of state rows updated."""
    offsets = count(step=10_000)

    def publish_and_process(
        report: live_reports.LiveReport, records: list[dict]
    ) -> int:
        table("topic").append(make_messages(spark, records, next(offsets)).coalesce(1))
        query = report.start(
            read_topic_stream(spark, table("topic")),
            str(tmp_path / "checkpoint"),
            every=None,
        )
        await_queries(query)
        return query.lastProgress.stateOperators[0].numRowsUpdated

    return publish_and_process


def test_top_customers_rescans_only_when_refunds_exhaust_buffer(
    spark, tmp_path, deliver_to, monkeypatch
):
    report = live_reports.LiveTopCustomers(spark, str(tmp_path / "report"), 12)
    scans = []
    totals = Counter()
    original_scan = report._totals_before
    monkeypatch.setattr(
        report,
        "_totals_before",
        lambda batch_id: scans.append(batch_id) or original_scan(batch_id),
    )
    initial_amounts = {customer_id: customer_id // 2 for customer_id in range(300)}
    for amounts in (
        initial_amounts,
        {299: -500},
        {298: -9, 297: -500, 296: -500},
        {5: 900},
    ):
        sales = [
            {"Customer_ID": customer_id, "Name": "x", "Total_Amount": amount}
            for customer_id, amount in amounts.items()
        ]
        assert deliver_to(report, sales) == len(sales)
        totals.update(amounts)
        expected = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:10]
        assert collect_tuples(report.read(), "Customer_ID", "Total_Amount") == expected
    assert scans == [2]


def test_late_status_updates_only_affected_order(spark, tmp_path, deliver_to):
    report = live_reports.LiveOrderStatus(spark, str(tmp_path / "report"))
    deliver_to(
        report,
        [
            {"Transaction_ID": order_id, "Order_Status": "Pending"}
            for order_id in range(300)
        ],
    )
    assert deliver_to(report, [{"Transaction_ID": 0, "Order_Status": "Shipped"}]) == 1
    assert sorted(collect_tuples(report.read())) == [
        ("Pending", 300, 299),
        ("Shipped", 1, 1),
    ]
    assert report.changes.read(spark).count() == 301
    assert sorted(collect_tuples(report.current_statuses()))[:2] == [
        (0, "Shipped"),
        (1, "Pending"),
    ]


def test_orders_sharing_state_rows_update_independently(spark, tmp_path, deliver_to):
    report = live_reports.LiveOrderStatus(spark, str(tmp_path / "report"), groups=4)
    assert (
        deliver_to(
            report,
            [
                {"Transaction_ID": order_id, "Order_Status": "Pending"}
                for order_id in range(300)
            ],
        )
        == 4
    )
    updates = [
        (0, "Shipped"),
        (1, "Pending"),
        (2, "Shipped"),
        (2, ""),
        (None, "Lost"),
        (300, "Shipped"),
    ]
    deliver_to(
        report,
        [
            {"Transaction_ID": order_id, "Order_Status": status}
            for order_id, status in updates
        ],
    )
    assert sorted(collect_tuples(report.read())) == [
        ("", 1, 1),
        ("Lost", 1, 0),
        ("Pending", 301, 298),
        ("Shipped", 3, 2),
    ]
    assert sorted(collect_tuples(report.current_statuses()))[:4] == [
        (0, "Shipped"),
        (1, "Pending"),
        (2, ""),
        (3, "Pending"),
    ]
    assert report.changes.read(spark).count() == 303


def test_deduplicates_replayed_messages_across_restarts(
    spark, awkward_dir, table, interrupted
):
    interrupted(
        lambda stream, checkpoint: ingest.ingest_deduplicated(
            stream, table("store"), checkpoint
        )
    )
    expected = run_reference_query("stream_drop_replays", awkward_dir)
    assert_same_rows(table("store").read(spark).select(expected.column_names), expected)


def test_stores_valid_messages_and_quarantines_invalid_payloads(
    spark, awkward_dir, table, interrupted
):
    store = table("store")
    quarantine = table("quarantine")
    interrupted(
        lambda stream, checkpoint: ingest.ingest_with_quarantine(
            stream, store, quarantine, checkpoint
        )
    )
    expected_routing = spark.createDataFrame(
        run_reference_query("stream_quarantine", awkward_dir)
    )
    messages = read_topic(spark, Dataset(spark, awkward_dir).topic).join(
        expected_routing, list(MESSAGE_KEY)
    )
    stored = store.read(spark).drop("ingest_seq")
    quarantined = quarantine.read(spark)
    assert_same_rows(
        stored, decode_records(messages.where("reason IS NULL")).select(stored.columns)
    )
    assert_same_rows(
        quarantined, messages.where("reason IS NOT NULL").select(quarantined.columns)
    )


def test_streaming_predictions_match_batch_in_both_sinks(
    spark, awkward_dir, table, interrupted
):
    data = Dataset(spark, awkward_dir)
    store = table("predictions")
    topic = table("scored")
    forest = revenue.fit_shopper_forest(
        revenue.examples(data.transactions(), revenue.SHOPPER_FEATURES)
    )
    interrupted(
        lambda stream, checkpoint: scoring.score_to_store_and_topic(
            stream, forest, store, topic, checkpoint
        )
    )

    expected = forest.score(data.message_records())
    published = read_topic(spark, topic)
    assert_same_rows(store.read(spark), expected)
    parsed = published.select(
        from_json(col("payload").cast("string"), expected.schema).alias("row")
    )
    assert_same_rows(parsed.select("row.*"), expected)
    assert set(json.loads(published.first().payload)) >= {*RECORD_FIELDS, "prediction"}


@pytest.mark.parametrize("incomplete", ["fill", "skip"])
def test_saved_spark_pipeline_scores_to_both_sinks(
    spark, awkward_dir, table, tmp_path, incomplete
):
    data = Dataset(spark, awkward_dir)
    sinks = (table("predictions"), table("scored"))
    path = str(tmp_path / "model")
    if incomplete == "fill":
        pipeline = revenue.fit_linear_pipeline(data.transactions())
    else:
        assembler = VectorAssembler(
            inputCols=["Age"], outputCol="features", handleInvalid="skip"
        )
        regression = LinearRegression(labelCol="Total_Amount", predictionCol="guess")
        pipeline = Pipeline(stages=[assembler, regression]).fit(
            revenue.examples(data.transactions())
        )
    pipeline.save(path)
    checkpoint = str(tmp_path / "checkpoint")
    await_queries(
        *scoring.score_to_store_and_topic(
            data.message_stream(), load_model(spark, path), *sinks, checkpoint
        )
    )

    records = data.message_records()
    predicted = (
        pipeline.transform(records)
        .withColumnRenamed("guess", "prediction")
        .select(*MESSAGE_KEY, "prediction")
    )
    expected = records.join(predicted, list(MESSAGE_KEY), "left")
    payload_columns = inline(
        array(from_json(col("payload").cast("string"), expected.schema))
    )
    assert_same_rows(sinks[0].read(spark), expected)
    assert_same_rows(read_topic(spark, sinks[1]).select(payload_columns), expected)


def test_streaming_segments_match_batch(spark, awkward_dir, table, interrupted):
    data = Dataset(spark, awkward_dir)
    sink = table("assigned")
    segmenter = segments.Segmenter.fit(
        segments.prepare_training_data(data.transactions())
    )
    interrupted(
        lambda stream, checkpoint: scoring.assign_segments(
            stream, segmenter, sink, checkpoint
        )
    )
    assert_same_rows(sink.read(spark), segmenter.assign(data.message_records()))


def test_serves_each_recommendation_request_exactly_once(
    spark, awkward_dir, table, interrupted
):
    data = Dataset(spark, awkward_dir)
    responses = table("answers")
    recommender = Recommender.fit(
        aggregate_ratings(data.transactions()), FactorisationSettings(iterations=1)
    )
    interrupted(
        lambda stream, checkpoint: scoring.serve_recommendations(
            stream, recommender, responses, checkpoint
        ),
        "recommend_requests",
        lambda session, request_log: request_log.read_stream(
            session, RECOMMEND_REQUEST_SCHEMA
        ),
    )
    expected = recommend_for_requests(
        recommender, data.recommend_requests().drop("requested_at").distinct()
    )
    assert_same_rows(
        responses.read(spark).drop("rating_count", "model_version"), expected
    )


def test_serving_reloads_recommender_without_restart(
    spark, table, tmp_path, monkeypatch
):
    def train(product: str) -> None:
        df = transactions(
            spark,
            [
                {"Customer_ID": x, "Product_Type": product, "Ratings": 4}
                for x in range(40)
            ],
        )
        Recommender.fit(
            aggregate_ratings(df), FactorisationSettings(iterations=1)
        ).save(model_path)

    def send_requests(*request_ids: int) -> None:
        requests = [
            {"request_id": request_id, "customer_text": str(request_id)}
            for request_id in request_ids
        ]
        request_log.append(
            create_small_dataframe(spark, requests, RECOMMEND_REQUEST_SCHEMA).coalesce(
                1
            )
        )
        query.processAllAvailable()
        query.processAllAvailable()

    monkeypatch.setattr("tillflow.models.recommender.CUSTOMERS_PER_BUCKET", 10)
    model_path = str(tmp_path / "model")
    request_log = table("log")
    responses = table("answers")
    train("Lamps")
    request_log.open_for_appending(spark)
    initial_model = Recommender.load(spark, model_path)
    stream = request_log.read_stream(spark, RECOMMEND_REQUEST_SCHEMA)
    query = scoring.serve_recommendations(
        stream, initial_model, responses, str(tmp_path / "checkpoint"), "0 seconds"
    )
    try:
        send_requests(1, 2)
        train("Rugs")
        send_requests(2, 3)
    finally:
        query.stop()
    actual = sorted(
        collect_tuples(
            responses.read(spark), "request_id", "model_version", "recommended"
        )
    )
    assert actual == [(1, 1, ["Lamps"]), (2, 1, ["Lamps"]), (3, 2, ["Rugs"])]

    customer_df = initial_model.for_customers(
        transactions(spark, [{"Customer_ID": 7}])
    ).customers
    assert collect_tuples(customer_df, "Customer_ID") == [(7,)]
    assert re.search(
        r"PartitionFilters: \[.*bucket", get_executed_plan(customer_df)
    ) and "hashpartitioning" not in get_executed_plan(customer_df)


def test_scoring_switches_to_retrained_model_without_restart(spark, table, tmp_path):
    def make_sales(num_records, amount):
        return [
            {"Customer_ID": i % 4, "Ratings": 4, "Total_Amount": amount}
            for i in range(num_records)
        ]

    def publish_and_process(records, first_offset):
        topic.append(make_messages(spark, records, first_offset).coalesce(1))
        # The first call may return after a poll that started before the messages were appended.
        query.processAllAvailable()
        query.processAllAvailable()
        await_queries(
            ingest.ingest(
                read_topic_stream(spark, topic), store, str(tmp_path / "ingestion")
            )
        )
        await_queries(
            model_refresh.start_retraining_stream(
                store, versions, str(tmp_path / "trainer"), None, 0.5, history
            )
        )

    topic = table("topic")
    store = table("store")
    predictions = table("predictions")
    history = transactions(spark, make_sales(20, 10.0))
    versions = ModelVersions(spark, str(tmp_path / "models"))
    (tmp_path / "topic").mkdir()
    scoring_args = (
        read_topic_stream(spark, topic),
        versions,
        predictions,
        str(tmp_path / "scorer"),
        "0 seconds",
    )
    with pytest.raises(ValueError, match="No models"):
        model_refresh.score_with_latest_models(*scoring_args)

    assert model_refresh.retrain_if_grown(history, versions) == 1
    query = model_refresh.score_with_latest_models(*scoring_args)
    try:
        publish_and_process(make_sales(20, 30.0), first_offset=0)
        publish_and_process(
            [*make_sales(4, 30.0), {"Customer_ID": 99}], first_offset=20
        )
    finally:
        query.stop()

    scored = predictions.read(spark).orderBy("topic_offset")
    assert (
        collect_tuples(scored, "model_version", "predicted_amount")
        == [(1, 10)] * 20 + [(2, pytest.approx(20, abs=1))] * 5
    )
    assert [
        rating is None for (rating,) in collect_tuples(scored, "predicted_rating")
    ] == [False] * 24 + [True]
    assert (versions.latest(), versions.training_rows(2)) == (2, 40)


def test_query_failure_stops_other_queries(spark, awkward_dir, table, tmp_path):
    stream = Dataset(spark, awkward_dir).message_stream()
    healthy_query = ingest.ingest(
        stream, table("store"), str(tmp_path / "endless"), every="1 second"
    )
    failing_query = start(
        stream.select(raise_error("sink is down")).writeStream.format("noop"),
        str(tmp_path / "failing"),
    )
    with pytest.raises(StreamingQueryException, match="sink is down"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_scoring_caches_batches_uncompressed_and_preserves_caller_config(
    spark, table, tmp_path, monkeypatch
):
    key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed = []
    original_cached = model_refresh.cached
    monkeypatch.setattr(
        model_refresh,
        "cached",
        lambda df: observed.append(df.sparkSession.conf.get(key))
        or original_cached(df),
    )
    sales = [{"Customer_ID": 1, "Ratings": 4, "Total_Amount": 10.0}] * 20
    topic = table("topic")
    predictions = table("predictions")
    versions = ModelVersions(spark, str(tmp_path / "models"))
    model_refresh.retrain_if_grown(transactions(spark, sales), versions)
    topic.append(make_messages(spark, sales, 0))
    stream = read_topic_stream(spark, topic)
    await_queries(
        model_refresh.score_with_latest_models(
            stream, versions, predictions, str(tmp_path / "scorer")
        )
    )
    assert (observed, spark.conf.get(key), predictions.read(spark).count()) == (
        ["false"],
        "true",
        20,
    )

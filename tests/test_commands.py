"""End-to-end CLI tests: CSV ingestion through the topic and store, reports, model training and streaming scoring."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import tillflow
from tests.support import run_sql, assert_same_rows, run_reference_query, collect_tuples
from tillflow.cli import build_parser, main
from tillflow.commands import COMMANDS, REPORTS
from tillflow.jobs.dashboard import update_daily_report
from tillflow.models.suite import TrainingData
from tillflow.plans.dataset import Dataset


def run_cli(command: str, *args, **options) -> None:
    main(
        [
            command,
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def home(spark, shop, tmp_path_factory) -> Path:
    """Publish, ingest and report on the shop's CSV exports, and return the working directory."""
    work_dir = tmp_path_factory.mktemp("home")
    (work_dir / "exports").mkdir()
    lines = run_sql(shop, "SELECT * FROM retail_csv_lines ORDER BY line_id").to_pandas()
    for name, file_lines in lines.groupby("file_name"):
        (work_dir / "exports" / name).write_text(
            "\n".join(file_lines.csv_line), encoding="utf-8"
        )
    run_cli(
        "chain",
        **{
            name: work_dir / name
            for name in ("exports", "topic", "store", "checkpoint", "output")
        },
    )
    return work_dir


@pytest.fixture(scope="module")
def models(home) -> Path:
    run_cli(
        "train", source=home / "exports", source_format="csv", models=home / "models"
    )
    return home / "models"


@pytest.fixture(scope="module")
def records(shop):
    return run_sql(shop, "SELECT * EXCLUDE (line_id) FROM export_records").to_pandas()


def count(spark, path: Path) -> int:
    return spark.read.parquet(str(path)).count()


def test_help_lists_every_command_without_starting_spark():
    root = Path(tillflow.__file__).parents[1]
    process = subprocess.run(
        [sys.executable, "-m", "tillflow", "--help"],
        cwd=root,
        capture_output=True,
        text=True,
    )
    assert (process.returncode, process.stderr) == (0, "")
    assert all(
        command.__name__.replace("_", "-") in process.stdout for command in COMMANDS
    )


def test_options_resolve_environment_variables(monkeypatch):
    # The URI and password are dummy values.
    monkeypatch.setenv("SHOP_STORE", "db://shop:a=b@example.invalid")
    args = build_parser().parse_args(
        ["export", "--output=x", "--store-option", "uri=env:SHOP_STORE"]
    )
    assert args.store_option == [("uri", "db://shop:a=b@example.invalid")]


@pytest.mark.parametrize(
    "words",
    [
        ["export", "--output=x"],
        ["publish", "--topic-option=x"],
        ["report", "nothing"],
        ["compact", "--store=shop/store", "--table=shop/store/"],
        ["export", "--store=shop/store", "--output=shop"],
    ],
)
def test_rejects_invalid_arguments_and_outputs_that_overwrite_inputs(words):
    with pytest.raises(SystemExit):
        main(words)


def test_chain_output_matches_reference_daily_sales(spark, shop_dir, home):
    report = spark.read.json(
        str(home / "output"), "Date date, row_count bigint, Total_Amount double"
    )
    assert_same_rows(report, run_reference_query("file_to_daily_sales", shop_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_streamed_store(spark, home, tmp_path, name):
    run_cli(
        "report",
        name,
        store=home / "store",
        output=tmp_path,
        start="2024-1-1",
        end="2024-12-31",
    )
    assert not spark.read.text(str(tmp_path)).isEmpty()


def test_load_and_maintenance_commands_write_expected_row_counts(
    spark, home, records, tmp_path
):
    store, topic = home / "store", home / "topic"
    run_cli(
        "load", "--infer-types", exports=home / "exports", table=tmp_path / "inferred"
    )
    run_cli("backfill", topic=topic, store=tmp_path / "rebuilt")
    run_cli("partition", store=store, table=tmp_path / "monthly")
    run_cli("compact", store=store, table=tmp_path / "compact")
    run_cli("validate", store=store, findings=tmp_path / "findings")
    run_cli("export", store=store, output=tmp_path / "json")
    run_cli("dashboard", store=tmp_path / "monthly", output=tmp_path / "panels")
    run_cli("merge-orders", store=store, topic=topic, table=tmp_path / "orders")

    non_blank_records = records.dropna(how="all")
    assert (
        count(spark, tmp_path / "inferred")
        == count(spark, tmp_path / "monthly")
        == len(records)
    )
    assert spark.read.text(str(tmp_path / "json")).count() == len(records)
    assert count(spark, tmp_path / "rebuilt") == len(non_blank_records)
    assert count(spark, tmp_path / "compact") == len(
        non_blank_records.drop_duplicates()
    )
    assert count(spark, tmp_path / "findings") >= records.day.isna().sum()
    assert (
        spark.read.text(str(tmp_path / "panels" / "daily_sales")).count()
        == records.day.nunique()
    )
    assert count(spark, tmp_path / "orders" / "*") == records.Transaction_ID.nunique()


def test_batch_loaded_store_supports_maintenance_and_incremental_updates(
    spark, home, records, tmp_path
):
    store = tmp_path / "store"
    daily_path = tmp_path / "daily"
    run_cli("load", exports=home / "exports", table=store)
    run_cli("dashboard", store=store, output=tmp_path / "panels")
    run_cli("compact", store=store, table=tmp_path / "compact")
    run_cli("validate", store=store, findings=tmp_path / "findings")
    run_cli("export", store=store, output=tmp_path / "json")
    run_cli("update-daily", store=store, table=daily_path)
    run_cli(
        "ingest", topic=home / "topic", store=store, checkpoint=tmp_path / "checkpoint"
    )
    run_cli("load", "--append", exports=home / "exports", table=store)
    report = update_daily_report(spark.read.parquet(str(store)), str(daily_path))
    assert report.selectExpr("sum(row_count)").first()[0] == 3 * records.day.count()
    assert spark.read.parquet(str(store)).select(
        "ingest_seq"
    ).distinct().count() == 3 * len(records)


def test_store_written_by_chain_reconciles_without_drift(spark, home, tmp_path):
    run_cli(
        "reconcile",
        exports=home / "exports",
        topic=home / "topic",
        store=home / "store",
        table=tmp_path / "traced",
    )
    run_cli(
        "drift", store=home / "store", topic=home / "topic", output=tmp_path / "drift"
    )
    assert set(
        collect_tuples(spark.read.parquet(str(tmp_path / "traced")), "status")
    ) == {("ok",)}
    assert set(
        collect_tuples(spark.read.json(str(tmp_path / "drift")), "drift", "unseen")
    ) == {(0, False)}


def test_answer_charts_exports_results_for_logged_requests(
    spark, awkward_dir, tmp_path
):
    store, requests = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("retail_transactions", "report_requests")
    )
    run_cli("answer-charts", store=store, requests=requests, output=tmp_path)
    sales_df = spark.read.json(
        str(tmp_path / "historical_sales"),
        "request_id bigint, Date date, Total_Amount double",
    )
    assert_same_rows(
        sales_df, run_reference_query("daily_sales_by_request", awkward_dir)
    )


def test_ingest_with_quarantine_and_replay_deduplication(
    spark, home, records, tmp_path
):
    tables = {name: tmp_path / name for name in ("store", "quarantine")}
    run_cli(
        "ingest",
        "--drop-replays",
        topic=home / "topic",
        checkpoint=tmp_path / "checkpoint",
        **tables,
    )
    assert sum(count(spark, table) for table in tables.values()) == len(
        records.drop_duplicates()
    )


def test_show_live_reads_streaming_report(spark, home, records, tmp_path):
    paths = {
        "topic": home / "topic",
        "table": tmp_path / "live",
        "checkpoint": tmp_path / "checkpoint",
    }
    run_cli("live", "order-status", "--until-caught-up", **paths)
    run_cli(
        "show-live", "order-status", table=tmp_path / "live", output=tmp_path / "json"
    )
    report = spark.read.json(str(tmp_path / "json"))
    assert (
        dict(collect_tuples(report, "Order_Status", "Count"))
        == records.Order_Status.value_counts().to_dict()
    )


def test_train_reports_metrics_for_all_models(spark, models, records):
    (part_file,) = (models / "reports" / "quality").glob("part-*")
    silhouette, rmse, r2, rating_rmse = map(
        json.loads, part_file.read_text().splitlines()
    )
    ratings = records.dropna(subset="Customer_ID").Ratings.fillna(0)

    assert 0.5 < silhouette["value"] <= 1 and silhouette["label_stddev"] is None
    assert silhouette["training_rows"] == rmse["training_rows"] == len(records)
    assert (
        rmse["value"]
        < rmse["label_stddev"]
        == pytest.approx(records.Total_Amount.fillna(0).std(ddof=0))
    )
    assert r2["value"] == pytest.approx(1 - (rmse["value"] / rmse["label_stddev"]) ** 2)
    assert (
        rating_rmse["value"]
        < rating_rmse["label_stddev"]
        == pytest.approx(ratings.std(ddof=0))
    )
    assert rating_rmse["training_rows"] == len(ratings)
    for profile in ("payment_profile", "income_profile"):
        assert spark.read.json(str(models / "reports" / profile)).toPandas()[
            "count"
        ].sum() == len(records)


def test_training_data_can_drop_rows_with_missing_values(spark, shop_dir, shop):
    data = TrainingData.of(Dataset(spark, shop_dir).transactions(), missing="drop")
    (rating_count,) = data.ratings.selectExpr("sum(row_count)").first()
    (expected,) = run_sql(
        shop,
        """SELECT count(Total_Amount + Age) AS points, count(Age + Total_Purchases + Ratings) AS amounts,
                  count(Customer_ID + Ratings) AS ratings
           FROM stored""",
    ).to_pylist()
    assert {
        "points": data.points.points.count(),
        "amounts": data.amounts.count(),
        "ratings": rating_count,
    } == expected


def test_saved_models_score_batches_and_streams(spark, home, models, records, tmp_path):
    run_cli(
        "train-predictor",
        "revenue-linear",
        source=home / "store",
        model=tmp_path / "linear",
    )
    run_cli(
        "score",
        source=home / "store",
        model=tmp_path / "linear",
        predictions=tmp_path / "batch",
    )
    sinks = {"predictions": tmp_path / "stream", "scored_topic": tmp_path / "scored"}
    run_cli(
        "score-stream",
        topic=home / "topic",
        model=models / "revenue",
        checkpoint=tmp_path / "first",
        **sinks,
    )
    segment_paths = {"table": tmp_path / "assigned", "checkpoint": tmp_path / "second"}
    run_cli(
        "assign-segments",
        topic=home / "topic",
        model=models / "segments",
        **segment_paths,
    )
    assert {
        count(spark, tmp_path / name)
        for name in ("batch", "stream", "scored", "assigned")
    } == {len(records)}


def test_retrain_on_streamed_store_creates_first_model_version_for_scoring(
    spark, home, records, tmp_path
):
    versions = tmp_path / "versions"
    predictions = tmp_path / "predictions"
    run_cli(
        "retrain",
        store=home / "store",
        versions=versions,
        checkpoint=tmp_path / "trainer",
    )
    run_cli(
        "score-latest",
        topic=home / "topic",
        versions=versions,
        predictions=predictions,
        checkpoint=tmp_path / "live",
    )
    assert collect_tuples(
        spark.read.parquet(str(predictions)).groupBy("model_version").count()
    ) == [(1, len(records))]


def test_saved_recommender_serves_requests(
    spark, shop_dir, models, records, tmp_path, capsys
):
    model = models / "recommender"
    requests = f"{shop_dir}/recommend_requests.parquet"
    run_cli(
        "recommend", model=model, customer=f" {records.Customer_ID.mode()[0]} ", count=3
    )
    assert capsys.readouterr().out.count("ok|") == 3

    run_cli("recommend-all", model=model, table=tmp_path / "lists")
    assert count(spark, tmp_path / "lists") == 5 * records.Customer_ID.nunique()
    run_cli("answer-lookups", model=model, requests=requests, output=tmp_path / "batch")
    run_cli(
        "serve-lookups",
        model=model,
        requests=requests,
        answers=tmp_path / "served",
        checkpoint=tmp_path / "progress",
    )
    responses_df = spark.read.parquet(str(tmp_path / "served")).where("status = 'ok'")
    assert (
        spark.read.text(str(tmp_path / "batch" / "answers")).count()
        == 5 * responses_df.count()
        > 0
    )

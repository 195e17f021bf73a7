"""Test that code paths for large or skewed data return the same results and that query plans are scalable."""

import re

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import desc, expr, lit, repeat, spark_partition_id

from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_executed_plan,
    collect_tuples,
)
from tillflow.models import dictionaries, payment
from tillflow.models.dictionaries import Dictionaries
from tillflow.models.predictor import Predictor
from tillflow.operators import chart_requests, customers, sales
from tillflow.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join, salted_join
from tillflow.operators.orders import newest_per_order
from tillflow.operators.ranking import rank_rows
from tillflow.plans import get_named_queries
from tillflow.plans.dataset import Dataset
from tillflow.runtime import ARROW_BYTES_SETTING, narrow_arrow_rows

QUERIES_WITH_LOOKUPS = [
    "attach_predictions",
    "category_dictionaries",
    "classification_metrics",
    "daily_sales_by_request",
    "declared_segment_silhouette",
    "index_new_messages",
    "merge_current_orders",
    "monthly_top_products",
    "product_popularity_by_request",
    "ratings_matrix",
    "stream_order_status",
]


@pytest.fixture
def nothing_fits(setting, monkeypatch):
    """Treat every table as too large to broadcast, inline or rank in one task, and disable partition coalescing."""
    setting(BROADCAST_LIMIT_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(dictionaries, "INLINE_LABELS", 2)
    monkeypatch.setattr(chart_requests, "PRODUCTS_PER_TASK", 2)


@pytest.fixture
def store(spark, awkward_dir):
    return Dataset(spark, awkward_dir).transactions()


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_dir, nothing_fits, name
):
    result_df = get_named_queries()[name](spark, awkward_dir)
    assert_same_rows(result_df, run_reference_query(name, awkward_dir))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_executed_plan(result_df)
    )


def test_predictions_match_when_dictionaries_are_not_inlined(
    spark, store, tmp_path, monkeypatch
):
    classifier = payment.fit_classifier(store, trees=3)
    classifier.save(str(tmp_path))
    monkeypatch.setattr(dictionaries, "INLINE_LABELS", 2)
    loaded = Predictor.load(spark, str(tmp_path))
    assert loaded.dictionaries.inline is None
    assert_same_rows(loaded.score(store), classifier.score(store))
    assert_same_rows(loaded.score_table(store), classifier.score(store))


def test_dictionary_encoding_matches_string_indexer(store):
    train_df = store.filter("Age > 0")
    encoded_df = Dictionaries.fit(train_df, ["Product_Type"]).encode(
        store, "Product_Type", "ours"
    )
    indexer = StringIndexer(
        inputCol="Product_Type", outputCol="theirs", handleInvalid="keep"
    ).fit(train_df)
    assert indexer.transform(encoded_df).filter("NOT ours <=> theirs").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, nothing_fits, how
):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id END AS key", "id"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        largest_partition_fraction(joined_df)
        < 0.3
        < 0.5
        <= largest_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_lookup_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, setting
):
    setting(BROADCAST_LIMIT_SETTING, 10_000)

    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return get_executed_plan(lookup_join(spark.range(100), lookup_df, ["id"]))

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(5_000)


def test_rank_rows_assigns_global_ranks_across_partitions(spark, nothing_fits):
    ranked_df = rank_rows(
        spark.range(5_000).withColumn("tie", expr("id % 3")), [desc("tie"), "id"]
    )
    expected_ids = sorted(range(5_000), key=lambda row_id: (-(row_id % 3), row_id))
    assert collect_tuples(ranked_df, "rank", "id") == list(enumerate(expected_ids, 1))
    assert largest_partition_fraction(ranked_df) < 0.3


def test_scan_uses_predicate_pushdown_and_column_pruning(store):
    scan = get_executed_plan(sales.daily_sales(store, product_type="Tea")).split(
        "PushedFilters"
    )[1]
    assert "EqualTo(Product_Type,Tea)" in scan
    assert (
        "ReadSchema: struct<Date:string,Total_Amount:double,Product_Type:string>"
        in scan
    )


def test_dates_are_parsed_after_aggregation(store):
    post_shuffle, _, pre_shuffle = get_executed_plan(
        sales.daily_sales(store)
    ).rpartition("Exchange")
    assert "RLIKE" in post_shuffle and "RLIKE" not in pre_shuffle


def test_top_n_reports_avoid_global_sort(store):
    for report in (sales.latest_transactions, customers.top_customers):
        assert "TakeOrderedAndProject" in get_executed_plan(report(store))


def test_window_group_limit_is_applied_before_shuffle(store):
    for report in (newest_per_order, customers.top_customers_by_category):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", get_executed_plan(report(store))
        )


def test_arrow_batch_byte_limit_is_disabled_only_inside_context_manager(spark, setting):
    # Clear any limits that other operators left in the session. They are restored after the test.
    for key in (ARROW_BYTES_SETTING, "spark.sql.execution.arrow.maxRecordsPerBatch"):
        setting(key, 1)
        spark.conf.unset(key)

    def count_batches() -> int:
        df = spark.range(9000, numPartitions=1).selectExpr(
            "id", "repeat('x', 8000) AS text"
        )
        return df.mapInArrow(
            lambda batches: (batch.select(["id"])[:1] for batch in batches), "id bigint"
        ).count()

    with narrow_arrow_rows(spark):
        assert count_batches() == 1
    assert count_batches() == 2

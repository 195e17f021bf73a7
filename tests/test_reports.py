"""Tests for reports on small datasets, report exports, and tables derived from the store."""

import json
import math
from datetime import date, timedelta
from itertools import product

import pytest

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_messages,
    transactions,
    collect_tuples,
)
from tillflow.jobs import dashboard, maintenance
from tillflow.operators import chart_requests, customers, sales
from tillflow.operators.cleaning import fill_defaults
from tillflow.operators.display import PANELS
from tillflow.operators.filters import filter_date_range
from tillflow.operators.messages import decode_records
from tillflow.operators.quality import deduplicate_records
from tillflow.plans.dataset import Dataset
from tillflow.runtime import create_small_dataframe
from tillflow.schema import REPORT_REQUEST_SCHEMA
from tillflow.sources.json_records import export_report
from tillflow.sources.location import Location
from tillflow.sources.store import read_store, read_store_snapshot

FIELDS = ("Customer_ID", "Name", "Date", "Product_Type", "Total_Amount", "Order_Status")
SALES = [
    (1, "A", "1/5/2023", "Tea", 10, "Pending"),
    (1, "A", "01/05/2023", "Pen", 30, "Pending"),
    (1, "A2", "1/6/2023", "Tea", 5, "Delivered"),
    (2, "B", "1/7/2023", "Ink", math.nan, None),
    (None, "C", "2/30/2023", "Tea", 100, "Pending"),
    (2, "B", "1/6/2023", None, 7, "Delivered"),
]
FIFTH, SIXTH, SEVENTH = (date(2023, 1, day) for day in (5, 6, 7))


@pytest.fixture(scope="module")
def store(spark):
    return transactions(spark, [dict(zip(FIELDS, sale)) for sale in SALES])


def read_exported_json(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_daily_reports_group_by_parsed_date_and_skip_missing_amounts(store):
    assert collect_tuples(sales.daily_sales(store)) == [
        (FIFTH, 40),
        (SIXTH, 12),
        (SEVENTH, 0),
    ]
    assert collect_tuples(sales.avg_order_value(store)) == [
        (FIFTH, 20),
        (SIXTH, 6),
        (SEVENTH, None),
    ]


@pytest.mark.parametrize(
    ("filters", "days"),
    [
        ({"start": "2023-1-6", "end": "2023-01-07"}, [SIXTH, SEVENTH]),
        ({"start": "2023-01-06"}, [FIFTH, SIXTH, SEVENTH]),
        (
            {"start": "", "end": "2023-01-05", "product_type": ""},
            [FIFTH, SIXTH, SEVENTH],
        ),
        ({"start": "2023-01-07", "end": "2023-01-05"}, []),
        ({"start": "yesterday", "end": "2023-01-07"}, []),
        ({"product_type": "Tea"}, [FIFTH, SIXTH]),
        ({"product_type": "tea"}, []),
        ({"product_category": "Tea"}, []),
    ],
)
def test_chart_filters(store, filters, days):
    assert [row.Date for row in sales.daily_sales(store, **filters).collect()] == days


def test_popularity_includes_undated_rows_only_without_date_filter(store):
    assert collect_tuples(sales.product_popularity(store)) == [
        ("Tea", 115, 1),
        ("Pen", 30, 2),
        ("Ink", 0, 3),
    ]
    assert collect_tuples(
        sales.product_popularity(store, "2023-01-05", "2023-01-06")
    ) == [("Pen", 30, 1), ("Tea", 15, 2)]


def test_top_customers_groups_by_id_and_name(store):
    assert collect_tuples(customers.top_customers(store)) == [
        (1, 1, "A", 40),
        (2, 2, "B", 7),
        (3, 1, "A2", 5),
    ]


def test_status_distribution_and_latest_transactions_are_sorted(store):
    assert collect_tuples(sales.order_status_distribution(store)) == [
        ("Pending", 3, 1),
        ("Delivered", 2, 2),
    ]
    assert collect_tuples(
        sales.latest_transactions(store, 2), "position", "ingest_seq"
    ) == [(1, 6), (2, 5)]


def test_floating_point_error_does_not_break_ties(spark):
    amounts = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    df = transactions(
        spark,
        [{"Product_Type": name, "Total_Amount": amount} for name, amount in amounts],
    )
    assert collect_tuples(sales.product_popularity(df), "product") == [("a",), ("b",)]


def test_date_buckets_cover_every_range_without_gaps_or_overlap(spark):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(70)]
    df = transactions(
        spark,
        [
            {
                "Date": f"{day:%m/%d/%Y}",
                "Product_Type": "Tea",
                "Total_Amount": day.toordinal(),
            }
            for day in days
        ],
    )
    ranges = dict(enumerate(product(days, days)))
    expected_days = {
        request_id: [day for day in days if start <= day <= end]
        for request_id, (start, end) in ranges.items()
    }

    def make_requests(route):
        rows = [
            {
                "request_id": request_id,
                "route": route,
                "start_text": str(start),
                "end_text": str(end),
            }
            for request_id, (start, end) in ranges.items()
        ]
        return create_small_dataframe(spark, rows, REPORT_REQUEST_SCHEMA)

    sales_df = chart_requests.daily_sales_by_request(
        df, make_requests(chart_requests.SALES_ROUTE)
    )
    assert sorted(collect_tuples(sales_df, "request_id", "Date")) == [
        (i, day) for i in ranges for day in expected_days[i]
    ]
    popularity_df = chart_requests.product_popularity_by_request(
        df, make_requests(chart_requests.POPULARITY_ROUTE)
    )
    assert dict(collect_tuples(popularity_df, "request_id", "total_sales")) == {
        request_id: sum(map(date.toordinal, dates))
        for request_id, dates in expected_days.items()
        if dates
    }


def test_export_preserves_order_and_writes_iso_dates_and_nulls(
    store, tmp_path, setting
):
    setting("spark.sql.adaptive.enabled", False)
    export_report(sales.avg_order_value(store), str(tmp_path))
    assert read_exported_json(tmp_path) == [
        {"Date": "2023-01-05", "Avg_Order_Value": 20},
        {"Date": "2023-01-06", "Avg_Order_Value": 6},
        {"Date": "2023-01-07", "Avg_Order_Value": None},
    ]


def test_dashboard_refresh_overwrites_every_panel(spark, store, tmp_path):
    table = Location(str(tmp_path / "store"))
    panels_dir = tmp_path / "panels"
    table.replace(store)
    dashboard.refresh_dashboard(spark, table, str(panels_dir))
    assert [len(read_exported_json(panels_dir / name)) for name in PANELS] == [
        6,
        3,
        3,
        3,
        3,
        2,
    ]
    assert read_exported_json(panels_dir / "top_customers")[0]["shown"] == "40.00"

    table.replace(store.limit(0))
    dashboard.refresh_dashboard(spark, table, str(panels_dir))
    assert [read_exported_json(panels_dir / name) for name in PANELS] == [[]] * 6


@pytest.mark.parametrize("fixed_listing", [True, False])
def test_store_snapshot_ignores_later_appends(
    spark, store, tmp_path, monkeypatch, fixed_listing
):
    monkeypatch.setattr(Location, "is_files", fixed_listing)
    table = Location(str(tmp_path))
    table.append(store)
    snapshot_df = read_store_snapshot(spark, table, ["Name"])
    table.append(store)
    assert snapshot_df.count() == len(SALES)


def test_daily_report_counts_rows_exactly_once_across_loads_and_restarts(
    store, tmp_path
):
    def update_report(max_seq=None):
        return sorted(
            collect_tuples(dashboard.update_daily_report(store, str(tmp_path), max_seq))
        )

    assert update_report(max_seq=3) == [
        (FIFTH, 2, 40, 20, "inserted"),
        (SIXTH, 1, 5, 5, "inserted"),
    ]
    expected = [
        (FIFTH, 2, 40, 20, "kept"),
        (SIXTH, 2, 12, 6, "updated"),
        (SEVENTH, 1, 0, None, "inserted"),
    ]
    assert update_report() == expected
    # Simulate a job failure just before the commit.
    (tmp_path / "changes_6" / "_SUCCESS").unlink()
    assert update_report() == expected
    assert (
        update_report()
        == update_report(max_seq=3)
        == [(*row[:-1], "kept") for row in expected]
    )


def test_monthly_partitioning_preserves_reports_and_enables_pruning(
    spark, awkward_dir, tmp_path
):
    df = Dataset(spark, awkward_dir).transactions()
    table = Location(str(tmp_path))
    maintenance.partition_by_month(transactions(spark, [{"Date": "5/5/2024"}]), table)
    maintenance.partition_by_month(df, table)
    partitioned_df = read_store(spark, table)
    bounds = ("2024-2-1", "2024-6-29")

    assert partitioned_df.count() == df.count()
    assert_same_rows(sales.daily_sales(partitioned_df), sales.daily_sales(df))
    assert_same_rows(
        sales.product_popularity(partitioned_df, *bounds),
        sales.product_popularity(df, *bounds),
    )
    plan = get_executed_plan(
        filter_date_range(partitioned_df, *bounds).select("sale_date")
    )
    assert ">= 2024-02" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_deduplication_and_fill_defaults_are_idempotent(spark, awkward_dir, tmp_path):
    df = Dataset(spark, awkward_dir).transactions()
    compacted_df = maintenance.compact_store(df, Location(str(tmp_path)))
    assert_same_rows(
        deduplicate_records(compacted_df).drop("copies"), compacted_df.drop("copies")
    )
    assert_same_rows(fill_defaults(fill_defaults(df)), fill_defaults(df))


def test_streamed_store_is_ordered_by_topic_offset(spark):
    payloads = [{"Customer_ID": 1, "Name": name} for name in ("A", "B", "A", "C")]
    df = decode_records(make_messages(spark, payloads))
    assert collect_tuples(sales.latest_transactions(df, 2), "Name") == [("C",), ("A",)]
    assert collect_tuples(customers.customer_profiles(df), "Name") == [("C",)]
    assert sorted(
        collect_tuples(deduplicate_records(df), "topic_offset", "copies")
    ) == [(0, 2), (1, 1), (3, 1)]


def test_order_upsert_is_idempotent_and_ignores_stale_messages(spark, tmp_path):
    def make_order(transaction_id, status, **extra_fields):
        return {
            "Transaction_ID": transaction_id,
            "Order_Status": status,
            **extra_fields,
        }

    def merge(messages_df):
        merged_df = maintenance.merge_current_orders(messages_df, str(tmp_path))
        return sorted(
            collect_tuples(
                merged_df, "Transaction_ID", "Order_Status", "Name", "action"
            )
        )

    existing = [
        make_order(1, "Pending"),
        make_order(1, "Shipped"),
        make_order(2, "Pending", Name="A"),
        make_order(None, "Lost"),
    ]
    maintenance.build_current_orders(transactions(spark, existing), str(tmp_path))
    updates = make_messages(
        spark,
        [
            make_order(2, "Shipped"),
            make_order(3, "Pending"),
            make_order(3, "Shipped"),
            b"?",
        ],
        first_offset=10,
    )
    expected = [
        (1, "Shipped", None, "kept"),
        (2, "Shipped", None, "updated"),
        (3, "Shipped", None, "inserted"),
    ]
    assert (
        merge(updates)
        == merge(updates)
        == merge(make_messages(spark, [make_order(2, "Pending")]))
        == expected
    )

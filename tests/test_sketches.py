"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col

from tests.support import run_sql, connect_duckdb, collect_tuples
from tillflow.operators import sketches
from tillflow.plans import reports


def assert_frequency_estimates(result_df, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {
        customer: estimate for customer, estimate, _ in collect_tuples(result_df)
    }
    assert {row_count for *_, row_count in collect_tuples(result_df)} == {total}
    assert {
        customer
        for customer, row_count in exact_counts.items()
        if row_count > 0.001 * total
    } <= set(estimates)
    for customer, estimate in estimates.items():
        assert (
            exact_counts[customer] >= 0.0005 * total
            and abs(estimate - exact_counts[customer]) <= 0.0002 * total
        )


def test_frequent_customers(spark, data_dir):
    ids = run_sql(
        connect_duckdb(data_dir),
        "SELECT Customer_ID FROM stored WHERE Customer_ID IS NOT NULL",
    )
    assert_frequency_estimates(
        reports.approx_frequent_customers(spark, data_dir), Counter(ids[0].to_pylist())
    )


def test_frequent_customers_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(600_000, numPartitions=6).selectExpr(
        "double(CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN floor(sqrt(id) / 1.5) ELSE id + 1000 END) AS Customer_ID"
    )
    assert_frequency_estimates(
        sketches.frequent_customers(df), Counter(df.toArrow()[0].to_pylist())
    )


def test_monthly_customers(spark, data_dir):
    exact = run_sql(
        connect_duckdb(data_dir),
        """SELECT Product_Category, coalesce(sale_month, 'all'), count(*), count(DISTINCT Customer_ID)
           FROM (SELECT *, left(day::VARCHAR, 7) AS sale_month FROM stored)
           WHERE day IS NOT NULL AND Customer_ID IS NOT NULL AND Product_Category IS NOT NULL
           GROUP BY Product_Category, ROLLUP (sale_month)""",
    )
    actual = sorted(collect_tuples(reports.approx_monthly_customers(spark, data_dir)))
    for (*group, estimate), (*exact_group, count) in zip(
        actual, sorted(zip(*exact.to_pydict().values())), strict=True
    ):
        assert group == exact_group and abs(estimate - count) <= max(0.05 * count, 2)


def test_customer_active_in_multiple_months_is_counted_once_in_rollup(spark):
    df = spark.range(400_000).selectExpr(
        "double(id div 2) AS Customer_ID",
        "'Books' AS Product_Category",
        "concat(id % 2 + 1, '/1/2024') AS Date",
    )
    for row in (
        sketches.monthly_customers(df).select(col("customers") / 200_000).collect()
    ):
        assert abs(row[0] - 1) < 0.03


def test_order_value_quantiles(spark, data_dir):
    daily_amounts = run_sql(
        connect_duckdb(data_dir),
        """SELECT day, list_sort(list(Total_Amount)) FROM stored
           WHERE day IS NOT NULL AND Total_Amount IS NOT NULL GROUP BY day""",
    )
    amounts = dict(zip(*daily_amounts.to_pydict().values()))
    actual = collect_tuples(reports.approx_order_value_quantiles(spark, data_dir))
    assert sorted(day for day, *_ in actual) == sorted(amounts)
    for day, count, *estimates in actual:
        assert count == len(amounts[day]) and estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(amounts[day], estimate) + 1,
                bisect_right(amounts[day], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_quantiles_for_single_high_volume_day(spark):
    df = spark.range(200_000).selectExpr(
        "'1/1/2024' AS Date", "double(id * 7919 % 200000) AS Total_Amount"
    )
    actual = sketches.order_value_quantiles(df).first()
    for name, quantile in sketches.QUANTILES.items():
        assert abs(actual[name] / 200_000 - quantile) <= 0.002


def test_empty_store_returns_no_estimates(spark, empty_dir):
    queries = (
        reports.approx_frequent_customers,
        reports.approx_monthly_customers,
        reports.approx_order_value_quantiles,
    )
    assert [query(spark, empty_dir).count() for query in queries] == [0, 0, 0]

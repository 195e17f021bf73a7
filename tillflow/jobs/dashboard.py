"""Full and incremental dashboard refreshes, and batch processing of logged chart requests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.operators import chart_requests
from tillflow.operators.display import PANEL_FIELDS, to_chart_points, compute_panels
from tillflow.operators.totals import (
    TOTALS_SCHEMA,
    daily_totals,
    rollup_aggregates,
    with_average,
)
from tillflow.runtime import run_concurrently
from tillflow.sources.json_records import write_json_records
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.location import Location
from tillflow.sources.store import read_store_snapshot

DAILY_REPORT_SCHEMA = f"Date date, {TOTALS_SCHEMA}, first_load bigint, last_load bigint"


def refresh_dashboard(
    spark: SparkSession, store: Location, output_dir: str
) -> DataFrame:
    """Compute all panels from one store snapshot and export each as JSON records to ``output_dir/<panel>``.

    Returns the chart points of all panels.
    """
    panels = compute_panels(read_store_snapshot(spark, store, PANEL_FIELDS))
    run_concurrently(
        spark,
        (
            partial(write_json_records, df, f"{output_dir}/{name}")
            for name, df in panels.items()
        ),
    )
    return reduce(
        DataFrame.unionByName,
        (to_chart_points(name, df) for name, df in panels.items()),
    )


def answer_chart_requests(
    transactions: DataFrame, requests: DataFrame, output_dir: str
) -> None:
    """Export chart data for logged requests to one directory per route, plus an ``audit`` of their parameters."""
    handlers = {
        chart_requests.SALES_ROUTE: chart_requests.daily_sales_by_request,
        chart_requests.POPULARITY_ROUTE: chart_requests.product_popularity_by_request,
        "audit": chart_requests.audit_requests,
    }
    for name, handler in handlers.items():
        write_json_records(handler(transactions, requests), f"{output_dir}/{name}")


def update_daily_report(
    transactions: DataFrame, path: str, up_to: int | None = None
) -> DataFrame:
    """Incrementally load new rows into the daily report at ``path``, up to and including ``ingest_seq`` ``up_to``.

    Late-arriving rows update the totals for their original dates. The high-water mark (the highest ``ingest_seq``
    loaded) is the table version, so it is committed atomically with the totals and no row is counted twice.

    Returns the full report, with this load's ``action`` for each day: inserted, updated or kept.
    """
    table = KeyedTable(transactions.sparkSession, path, ["Date"], DAILY_REPORT_SCHEMA)
    last_loaded_seq = table.version()
    seq_col = col("ingest_seq")
    new_rows = (
        transactions
        if last_loaded_seq is None
        else transactions.filter(seq_col > last_loaded_seq)
    )
    if up_to is not None:
        new_rows = new_rows.filter(seq_col <= up_to)

    high_water_mark = new_rows.agg(F.max(seq_col)).first()[0]
    if high_water_mark is not None:
        load_id = lit(high_water_mark).cast("bigint")
        delta = daily_totals(new_rows.filter(seq_col <= load_id)).withColumns(
            {"first_load": load_id, "last_load": load_id}
        )
        by_date = table.read().unionByName(delta).groupBy("Date")
        merged = by_date.agg(
            *rollup_aggregates(),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        table.upsert(
            merged.filter(col("last_load") == load_id), version=high_water_mark
        )

    action = (
        when(col("first_load") == high_water_mark, "inserted")
        .when(col("last_load") == high_water_mark, "updated")
        .otherwise("kept")
    )
    return (
        with_average(table.read())
        .withColumn("action", action)
        .drop("first_load", "last_load")
    )

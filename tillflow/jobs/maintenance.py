"""Store maintenance jobs: monthly partitioning, compaction, validation, export and the current orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tillflow.functions.dates import format_year_month, get_sale_date
from tillflow.operators.messages import decode_records
from tillflow.operators.orders import (
    ORDER_KEY,
    filter_new_or_updated_orders,
    newest_per_order,
)
from tillflow.operators.quality import find_rule_violations, deduplicate_records
from tillflow.operators.ranking import arrival_order
from tillflow.runtime import cached
from tillflow.schema import ENVELOPE_SCHEMA, RECORD_FIELDS, fields_ddl
from tillflow.sources.json_records import read_json_records, write_json_records
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.location import Location

UNDATED_MONTH = "unknown"
CURRENT_ORDERS_SCHEMA = f"{fields_ddl()}, {ENVELOPE_SCHEMA}, action string"


def partition_by_month(transactions: DataFrame, target: Location) -> DataFrame:
    """Rewrite the store with a typed ``sale_date``, partitioned by ``sale_month``.

    Reports use the typed date automatically and prune partitions when given a date range. Rebalancing
    splits a large month across several tasks and writes a small one as a single file.
    """
    with_dates = transactions.withColumn(
        "sale_date", get_sale_date(transactions)
    ).withColumn(
        "sale_month", coalesce(format_year_month(col("sale_date")), lit(UNDATED_MONTH))
    )
    rebalanced = with_dates.hint("rebalance", "sale_month").sortWithinPartitions(
        "sale_month", "sale_date"
    )
    return target.replace(rebalanced, partition_by=["sale_month"])


def compact_store(transactions: DataFrame, target: Location) -> DataFrame:
    """Write the store to a new table, dropping the duplicates and blank rows left by replays and malformed messages."""
    return target.replace(deduplicate_records(transactions))


def validate_store(transactions: DataFrame, target: Location) -> DataFrame:
    """Overwrite ``target`` with all data quality rule violations in the store."""
    return target.replace(find_rule_violations(transactions))


def export_store(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Export the whole store as JSON records with an ISO ``sale_date``, then read the export back and return it."""
    sale_date = get_sale_date(transactions).cast("string").alias("sale_date")
    records = transactions.select(
        *arrival_order(transactions), sale_date, *RECORD_FIELDS
    )
    write_json_records(records, output_dir)
    return read_json_records(transactions.sparkSession, output_dir, records.schema)


def current_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current orders table: one row per order with its record, message envelope and last ``action``."""
    return KeyedTable(spark, path, [ORDER_KEY], CURRENT_ORDERS_SCHEMA)


def _next_version(table: KeyedTable) -> int:
    version = table.version()
    return 0 if version is None else version + 1


def build_current_orders(transactions: DataFrame, path: str) -> None:
    """Rebuild the current orders table from the latest stored row per order, with ``action`` set to ``kept``."""
    table = current_orders_table(transactions.sparkSession, path)
    table.replace(
        newest_per_order(transactions).withColumn("action", lit("kept")),
        _next_version(table),
    )


def merge_current_orders(messages: DataFrame, path: str) -> DataFrame:
    """Upsert the latest message per order into the current orders table, and return the table.

    A message overwrites the whole row, nulls included, unless the row came from the same or a newer message, so
    the merge is idempotent. Orders that originated in the store are marked ``updated``, and those seen only
    in the topic are marked ``inserted``.
    """
    table = current_orders_table(messages.sparkSession, path)
    with cached(newest_per_order(decode_records(messages))) as latest_records:
        changes = filter_new_or_updated_orders(latest_records, table.read(), "action")
        action = expr("IF(known.action != 'inserted', 'updated', 'inserted')")
        table.upsert(
            changes.withColumn("action", action).drop("known"), _next_version(table)
        )
    return table.read()

"""Batch plans for loading, publishing, validating and maintaining tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs import loading, maintenance
from tillflow.operators import csv_lines, customers, quality
from tillflow.operators.messages import decode_messages
from tillflow.operators.totals import transaction_aggregates
from tillflow.plans.dataset import Dataset
from tillflow.schema import RECORD_FIELDS
from tillflow.sources.exports import read_export_lines, read_exports
from tillflow.sources.topic import read_topic


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table."""
    data = Dataset(spark, data_dir)
    return loading.load_exports(
        spark, data.exports, data.new_table("transactions")
    ).select(*RECORD_FIELDS)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV lines, and return the quarantined lines with their rejection reasons."""
    data = Dataset(spark, data_dir)
    table = data.new_table("transactions")
    quarantine = data.new_table("quarantine")
    return loading.load_sound_exports(spark, data.exports, table, quarantine)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values."""
    return csv_lines.infer_column_types(
        read_export_lines(spark, Dataset(spark, data_dir).exports)
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports to a new topic, and return each payload with its main decoded fields."""
    data = Dataset(spark, data_dir)
    topic = data.new_table("topic")
    loading.publish_exports(spark, data.exports, topic)
    identity_cols = ("Transaction_ID", "Customer_ID", "Name", "Address")
    output_cols = (
        *identity_cols,
        "Date",
        "Total_Purchases",
        "Total_Amount",
        "products",
    )
    return decode_messages(read_topic(spark, topic), output_cols).selectExpr(
        "string(payload) AS payload", *output_cols
    )


def file_to_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV exports through a new topic and store to the daily sales report."""
    data = Dataset(spark, data_dir)
    return loading.exports_to_daily_sales(
        spark,
        data.exports,
        topic=data.new_table("topic"),
        store=data.new_table("store"),
        checkpoint=data.new_folder("checkpoint"),
        report=data.new_folder("daily-sales"),
    )


def backfill_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store from the entire topic, and return a summary per partition."""
    data = Dataset(spark, data_dir)
    return loading.backfill_store(spark, data.topic, data.new_table("store"))


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON records and read them back."""
    data = Dataset(spark, data_dir)
    transactions_df = data.store.spread(data.transactions(), "ingest_seq")
    exported_df = maintenance.export_store(transactions_df, data.new_folder("export"))
    return exported_df.selectExpr(
        "ingest_seq", "sale_date", "key_count", *RECORD_FIELDS
    )


def partition_store_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the store by sale month, and return summary statistics per partition."""
    data = Dataset(spark, data_dir)
    partitioned_df = maintenance.partition_by_month(
        data.transactions(), data.new_table("monthly-store")
    )
    row_count, _, total_amount = transaction_aggregates()
    return partitioned_df.groupBy("sale_month").agg(
        row_count,
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.max("ingest_seq").alias("last_ingest_seq"),
        total_amount,
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store into a new table, and return each distinct record's occurrence count."""
    data = Dataset(spark, data_dir)
    compacted_df = maintenance.compact_store(
        data.transactions(), data.new_table("compact-store")
    )
    return compacted_df.select(
        "ingest_seq",
        "copies",
        "Transaction_ID",
        "Customer_ID",
        "Order_Status",
        "Total_Amount",
    )


def merge_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current orders table from the store, then upsert the topic's messages into it."""
    data = Dataset(spark, data_dir)
    path = data.new_folder("current-orders")
    maintenance.build_current_orders(data.transactions(), path)
    orders_df = maintenance.merge_current_orders(read_topic(spark, data.topic), path)
    return orders_df.select(
        "Transaction_ID",
        "Customer_ID",
        "Date",
        "Order_Status",
        "Total_Amount",
        "action",
    )


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored transactions against the data quality rules and save the violations."""
    data = Dataset(spark, data_dir)
    return maintenance.validate_store(data.transactions(), data.new_table("findings"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values for each record field."""
    return quality.missing_value_profile(Dataset(spark, data_dir).transactions())


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs associated with more than one name."""
    return customers.name_conflicts(Dataset(spark, data_dir).transactions())


def reconcile_file_topic_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction IDs across the exports, topic and store."""
    data = Dataset(spark, data_dir)
    key_cols = ["Transaction_ID"]
    exported_df = read_exports(spark, data.exports, key_cols)
    return quality.reconcile(
        exported_df, data.message_records(key_cols), data.transactions()
    )

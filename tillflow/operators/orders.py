"""Current order state. Orders are republished on every status change, and the latest record takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, struct

from tillflow.operators.cleaning import drop_incomplete, nullify_non_finite
from tillflow.operators.joins import fits_in_broadcast
from tillflow.operators.ranking import arrival_order, get_latest_per_key
from tillflow.schema import MESSAGE_ORDER

ORDER_KEY = "Transaction_ID"


def newest_per_order(records: DataFrame) -> DataFrame:
    """Return the latest record for each order, dropping records without an order key."""
    valid_df = nullify_non_finite(records).filter(isnotnull(ORDER_KEY))
    return get_latest_per_key(valid_df, [ORDER_KEY], arrival_order(records))


def filter_new_or_updated_orders(
    incoming_df: DataFrame, existing_df: DataFrame, *existing_cols: str
) -> DataFrame:
    """Return the incoming orders that are new or more recent than their row in ``existing_df``.

    Both inputs must have one row per order, and ``incoming_df`` is read more than once. The ``known`` struct holds
    the ``existing_cols`` of the superseded row, and is null for a new order.
    """
    incoming_keys_df = incoming_df.select(ORDER_KEY)
    # Recent messages mostly update recent orders, so filtering on their key range lets the scan skip older data.
    in_range = col(ORDER_KEY).between(
        *incoming_keys_df.agg(F.min(ORDER_KEY), F.max(ORDER_KEY)).first()
    )
    previous_df = existing_df.filter(in_range).select(
        ORDER_KEY, struct(*MESSAGE_ORDER, *existing_cols).alias("known")
    )
    if fits_in_broadcast(incoming_keys_df):
        # For a small batch, prefilter with a broadcast semi join to avoid shuffling all existing orders.
        previous_df = previous_df.join(
            broadcast(incoming_keys_df), ORDER_KEY, "left_semi"
        )
    incoming_position = struct(*MESSAGE_ORDER)
    previous_position = struct(*(f"known.{name}" for name in MESSAGE_ORDER))
    # Nulls sort first, so the comparison also passes for new orders and for existing rows not sourced from the topic.
    return incoming_df.join(previous_df, ORDER_KEY, "left").filter(
        incoming_position > previous_position
    )


def status_flow(transactions: DataFrame) -> DataFrame:
    """Count ``orders`` and rows for each pair of first and last stored status.

    The status chart counts rows, so an order whose status changed still appears under its previous status there.
    """
    status_event = struct(*arrival_order(transactions), "Order_Status")
    orders_df = (
        drop_incomplete(transactions, [ORDER_KEY, "Order_Status"])
        .groupBy(ORDER_KEY)
        .agg(
            F.min(status_event)["Order_Status"].alias("first_status"),
            F.max(status_event)["Order_Status"].alias("last_status"),
            count("*").alias("row_count"),
        )
    )
    return orders_df.groupBy("first_status", "last_status").agg(
        count("*").alias("orders"), F.sum("row_count").alias("row_count")
    )

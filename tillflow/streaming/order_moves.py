"""Track each order's latest status in Spark's state store, so that status counts can be updated incrementally."""

import math
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillflow.operators.orders import ORDER_KEY

TRANSITIONS_SCHEMA = (
    "Transaction_ID double, Order_Status string, Count bigint, current_orders bigint"
)
STATE_SCHEMA = "orders array<double>, recencies array<string>, statuses array<string>"

# Accessing a state entry from Python costs as much as processing hundreds of orders in it, so orders are bucketed.
NUM_ORDER_BUCKETS = 2**14


def _build_recency_key_sql() -> str:
    """Build SQL for a string key that sorts by send time, partition and offset, including negative values."""
    sort_exprs = ("unix_micros(sent_at)", "bigint(topic_partition)", "topic_offset")
    return " || ".join(
        f"lpad(hex({expr} ^ shiftleft(1L, 63)), 16, '0')" for expr in sort_exprs
    )


def track_status_transitions(
    records: DataFrame, num_buckets: int = NUM_ORDER_BUCKETS
) -> DataFrame:
    """For each batch, emit one row per order that entered a new status, with ``current_orders`` set to 1.

    Rows without an order ID hold a status's message count (``Count``) and the negated count of orders that left it.
    Orders are hashed into ``num_buckets`` buckets, a number that must stay fixed for the life of a checkpoint.
    A batch accesses only the buckets of its own orders.

    Each task pre-aggregates messages by order and status, so a hot key does not overload a single task.
    """
    events_df = records.dropna(subset="Order_Status").select(
        F.expr(f"{ORDER_KEY} + 0 AS {ORDER_KEY}"),
        "Order_Status",
        F.expr(f"{_build_recency_key_sql()} AS recency"),
    )
    key_cols = events_df.columns[:2]
    output_cols = [column.split()[0] for column in TRANSITIONS_SCHEMA.split(",")]

    def pre_aggregate(batches):
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key_cols)
                .aggregate([("recency", "max"), ("recency", "count")])
            )
            yield from aggregated.rename_columns(
                [*key_cols, "recency", "messages"]
            ).to_batches()

    def update_bucket_state(_bucket_key, pdfs, state):
        previous = {
            order: (recency, status)
            for order, recency, status in zip(*state.getOption or ())
        }
        message_counts, updates = Counter(), {}
        for pdf in pdfs:
            for order, status, recency, count in zip(
                *(pdf[col].tolist() for col in (*key_cols, "recency", "messages"))
            ):
                message_counts[status] += count
                if not pd.isna(order) and (recency, status) > (
                    updates.get(order) or previous.get(order, ())
                ):
                    updates[order] = recency, status
        if updates:
            orders = previous | updates
            state.update((list(orders), *map(list, zip(*orders.values()))))
        changed_orders = [
            order
            for order, (_, status) in updates.items()
            if order not in previous or previous[order][1] != status
        ]
        exit_counts = Counter(
            previous[order][1] for order in changed_orders if order in previous
        )
        status_deltas = [
            (math.nan, status, message_counts[status], -exit_counts[status])
            for status in {*message_counts, *exit_counts}
        ]
        yield pd.DataFrame(
            [
                *status_deltas,
                *((order, updates[order][1], 0, 1) for order in changed_orders),
            ],
            columns=output_cols,
        )

    aggregated_df = events_df.mapInArrow(
        pre_aggregate, f"{events_df.schema.toDDL()}, messages bigint"
    )
    grouped = aggregated_df.withColumn(
        "order_group", pmod(xxhash64(ORDER_KEY), lit(num_buckets))
    ).groupBy("order_group")
    return grouped.applyInPandasWithState(
        update_bucket_state, TRANSITIONS_SCHEMA, STATE_SCHEMA, "append", "NoTimeout"
    )

"""Reports that are updated incrementally from the topic.

The batch ID is used as the table version, so a replayed batch overwrites its own output and never
double-counts. No report uses a watermark: late messages always update the day or hour they belong to.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.functions.dates import get_sale_date, to_utc_date, truncate_to_utc_hour
from tillflow.operators.customers import TOP_CUSTOMER_COUNT, customer_ranking_order
from tillflow.operators.display import FEED_FIELDS
from tillflow.operators.messages import decode_records, is_blank_record
from tillflow.operators.orders import ORDER_KEY
from tillflow.operators.ranking import get_latest_per_key, rank_rows, top_rows
from tillflow.operators.sales import (
    product_ranking_order,
    get_latest_rows,
    product_totals,
)
from tillflow.operators.totals import (
    TOTALS_SCHEMA,
    transaction_aggregates,
    with_average,
)
from tillflow.runtime import cached, checkpoint, create_small_dataframe
from tillflow.schema import ENVELOPE_SCHEMA, MESSAGE_KEY, fields_ddl
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.location import Location
from tillflow.streaming.order_moves import NUM_ORDER_BUCKETS, track_status_transitions
from tillflow.streaming.running import start

LIVE_INTERVAL = "5 seconds"
TOP_CUSTOMERS_BUFFER_SIZE = 200


class LiveReport(ABC):
    """A report table at ``path``. One process calls :meth:`start` to maintain it; any process can :meth:`read` it."""

    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/report", self.keys, self.schema)

    def start(
        self, messages: DataFrame, checkpoint: str, every: str | None = LIVE_INTERVAL
    ) -> StreamingQuery:
        """Start updating the table from a message stream. With ``every=None``, stop after the available data."""
        return start(self._writer(messages), checkpoint, every)

    def read(self) -> DataFrame:
        """Read the report as of the last completed batch."""
        return self.table.read()

    @abstractmethod
    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table with each batch."""

    def _upserting(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the groups of a streaming aggregation that changed in each batch."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )


class LiveDailySales(LiveReport):
    """Row count, revenue and average order value per sale date."""

    keys = ("Date",)
    schema = f"Date date, {TOTALS_SCHEMA}"

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        records = decode_records(messages, ["Date", "Total_Amount"])
        dated_df = records.withColumn("Date", get_sale_date(records)).dropna(
            subset="Date"
        )
        return self._upserting(dated_df.groupBy("Date").agg(*transaction_aggregates()))

    def read(self) -> DataFrame:
        return with_average(self.table.read())


class LiveProductPopularity(LiveReport):
    """Product types ranked by revenue. Ranks are computed at read time, since one sale can change them all."""

    keys = ("product",)
    schema = "product string, row_count bigint, total_sales double"

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._upserting(
            product_totals(decode_records(messages, ["Product_Type", "Total_Amount"]))
        )

    def read(self) -> DataFrame:
        return rank_rows(self.table.read(), product_ranking_order())


class LiveHourlyIntake(LiveReport):
    """Revenue and counts of total, unparseable and late (sent after the sale date) messages per UTC hour sent."""

    keys = ("hour_start",)
    schema = "hour_start timestamp, messages bigint, unreadable bigint, late bigint, Total_Amount double"

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        records = decode_records(messages)
        hourly_df = records.groupBy(
            truncate_to_utc_hour("sent_at").alias("hour_start")
        ).agg(
            count("*").alias("messages"),
            count_if(is_blank_record()).alias("unreadable"),
            count_if(get_sale_date(records) < to_utc_date("sent_at")).alias("late"),
            coalesce(F.sum("Total_Amount"), lit(0.0)).alias("Total_Amount"),
        )
        return self._upserting(hourly_df)


class LiveTopCustomers(LiveReport):
    """The highest-spending customers.

    All totals stay in the state store, and each batch emits only those that changed. The table holds a buffer of
    top customers, followed by a boundary row that every other customer ranks below. The state is rescanned only
    when refunds leave too few customers above that boundary.
    """

    keys = ("Customer_ID", "Name", "is_bound")
    schema = "Customer_ID double, Name string, Total_Amount double, is_bound boolean"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buffer_size: int = TOP_CUSTOMERS_BUFFER_SIZE,
    ):
        super().__init__(spark, path)
        self.reserve_size = max(buffer_size, TOP_CUSTOMER_COUNT)
        self._checkpoint = ""

    def start(
        self, messages: DataFrame, checkpoint: str, every: str | None = LIVE_INTERVAL
    ) -> StreamingQuery:
        self._checkpoint = checkpoint
        return super().start(messages, checkpoint, every)

    def read(self) -> DataFrame:
        customers_df = self.table.read().filter("NOT is_bound").drop("is_bound")
        return top_rows(customers_df, customer_ranking_order(), TOP_CUSTOMER_COUNT)

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        customer_cols = ["Customer_ID", "Name"]
        sales_df = decode_records(messages, [*customer_cols, "Total_Amount"]).dropna(
            subset=customer_cols
        )
        totals_df = sales_df.groupBy(customer_cols).agg(
            expr("sum(coalesce(Total_Amount, 0)) AS Total_Amount")
        )
        return (
            totals_df.withColumn("is_bound", lit(False))
            .writeStream.outputMode("update")
            .foreachBatch(self._merge)
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = checkpoint(batch_df)
        buffer = self._reserve(self.table.read(before=batch_id), changes_df)
        if buffer and buffer[-1].is_bound and len(buffer) <= TOP_CUSTOMER_COUNT:
            buffer = self._reserve(self._totals_before(batch_id), changes_df)
        self.table.replace(
            create_small_dataframe(
                self.table.spark, [row.asDict() for row in buffer], self.schema
            ),
            batch_id,
        )

    def _reserve(self, previous_df: DataFrame, changes_df: DataFrame) -> list[Row]:
        """Return the top customers whose rank is guaranteed, followed by a boundary row if other customers exist."""
        candidates_df = previous_df.join(
            changes_df, list(self.keys), "left_anti"
        ).unionByName(changes_df)
        ranked = candidates_df.orderBy(*customer_ranking_order(), "is_bound").take(
            self.reserve_size + 1
        )
        for index, row in enumerate(ranked):
            if row.is_bound:
                return ranked[: index + 1]
        return (
            ranked
            if len(ranked) <= self.reserve_size
            else [*ranked[:-1], Row(**ranked[-2].asDict() | {"is_bound": True})]
        )

    def _totals_before(self, batch_id: int) -> DataFrame:
        state_df = (
            self.table.spark.read.format("statestore")
            .option("batchId", batch_id - 1)
            .load(self._checkpoint)
        )
        return state_df.select("key.*", "value.*", lit(False)).toDF(
            "Customer_ID", "Name", "Total_Amount", "is_bound"
        )


class LiveFeed(LiveReport):
    """The latest messages. The previous feed is the only state, and only each batch's latest messages are decoded."""

    keys = MESSAGE_KEY
    schema = f"position int, {ENVELOPE_SCHEMA}, {fields_ddl(FEED_FIELDS)}"

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self._rewrite)

    def _rewrite(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = decode_records(get_latest_rows(batch_df), FEED_FIELDS)
        candidates_df = (
            self.table.read(before=batch_id).unionByName(latest_df).drop("position")
        )
        self.table.replace(get_latest_rows(candidates_df), batch_id)


class LiveOrderStatus(LiveReport):
    """Per status, the number of messages (``Count``) and of orders whose latest message has it (``current_orders``).

    The state store holds each order's latest status. A transition decrements the old status and increments the new
    one, so the counts are never fully recomputed, and only orders whose status changed are written out.
    Orders are hashed into ``groups`` state buckets; past roughly 100 million orders, start a new checkpoint with more.
    """

    keys = ("Order_Status",)
    schema = "Order_Status string, Count bigint, current_orders bigint"
    order_fields = (ORDER_KEY, "Order_Status")

    def __init__(self, spark: SparkSession, path: str, groups: int = NUM_ORDER_BUCKETS):
        super().__init__(spark, path)
        self.groups = groups
        self.changes = Location(f"{path}/orders")

    def current_statuses(self) -> DataFrame:
        """Return the latest status of each order."""
        changes_df = self.changes.read(
            self.table.spark, f"{fields_ddl(self.order_fields)}, batch_id bigint"
        )
        return get_latest_per_key(changes_df, [ORDER_KEY], ["batch_id"]).drop(
            "batch_id"
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        transitions_df = track_status_transitions(
            decode_records(messages, self.order_fields), self.groups
        )
        return transitions_df.writeStream.foreachBatch(self._apply_moves)

    def _apply_moves(self, transitions_df: DataFrame, batch_id: int) -> None:
        with cached(transitions_df):
            combined_df = self.table.read(before=batch_id).unionByName(
                transitions_df.drop(ORDER_KEY)
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("Count", "current_orders")
            )
            self.table.replace(
                combined_df.groupBy("Order_Status").agg(*sum_exprs), batch_id
            )
            changes_df = transitions_df.filter("current_orders > 0").selectExpr(
                *self.order_fields, f"{batch_id}L AS batch_id"
            )
            self.changes.append_once(changes_df, str(batch_id))

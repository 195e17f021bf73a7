"""Sorting, ranking and top-k operators that avoid moving a whole table or skewed group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get

from tillflow.functions.constants import array_literal
from tillflow.operators.joins import lookup_join
from tillflow.runtime import checkpoint
from tillflow.schema import MESSAGE_ORDER

SortOrder = Sequence[Column | str]

# Zero-based row index within a partition, taken from the low 33 bits of monotonically_increasing_id().
PARTITION_ROW_INDEX = f"monotonically_increasing_id() % {2**33}"


def arrival_order(transactions: DataFrame) -> tuple[str, ...]:
    """Return the columns that define arrival order: ``ingest_seq``, or the topic position for streamed rows."""
    for order_cols in (("ingest_seq",), MESSAGE_ORDER):
        if set(order_cols) <= set(transactions.columns):
            return order_cols
    raise ValueError(
        f"The order of arrival takes either ingest_seq or {', '.join(MESSAGE_ORDER)}"
    )


def _with_global_index(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df`` and add a zero-based global row index, ``_place``.

    The sort is range-partitioned and rows are numbered within each partition; only the partition row counts are
    collected, to compute each partition's offset. The sorted rows are checkpointed because range boundaries are
    sampled and would differ on recomputation.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _task", f"{PARTITION_ROW_INDEX} AS _row"
        )
    )
    row_counts = (
        dict(sorted_df.groupBy("_task").count().collect())
        if sorted_df.rdd.getNumPartitions() > 1
        else {}
    )
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    global_index = get(array_literal(list(offsets), "array<bigint>"), "_task") + col(
        "_row"
    )
    return sorted_df.withColumn("_place", global_index).drop("_task", "_row")


def rank_rows(
    df: DataFrame, order_by: SortOrder, rank_col: str = "rank", first: int = 1
) -> DataFrame:
    """Sort a DataFrame of any size and number its rows from ``first``. ``order_by`` must not produce ties."""
    return (
        _with_global_index(df, order_by)
        .withColumn(rank_col, expr(f"int(_place + {first})"))
        .drop("_place")
    )


def rank_large_groups(
    df: DataFrame,
    group_col: str,
    order_by: SortOrder,
    rank_col: str = "rank",
    first: int = 1,
) -> DataFrame:
    """Rank like :func:`rank_rows` within each non-null group. Unlike a window, this lets a group span partitions."""
    indexed_df = _with_global_index(df, [group_col, *order_by])
    offsets_df = checkpoint(
        indexed_df.groupBy(group_col).agg(F.min("_place").alias("_start"))
    )
    ranked_df = lookup_join(indexed_df, offsets_df, [group_col]).withColumn(
        rank_col, expr(f"int(_place - _start + {first})")
    )
    return ranked_df.drop("_place", "_start")


def top_rows(
    df: DataFrame, order_by: SortOrder, count: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, ranked from 1. Each task emits only its local top rows."""
    top_df = (
        df.orderBy(*order_by).limit(count).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.selectExpr(f"int({PARTITION_ROW_INDEX} + 1) AS `{rank_col}`", "*")


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group by ``order_by``, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key."""
    return top_rows_per_group(
        df, key_cols, [desc(name) for name in order_cols], 1, "_newest"
    ).drop("_newest")

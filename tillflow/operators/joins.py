"""Broadcast and salted lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillflow.operators.sketches import frequent_values
from tillflow.runtime import checkpoint, get_parallelism

BROADCAST_LIMIT_SETTING = "spark.tillflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Keys with more than this share of the rows are salted. There can be at most 2,000 such keys.
HOT_KEY_SHARE = 0.001
WORD_BYTES = 8
# Per-row overhead of a broadcast join's hash table.
ROW_OVERHEAD_BYTES = 48


def _variable_size_expr(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length(`{field.name}`)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{WORD_BYTES} * array_size(`{field.name}`)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"octet_length(to_json(`{field.name}`))"
    return "0"


def fits_in_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within ``spark.tillflow.broadcastLimitBytes``."""
    limit_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_size_expr = " + ".join(
        f"{WORD_BYTES}L + coalesce({_variable_size_expr(field)}, 0)"
        for field in table.schema
    )
    return (
        table.selectExpr(
            f"coalesce(sum({ROW_OVERHEAD_BYTES} + {row_size_expr}), 0)"
        ).first()[0]
        <= limit_bytes
    )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``inner`` shuffle join, salting the hot keys of ``rows`` to spread them across tasks.

    A key's salt count scales with the number of partitions it would fill, and only hot keys are replicated in
    ``table``. Salts are derived from row values, so they are stable across task retries; select the columns
    you need first.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    key_hash = xxhash64(*on)
    # Checkpoint the estimates so that both sides of the join see the same values.
    hot_keys_df = checkpoint(
        frequent_values(rows, key_hash, HOT_KEY_SHARE).selectExpr(
            "value AS _key",
            f"int(ceil(2 * {num_partitions} * (estimated_rows / total_rows))) AS _salts",
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_key", "_salts")

    # Include the partition ID in the hash; otherwise identical rows would all get the same salt.
    hashable_cols = ", ".join(
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = with_salt(
        rows,
        f"int(pmod(xxhash64(spark_partition_id(), {hashable_cols}), coalesce(_salts, 1)))",
    )
    replicated_df = with_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    fits: bool | None = None,
) -> DataFrame:
    """Run a ``left`` or ``inner`` join, broadcasting ``table`` if it is small enough and salting otherwise.

    ``table`` is read twice, so save or checkpoint it first, or pass its :func:`fits_in_broadcast` result as ``fits``.
    """
    if fits_in_broadcast(table) if fits is None else fits:
        return rows.join(broadcast(table), list(on), how)
    if rows.isStreaming:
        raise ValueError(
            "The hot keys of a stream cannot be known ahead; join a large table to each of its batches"
        )
    return salted_join(rows, table, on, how)

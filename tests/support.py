"""Test helpers for building small input DataFrames and comparing results against DuckDB."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import sql
from tillflow.plans.dataset import TABLES
from tillflow.runtime import create_small_dataframe
from tillflow.schema import MESSAGE_SCHEMA, fields_ddl

NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def transactions(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a transactions DataFrame with ``ingest_seq`` assigned in input order. Omitted fields are null."""
    rows = [
        {"ingest_seq": ingest_seq, **record}
        for ingest_seq, record in enumerate(records, 1)
    ]
    return create_small_dataframe(spark, rows, f"ingest_seq bigint, {fields_ddl()}")


def make_messages(
    spark: SparkSession, payloads: Iterable[dict | bytes | None], first_offset: int = 0
) -> DataFrame:
    """Build messages for a single topic partition, one minute apart. Dict payloads are serialized as JSON."""
    rows = [
        {
            "topic_partition": 0,
            "topic_offset": offset,
            "sent_at": NOON + timedelta(minutes=offset),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return create_small_dataframe(spark, rows, MESSAGE_SCHEMA)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(connection, statement: str) -> pa.Table:
    """Run a SQL statement that may reference the library's shared CTEs."""
    return connection.sql(sql.prepend_shared_ctes(statement)).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL on a dataset in DuckDB."""
    return connect_duckdb(data_dir).sql(sql.load(name)).to_arrow_table()


def _sort_key(value):
    if isinstance(value, float):
        return f"{round(value, 5) + 0.0:.11g}"
    return (
        [_sort_key(item) for item in value]
        if isinstance(value, (list, tuple))
        else repr(value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _normalize_table(table: pa.Table) -> tuple[list[str], Sequence[tuple]]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    column_types = [
        "list" if pa.types.is_list(column.type) else str(column.type)
        for column in columns
    ]
    return column_types, sorted(
        zip(*(column.to_pylist() for column in columns)), key=_sort_key
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    (actual_types, actual_rows), (expected_types, expected_rows) = _normalize_table(
        actual.toArrow()
    ), _normalize_table(expected)
    assert actual_types == expected_types
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left} != {right}"

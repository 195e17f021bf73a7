"""Test reading and writing exports, topics, stores and keyed tables."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    NOON,
    assert_same_rows,
    run_reference_query,
    transactions,
    collect_tuples,
)
from tillflow.operators import sales
from tillflow.operators.messages import decode_records
from tillflow.plans.dataset import Dataset
from tillflow.plans.tables import publish_transactions
from tillflow.runtime import (
    new_folder,
    run_concurrently,
    get_shared_folder,
    create_small_dataframe,
)
from tillflow.schema import MESSAGE_KEY, RECORD_FIELDS
from tillflow.sources import files, location, topic
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.location import Location
from tillflow.sources.store import read_store


@pytest.fixture
def export_files(awkward_dir, tmp_path) -> Location:
    """Write the export lines to two CSV files with headers, one with a byte order mark and CRLF line endings."""
    lines = pq.read_table(f"{awkward_dir}/retail_csv_lines.parquet")[
        "csv_line"
    ].to_pylist()
    folder = tmp_path / "exports"
    header = ",".join(RECORD_FIELDS)
    folder.mkdir()
    (folder / "a.csv").write_bytes("\n".join([header, *lines[::2]]).encode())
    (folder / "b.csv").write_bytes(
        "\r\n".join([header, *lines[1::2], ""]).encode("utf-8-sig")
    )
    return Location(str(folder), "csv")


def test_interrupted_append_resumes_idempotently(spark, tmp_path, monkeypatch):
    table = Location(str(tmp_path))
    df = spark.range(10, numPartitions=3)
    with monkeypatch.context() as patch:
        patch.setattr(files, "move_parts", lambda *_: None)
        table.append_once(df, "first")
    part_file = next(tmp_path.glob("_deliveries/first/part-*"))
    part_file.rename(tmp_path / part_file.name)
    for _ in range(2):
        table.append_once(df, "first")
        assert_same_rows(table.read(spark), df)


@pytest.mark.parametrize("folder", ["_spark_metadata", "sale_month=2024-01"])
def test_append_rejects_streaming_sink_and_partitioned_tables(spark, tmp_path, folder):
    (tmp_path / folder).mkdir()
    with pytest.raises(ValueError, match="plain folder"):
        Location(str(tmp_path)).open_for_appending(spark)


def test_published_payloads_match_exported_records(spark, data_dir):
    published_df = publish_transactions(spark, data_dir)
    expected = run_reference_query("csv_load", data_dir)
    payloads = [
        json.loads(row.payload) for row in published_df.select("payload").collect()
    ]
    assert sorted(payloads, key=repr) == sorted(expected.to_pylist(), key=repr)
    assert_same_rows(
        published_df.drop("payload"), expected.select(published_df.columns[1:])
    )


def test_republishing_appends_with_new_offsets(spark, tmp_path):
    sink = Location(str(tmp_path / "topic"))
    df = transactions(spark, [{"Age": 1}] * 20).drop("ingest_seq")
    topic.publish(df, sink)
    topic.publish(df, sink)
    assert len(set(collect_tuples(topic.read_topic(spark, sink), *MESSAGE_KEY))) == 40


def test_kafka_starting_offsets_default_to_earliest():
    def get_read_options(**options):
        return topic.with_kafka_read_options(
            Location(format="kafka", options=options)
        ).options

    assert get_read_options(topic="sales") == {
        "subscribe": "sales",
        "startingOffsets": "earliest",
    }
    assert get_read_options(
        topic="sales", subscribePattern="s.*", startingOffsets="latest"
    ) == {
        "subscribePattern": "s.*",
        "startingOffsets": "latest",
    }


def test_records_round_trip_through_kafka_connector_schema(spark):
    df = transactions(spark, [{"Name": "é", "Age": 3}]).drop("ingest_seq")
    encoded_df = topic.to_kafka(df)
    assert encoded_df.dtypes == [("value", "binary")]
    message = {
        "value": encoded_df.first().value,
        "partition": 2,
        "offset": 9,
        "timestamp": NOON,
    }
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    decoded_df = decode_records(
        topic.from_kafka(create_small_dataframe(spark, [message], schema))
    )
    assert collect_tuples(decoded_df, *MESSAGE_KEY, *RECORD_FIELDS) == [
        (2, 9, *collect_tuples(df)[0])
    ]


def test_location_repr_omits_options():
    # The password is made up for the test.
    assert "hunter2" not in repr(
        Location(format="jdbc", options={"password": "hunter2"})
    )


@pytest.mark.parametrize("source", ["orc", "json"])
def test_store_supports_other_file_formats(spark, awkward_dir, tmp_path, source):
    store = Location(str(tmp_path), source)
    store.replace(Dataset(spark, awkward_dir).transactions())
    assert_same_rows(
        sales.daily_sales(read_store(spark, store)),
        run_reference_query("daily_sales", awkward_dir),
    )


def test_documents_with_missing_or_mistyped_fields_are_conformed_to_schema(
    spark, tmp_path
):
    (tmp_path / "documents.json").write_text(
        '{"Total_Amount": "1.5", "Age": 3}\n{"Total_Amount": "free", "Name": 7}'
    )
    df = read_store(spark, Location(str(tmp_path), "json"))
    assert collect_tuples(df, "Total_Amount", "Age", "Name", "Date") == [
        (1.5, 3.0, None, None),
        (None, None, "7", None),
    ]


def test_read_store_allows_empty_directory_but_raises_on_missing_path(spark, tmp_path):
    assert (
        sales.latest_transactions(read_store(spark, Location(str(tmp_path)))).count()
        == 0
    )
    with pytest.raises(AnalysisException):
        read_store(spark, Location(str(tmp_path / "missing")))


@pytest.mark.parametrize(("row_group_size", "shuffled"), [(10_000, True), (10, False)])
def test_only_tables_with_too_few_row_groups_are_repartitioned(
    spark, tmp_path, monkeypatch, row_group_size, shuffled
):
    monkeypatch.setattr(location, "SPREAD_BYTES_PER_TASK", 1)
    monkeypatch.setattr(location, "SPREAD_GAIN", 1)
    pq.write_table(
        pa.table({"id": range(10_000)}),
        tmp_path / "only.parquet",
        row_group_size=row_group_size,
    )
    (tmp_path / "_SUCCESS").touch()
    table = Location(str(tmp_path))
    df = table.read(spark)
    assert (table.spread(df, "id") is not df) == shuffled


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), ["key"], "key string, value int", max_change_sets=2
    )


def upsert(table: KeyedTable, version: int, **values) -> None:
    rows = [{"key": key, "value": value} for key, value in values.items()]
    table.upsert(create_small_dataframe(table.spark, rows, table.schema), version)


def test_keyed_table_supports_upserts_and_time_travel(keyed):
    snapshots = [{}]
    for version, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": None, "c": 3}, {"b": 4}, {}, {"c": 5}]
    ):
        upsert(keyed, version, **changes)
        snapshots.append(snapshots[-1] | changes)
    assert [
        dict(collect_tuples(keyed.read(before=version))) for version in range(7)
    ] == snapshots
    assert [folder.rsplit("/", 1)[1] for folder in keyed.superseded_folders()] == [
        "full_0",
        "changes_1",
        "changes_2",
    ]


def test_large_table_is_rewritten_only_when_changes_reach_threshold(
    spark, keyed, tmp_path
):
    full_load, bulk_update = (
        {f"k{i}": size for i in range(size)} for size in (100, 30)
    )
    snapshots = [{}]
    for version, changes in enumerate(
        [full_load, {"k1": 1}, {"new": 2}, {"k1": None}, {"k2": 4}, {}, bulk_update, {}]
    ):
        for _ in range(2 if version == 3 else 1):
            upsert(keyed, version, **changes)
        snapshots.append(snapshots[-1] | changes)
    reader = KeyedTable(spark, keyed.path, keyed.keys, keyed.schema)
    assert [
        dict(collect_tuples(reader.read(before=version))) for version in range(4, 9)
    ] == snapshots[4:]
    assert sorted(folder.name for folder in tmp_path.glob("f*")) == [
        "folded_3",
        "folded_5",
        "full_0",
        "full_7",
    ]
    superseded = [folder.rsplit("/", 1)[1] for folder in reader.superseded_folders()]
    assert superseded == ["changes_1", "changes_2", "folded_3", "changes_4"]


def test_uncommitted_write_is_invisible_and_can_be_retried(keyed, tmp_path):
    upsert(keyed, 0, a=1)
    upsert(keyed, 1, a=2, b=2)
    (tmp_path / "changes_1" / "_SUCCESS").unlink()
    assert (keyed.version(), collect_tuples(keyed.read())) == (0, [("a", 1)])
    upsert(keyed, 1, a=3)
    assert collect_tuples(keyed.read()) == [("a", 3)]


def test_writer_caches_version_listing(keyed, monkeypatch):
    upsert(keyed, 0, a=0)
    monkeypatch.delattr(files, "numbered_folders")
    for version in range(1, 11):
        upsert(keyed, version, b=version)
    assert dict(collect_tuples(keyed.read())) == {"a": 0, "b": 10}


def test_keyed_table_rejects_upsert_with_older_version(keyed):
    upsert(keyed, 5, a=1)
    with pytest.raises(ValueError, match="cannot go back"):
        upsert(keyed, 0, a=2)


def test_intermediate_results_use_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_folder(spark, "example")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])

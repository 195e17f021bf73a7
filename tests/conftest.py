"""Shared fixtures for the Spark session and the query test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.support import connect_duckdb
from tillflow.plans import get_named_queries
from tillflow.runtime import checkpoint
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to the generated retail dataset: about 10,000 transactions with realistic data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def shop(shop_dir):
    """Return a DuckDB connection to the generated retail tables."""
    return connect_duckdb(shop_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a dataset of a few hundred rows dominated by edge-case values, ties and one hot key."""
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


def _get_query_and_dataset(test) -> tuple[str, str]:
    """Return a test's query name (from its ``query`` mark or ``name`` parameter) and dataset fixture name."""
    params = test.callspec.params if hasattr(test, "callspec") else {}
    mark = test.get_closest_marker("query")
    dataset = (
        "empty_dir"
        if "empty_dir" in test.fixturenames
        else params.get("data_dir", "shop_dir")
    )
    return mark.args[0] if mark else params["name"], dataset


@pytest.fixture(scope="module")
def finished_runs(request, spark) -> dict:
    """Run the queries for a module's selected tests concurrently, since they mostly wait on inputs this small."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]

    def run_query(name: str, dataset_dir: str):
        return checkpoint(get_named_queries()[name](spark, dataset_dir))

    with ThreadPoolExecutor(6) as pool:
        return {
            (name, dataset): pool.submit(
                run_query, name, request.getfixturevalue(dataset)
            )
            for name, dataset in dict.fromkeys(map(_get_query_and_dataset, tests))
        }


@pytest.fixture
def result(request, finished_runs):
    """Return the result of the current test's query on its dataset."""
    return finished_runs[_get_query_and_dataset(request.node)].result()


@pytest.fixture
def fetched_columns(spark, monkeypatch) -> set[str]:
    """Track the names of all columns collected to the driver during a test."""
    column_names = set()
    df_class = type(spark.range(0))

    def track_columns(fetch):
        def wrapper(df):
            column_names.update(df.columns)
            return fetch(df)

        return wrapper

    for method in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, method, track_columns(getattr(df_class, method)))
    return column_names


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

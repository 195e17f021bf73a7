"""Tests that query results do not depend on executor-local state."""

import pytest

from tests.support import assert_same_rows, run_reference_query
from tillflow.plans import get_named_queries, sql


def simulate_executor_loss(spark) -> None:
    """Simulate losing all executors by removing cached blocks and unregistering shuffle outputs."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    [
        "product_popularity",
        "merge_current_orders",
        "segment_repeatable",
        "recommend_all_customers",
    ],
)
def test_results_are_unchanged_by_executor_loss_after_each_action(
    spark, awkward_dir, monkeypatch, name
):
    query = get_named_queries()[name]
    expected = (
        run_reference_query(name, awkward_dir)
        if name in sql.names()
        else query(spark, awkward_dir).toArrow()
    )

    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    dataframe_class = type(spark.range(0))
    for action in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_class,
            action,
            with_executor_loss(getattr(dataframe_class, action)),
        )
    assert_same_rows(query(spark, awkward_dir), expected)

"""Named queries that compose operators and jobs into a single run over a directory of tables.

A query is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Any output it writes goes
to a new path in the shared directory, so it never modifies its input or the output of an earlier run.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    features,
    predictions,
    recommendations,
    reports,
    segments,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            tables,
            features,
            segments,
            predictions,
            recommendations,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

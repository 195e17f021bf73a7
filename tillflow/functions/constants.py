"""Embed small fitted values, such as labels and centroids, as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(value: list, data_type: str) -> Column:
    """Build a literal from a possibly nested list. It is sent to the JVM as one JSON string and constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)

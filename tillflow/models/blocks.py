"""Helpers for a block nested-loop join against a table that is too large to broadcast."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from tillflow.runtime import get_parallelism

# Approximate number of rows per hash bucket. A task holds one bucket and one table block at a time.
ROWS_PER_LOT = 50_000


def replicate_per_block(
    rows: DataFrame, n_blocks: int, name: str = "block"
) -> DataFrame:
    """Replicate each row ``n_blocks`` times, adding the zero-based block index as column ``name``."""
    return rows.withColumn(name, explode(sequence(lit(0), lit(n_blocks - 1))))


def cogroup_blocks(
    rows: DataFrame, table: DataFrame, key: Sequence[str], n_keys: int
) -> PandasCogroupedOps:
    """Cogroup ``rows`` and ``table`` by ``block``, hash-bucketing ``rows`` on ``key``, which has ``n_keys`` values."""
    n_buckets = math.ceil(n_keys / ROWS_PER_LOT) or 1
    group_cols = ("lot", "block")
    dfs = rows.withColumn(
        "lot", pmod(F.hash(*key), lit(n_buckets))
    ), replicate_per_block(table, n_buckets, "lot")
    # Groups are small but compute-heavy, so coalescing partitions by size would leave most cores idle.
    left, right = (
        df.repartition(get_parallelism(rows.sparkSession), *group_cols).groupBy(
            *group_cols
        )
        for df in dfs
    )
    return left.cogroup(right)

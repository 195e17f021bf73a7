"""Keeping rows out of training. A row is on the same side in every run and on any cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

# One row in this many is held out to test on.
HOLDOUT_EVERY = 5


def assign_fold(rows: DataFrame, folds: int) -> Column:
    """Each row's fold, counted from 0: by its ``ingest_seq``, or without one by a hash of the whole row."""
    number = (
        col("ingest_seq") if "ingest_seq" in rows.columns else xxhash64(*rows.columns)
    )
    return pmod(number, lit(folds))


def is_held_out(rows: DataFrame) -> Column:
    """Whether a row is for testing."""
    return assign_fold(rows, HOLDOUT_EVERY) == 0


def holdout_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to train on, and the rows to test on."""
    return rows.filter(~is_held_out(rows)), rows.filter(is_held_out(rows))

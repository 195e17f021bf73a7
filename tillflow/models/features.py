"""Feature preparation: numeric fields pass through unchanged, and categorical fields are dictionary-encoded."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from tillflow.models.dictionaries import Dictionaries
from tillflow.operators.cleaning import drop_incomplete, fill_defaults, value_or_default
from tillflow.runtime import checkpoint, new_folder
from tillflow.schema import TEXT_FIELDS
from tillflow.sources.location import Location

# The categorical features used across all models, and the target column.
INPUT_CATEGORIES = (
    "Customer_Segment",
    "Shipping_Method",
    "Income",
    "Gender",
    "Product_Category",
    "Product_Type",
)
LABEL_CATEGORY = "Payment_Method"

# Inputs above this size already have enough partitions and are never repartitioned for fitting.
SMALL_INPUT_ROWS = 2_000_000
FITTING_TASKS, FITTING_ROWS_PER_TASK = 8, 2_000


def get_categorical_features(features: Sequence[str]) -> list[str]:
    """Return the features that need dictionary encoding."""
    return [name for name in features if name in TEXT_FIELDS]


def coordinate_columns(count: int) -> list[str]:
    """Return the names of the columns that hold the numeric feature values."""
    return [f"_x{i}" for i in range(count)]


def feature_vector(count: int) -> Column:
    """Combine the coordinate columns into a Spark ML vector."""
    return array_to_vector(array(*coordinate_columns(count)))


def with_coordinates(
    rows: DataFrame,
    features: Sequence[str],
    dictionaries: Dictionaries,
    fill: bool = True,
) -> DataFrame:
    """Add one double column per feature, with defaults for missing values if ``fill``. Source columns are unchanged."""
    coord_exprs = {}
    for feature, coord_col in zip(features, coordinate_columns(len(features))):
        coord_exprs[coord_col] = value_or_default(feature) if fill else col(feature)
        if feature in TEXT_FIELDS:
            rows = dictionaries.encode(rows, feature, coord_col, coord_exprs[coord_col])
            coord_exprs[coord_col] = expr(f"double({coord_col})")
    return rows.withColumns(coord_exprs)


def repartition_for_fitting(rows: DataFrame, count: int) -> DataFrame:
    """Repartition a small input of ``count`` rows. Spark sizes partitions for one pass, but fitting makes many."""
    num_partitions = math.ceil(count / FITTING_ROWS_PER_TASK)
    return (
        rows.repartition(min(num_partitions, FITTING_TASKS))
        if 0 < count <= SMALL_INPUT_ROWS
        else rows
    )


def materialise_for_fitting(
    rows: DataFrame, count: int, folder: str | None = None
) -> DataFrame:
    """Materialise an input of ``count`` rows so it is not recomputed on each pass of a fit.

    Checkpoints do not support column pruning, so a large input is written as Parquet instead and each pass reads
    only the columns it needs. The table is created under ``folder``, which defaults to the shared folder.
    """
    if count <= SMALL_INPUT_ROWS:
        return checkpoint(rows)
    return Location(new_folder(rows.sparkSession, "examples", folder)).replace(rows)


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` array without imputation, dropping rows with a missing numeric feature.

    The dictionaries are fitted on all rows, and a null category maps to the last index plus 1.
    """
    dictionaries = Dictionaries.fit(rows, get_categorical_features(features))
    complete_rows = drop_incomplete(
        rows, [name for name in features if name not in TEXT_FIELDS]
    )
    coord_cols = coordinate_columns(len(features))
    encoded = with_coordinates(complete_rows, features, dictionaries, fill=False)
    return encoded.withColumn("features", array(*coord_cols)).drop(*coord_cols)


def fit_model_dictionaries(
    transactions: DataFrame,
    columns: Sequence[str] = (*INPUT_CATEGORIES, LABEL_CATEGORY),
) -> Dictionaries:
    """Fit the models' dictionaries, treating missing features as ``Unknown`` and ignoring missing target labels."""
    return Dictionaries.fit(fill_defaults(transactions.select(*columns)), columns)

"""Missing-value handling: normalising to null, imputing defaults and dropping incomplete rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, when

from tillflow.functions.numbers import finite_or_null

UNKNOWN = "Unknown"

# Default values for imputing missing model inputs.
DEFAULTS = {
    "Age": 0.0,
    "Total_Purchases": 0.0,
    "Ratings": 0.0,
    "Total_Amount": 0.0,
    "Gender": UNKNOWN,
    "Income": UNKNOWN,
    "Product_Category": UNKNOWN,
    "Product_Brand": UNKNOWN,
    "Product_Type": UNKNOWN,
    "Shipping_Method": UNKNOWN,
    "Customer_Segment": UNKNOWN,
}

# Numeric columns required by each model.
REQUIRED_NUMBERS = {
    "segments": ("Total_Amount", "Age"),
    "revenue": ("Age", "Total_Purchases", "Ratings"),
    "recommender": ("Ratings",),
}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def value_or_default(column: str) -> Column:
    """Return a model input column with missing values replaced by its default. Empty strings are preserved."""
    default = DEFAULTS[column]
    return coalesce(
        column if default == UNKNOWN else finite_or_null(column), lit(default)
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Impute defaults for every model input column in ``df``. Other columns and the row count are unchanged."""
    return df.withColumns(
        {name: value_or_default(name) for name in df.columns if name in DEFAULTS}
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of ``required_cols``, to avoid training on imputed zeros."""
    return nullify_non_finite(df).dropna(subset=list(required_cols))


def explode_training_sets(
    df: DataFrame, required_cols: Mapping[str, Sequence[str]] = REQUIRED_NUMBERS
) -> DataFrame:
    """Explode each row into one row per ``training_set`` whose required columns are populated, in a single scan."""
    training_sets = array(
        *(when(_all_not_null(columns), name) for name, columns in required_cols.items())
    )
    return (
        nullify_non_finite(df)
        .withColumn("training_set", explode(training_sets))
        .dropna(subset="training_set")
    )

"""Numeric expressions for dirty data. Null, NaN and infinite values count as missing and are normalised to null.

The cleaning functions take column names and each build a single SQL expression, because they are applied to many
columns at once and every chained ``Column`` call requires a round trip to the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, isnotnull, when

NUMBER_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"

# Round sums to this many decimals before comparing, so floating-point summation order cannot change a ranking.
RANKING_DECIMALS = 4


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs(`{column}`) < double('inf'), `{column}`, NULL)")


def parse_number(column: str) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null. Surrounding spaces are allowed."""
    parse_expr = f"IF(`{column}` RLIKE r'{NUMBER_PATTERN}', double(`{column}`), NULL)"
    return expr(f"nullif(nullif({parse_expr}, double('inf')), double('-inf'))")


def rounded_desc(column: str) -> Column:
    """Return a descending sort expression for ranking by a rounded monetary amount."""
    return F.round(column, RANKING_DECIMALS).desc()


def format_money(column: str) -> Column:
    """Format an amount like ``1234.50``, removing floating-point error before rounding half away from zero."""
    rounded_amount = F.round(F.round(column, RANKING_DECIMALS), 2)
    return when(isnotnull(column), format_string("%.2f", rounded_amount))

"""Date and time expressions that are independent of the session time zone and time parser policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

# Records use month/day/year and requests use year-month-day; leading zeros are optional in both.
SALE_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"
DATE_BOUND_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_sale_date(text: Column) -> Column:
    """Parse a month/day/year string. Return null for whitespace padding, invalid dates or other formats."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_date = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return when(text.rlike(SALE_DATE_PATTERN), iso_date.try_cast("date"))


def parse_date_bound(text: Column) -> Column:
    """Parse a year-month-day string. Return null for whitespace padding, invalid dates or other formats."""
    return when(text.rlike(DATE_BOUND_PATTERN), text.try_cast("date"))


def get_sale_date_column_name(transactions: DataFrame) -> str:
    """Return ``sale_date`` if that column exists with a date type, otherwise ``Date``."""
    return "sale_date" if ("sale_date", "date") in transactions.dtypes else "Date"


def get_sale_date(transactions: DataFrame) -> Column:
    """Return each row's sale date, or null if it is missing or invalid."""
    column = get_sale_date_column_name(transactions)
    return col(column) if column == "sale_date" else parse_sale_date(col(column))


def format_year_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(date.cast("string"), 1, 7)


def truncate_to_utc_hour(column: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(column) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def to_utc_date(column: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )

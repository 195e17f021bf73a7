"""Schemas for transaction records and related tables."""

from collections.abc import Sequence

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Transaction record fields in CSV column order, followed by the numeric subset.
RECORD_FIELDS = (
    "Transaction_ID",
    "Customer_ID",
    "Name",
    "Email",
    "Phone",
    "Address",
    "City",
    "State",
    "Zipcode",
    "Country",
    "Age",
    "Gender",
    "Income",
    "Customer_Segment",
    "Date",
    "Year",
    "Month",
    "Time",
    "Total_Purchases",
    "Amount",
    "Total_Amount",
    "Product_Category",
    "Product_Brand",
    "Product_Type",
    "Feedback",
    "Shipping_Method",
    "Payment_Method",
    "Order_Status",
    "Ratings",
    "products",
)
NUMERIC_FIELDS = (
    "Transaction_ID",
    "Customer_ID",
    "Phone",
    "Zipcode",
    "Age",
    "Year",
    "Total_Purchases",
    "Amount",
    "Total_Amount",
    "Ratings",
)
TEXT_FIELDS = tuple(name for name in RECORD_FIELDS if name not in NUMERIC_FIELDS)

RECORD_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in NUMERIC_FIELDS else StringType())
        for name in RECORD_FIELDS
    ]
)
STORE_SCHEMA = StructType(
    [StructField("ingest_seq", LongType()), *RECORD_SCHEMA.fields]
)

# Partition and offset uniquely identify a message. Messages are ordered by producer timestamp, then by that key.
MESSAGE_KEY = ("topic_partition", "topic_offset")
MESSAGE_ORDER = ("sent_at", *MESSAGE_KEY)
ENVELOPE_SCHEMA = "topic_partition int, topic_offset bigint, sent_at timestamp"
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, payload binary"

EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, csv_line string"
REPORT_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, route string, "
    "start_text string, end_text string, category string"
)
RECOMMEND_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, customer_text string"
)


def fields_ddl(fields: Sequence[str] = RECORD_FIELDS) -> str:
    """Return a DDL schema string (``name type, ...``) for the given record fields."""
    return ", ".join(
        f"{name} {RECORD_SCHEMA[name].dataType.simpleString()}" for name in fields
    )

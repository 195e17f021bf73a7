"""Data quality: rule validation, missing value profiling, deduplication and export-to-store reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from tillflow.functions.dates import get_sale_date
from tillflow.functions.numbers import finite_or_null
from tillflow.operators.cleaning import nullify_non_finite
from tillflow.operators.messages import is_blank_record
from tillflow.operators.ranking import arrival_order
from tillflow.runtime import create_small_dataframe
from tillflow.schema import NUMERIC_FIELDS, RECORD_FIELDS, TEXT_FIELDS

# Maps each rule to its violation condition. Missing numbers are null, and `day` is the sale date.
RULES = {
    "no_customer": "Customer_ID IS NULL OR Name IS NULL",
    "no_day": "day IS NULL",
    "no_amount": "Total_Amount IS NULL",
    "no_product": "Product_Type IS NULL",
    "no_status": "Order_Status IS NULL",
    "total_mismatch": "abs(Total_Amount - Total_Purchases * Amount) > 0.01",
    "year_mismatch": "Year != year(day)",
    "rating_range": "Ratings < 1 OR Ratings > 5",
}


def find_rule_violations(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and violated ``rule``, flagging invalid values and data the reports skip."""
    cleaned_df = nullify_non_finite(transactions).withColumn(
        "day", get_sale_date(transactions)
    )
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    results_df = cleaned_df.selectExpr(
        *arrival_order(cleaned_df), f"explode(array({rule_exprs})) AS rule"
    )
    return results_df.filter("rule IS NOT NULL")


def _profile_values(
    transactions: DataFrame, fields: tuple[str, ...], invalid_expr: str, state: str
) -> DataFrame:
    """Count rows per field and distinct value, labeling values that match ``invalid_expr`` with ``state``."""
    values_df = transactions.selectExpr(
        f"posexplode(array({', '.join(fields)})) AS (place, value)"
    )
    field_literals = ", ".join(f"'{name}'" for name in fields)
    return (
        values_df.groupBy("place", "value")
        .count()
        .selectExpr(
            f"array({field_literals})[place] AS field",
            f"CASE WHEN value IS NULL THEN 'null' WHEN {invalid_expr} THEN '{state}' ELSE 'present' END AS state",
            "count",
        )
    )


def missing_value_profile(transactions: DataFrame) -> DataFrame:
    """Count the null, non-finite, empty, present and distinct values of each record field."""
    numeric_df = _profile_values(
        transactions, NUMERIC_FIELDS, "abs(value) >= double('inf')", "non_finite"
    )
    text_df = _profile_values(transactions, TEXT_FIELDS, "value = ''", "empty")
    all_fields_df = create_small_dataframe(
        transactions.sparkSession,
        [{"field": name} for name in RECORD_FIELDS],
        "field string",
    )
    profile_df = numeric_df.unionByName(text_df).unionByName(
        all_fields_df, allowMissingColumns=True
    )
    return profile_df.groupBy("field").agg(
        *(
            expr(f"sum(IF(state = '{state}', count, 0)) AS {state}_rows")
            for state in ("null", "non_finite", "empty", "present")
        ),
        expr("count_if(state = 'present') AS distinct_values"),
    )


def deduplicate_records(transactions: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the first to arrive and counting its ``copies``. Blank records are dropped."""
    order_cols = arrival_order(transactions)
    grouped = (
        nullify_non_finite(transactions)
        .filter(~is_blank_record())
        .groupBy(*RECORD_FIELDS)
    )
    copy_count = count("*").alias("copies")
    if len(order_cols) == 1:
        # min() on a scalar column allows hash aggregation, whereas min() on a struct requires a sort.
        return grouped.agg(F.min(*order_cols).alias(*order_cols), copy_count).select(
            *order_cols, "copies", *RECORD_FIELDS
        )
    return grouped.agg(F.min(struct(*order_cols)).alias("first"), copy_count).select(
        "first.*", "copies", *RECORD_FIELDS
    )


def reconcile(
    export_df: DataFrame, topic_df: DataFrame, store_df: DataFrame
) -> DataFrame:
    """Compare each order's record counts across the exports, topic and store, and report mismatches in ``status``."""
    stages = {"file_rows": export_df, "topic_rows": topic_df, "store_rows": store_df}
    combined_df = reduce(
        DataFrame.unionByName,
        (
            df.select(
                finite_or_null("Transaction_ID").alias("Transaction_ID"),
                lit(stage).alias("stage"),
            )
            for stage, df in enumerate(stages.values())
        ),
    )
    counts_df = (
        combined_df.dropna()
        .groupBy("Transaction_ID")
        .agg(
            *(
                expr(f"count_if(stage = {stage}) AS {name}")
                for stage, name in enumerate(stages)
            )
        )
    )
    status = expr("""CASE WHEN file_rows = 0 AND topic_rows = 0 THEN 'store_only'
                WHEN topic_rows = 0 THEN 'not_published'
                WHEN file_rows = 0 THEN 'not_in_file'
                WHEN store_rows = 0 THEN 'not_stored'
                WHEN file_rows != topic_rows OR topic_rows != store_rows THEN 'count_differs'
                ELSE 'ok' END""")
    return counts_df.withColumn("status", status)

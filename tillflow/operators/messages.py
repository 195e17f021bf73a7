"""Encode and decode transaction records as JSON payloads. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    explode,
    expr,
    from_json,
    get_json_object,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillflow.functions.dates import parse_sale_date
from tillflow.operators.cleaning import nullify_non_finite
from tillflow.schema import NUMERIC_FIELDS, RECORD_FIELDS, TEXT_FIELDS, fields_ddl

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "allowSingleQuotes": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Matches up to the next unquoted NaN. Publishers write missing values as NaN, even in text fields.
BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^\s"{}\[\]:,]++|\S'
# Matches from_json's output for a decimal, an overflowing number, an object or an array in a text field.
REFORMATTED_VALUE_PATTERN = r'^(?:-?\d++\.\d++(?:E-?\d++)?\z|"-?Infinity"\z|[{\[])'


def encode_messages(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row, including nulls, to a strict UTF-8 JSON ``payload``. The ``keep`` columns pass through."""
    payload = to_json(struct("*"), JSON_OPTIONS).cast("binary")
    return nullify_non_finite(records).select(*keep, payload.alias("payload"))


def _parse_payloads(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse payloads into ``_text``, ``_record`` (if a single object) and ``_mistyped`` (null if all types match)."""
    text_df = messages.selectExpr(
        "*", "try_validate_utf8(string(payload)) AS _text"
    ).withColumn(
        "_text",
        expr(
            f"IF(contains(_text, 'NaN'), regexp_replace(_text, r'{BARE_NAN_PATTERN}', '$1null'), _text)"
        ),
    )
    # from_json stops after the first value, so wrap the payload in an array between two sentinels to detect trailing
    # content. A payload cannot forge the sentinel, which contains the payload's own hash.
    sentinel = concat(lit('{"_seal": '), xxhash64("payload").cast("string"), lit("}"))
    parsed = from_json(
        concat(
            lit('{"_objects": ['),
            sentinel,
            lit(","),
            "_text",
            lit(","),
            sentinel,
            lit("]}"),
        ),
        f"_objects array<struct<_seal bigint, {fields_ddl(fields)}>>, _mistyped string",
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_mistyped"},
    )
    sentinels_match = " AND ".join(
        f"get(_objects, {index})._seal = xxhash64(payload)" for index in (0, 2)
    )
    record = expr(f"IF({sentinels_match}, _objects[1], NULL)")
    # Unpack through a generator to block predicate pushdown, which would parse the JSON again.
    return text_df.select("*", inline(array(parsed))).withColumn("_record", record)


def _coerce_json_values(json_text: Column) -> Column:
    """Rewrite a JSON object, quoting non-string values in text fields and nulling non-numbers in numeric fields."""

    def append_token(acc: Column, token: Column) -> Column:
        """Append a token to the accumulator, separating top-level keys and values with newlines."""
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        replacement = when((acc["depth"] == 0) | (depth == 0), "").when(
            (depth == 1) & token.isin(":", ","), "\n"
        )
        return struct(
            depth.alias("depth"),
            concat(acc["lines"], replacement.otherwise(token)).alias("lines"),
        )

    def coerce_member(pair: Column) -> Column:
        key = substring_index(pair, "\n", 1)
        value = substring_index(pair, "\n", -1)
        is_text = get_json_object(concat(lit("["), key, lit("]")), "$[0]").isin(
            *TEXT_FIELDS
        )
        quoted = concat(lit('"'), regexp_replace(value, r'["\\]', r"\\$0"), lit('"'))
        as_text = when(value.startswith('"') | (value == "null"), value).otherwise(
            quoted
        )
        return concat(
            key,
            lit(":"),
            when(is_text, as_text).when(value.rlike(r"^-?\d"), value).otherwise("null"),
        )

    initial_state = struct(lit(0).alias("depth"), lit("").alias("lines"))
    lines = aggregate(
        regexp_extract_all(json_text, lit(JSON_TOKEN_PATTERN), 0),
        initial_state,
        append_token,
    )["lines"]
    members = transform(
        regexp_extract_all(lines, lit(r"[^\n]++\n[^\n]++"), 0), coerce_member
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _reparse_record(fields: Sequence[str]) -> Column:
    """Return ``_record``, reparsing the few payloads whose values from_json may have altered.

    from_json skips mistyped or malformed values, so a duplicate key retains its previous value. It also reformats
    numbers in text fields.
    """
    # Most values start with a capital letter, so the comparison short-circuits the regex for them.
    text_cols = (f"_record.{name}" for name in fields if name in TEXT_FIELDS)
    reformat_checks = (
        f"({col} < 'A' OR {col} >= '[') AND {col} RLIKE r'{REFORMATTED_VALUE_PATTERN}'"
        for col in text_cols
    )
    needs_reparse = expr(
        f"_record IS NOT NULL AND ({' OR '.join(['_mistyped IS NOT NULL', *reformat_checks])})"
    )
    reparsed = from_json(
        _coerce_json_values(F.col("_text")),
        f"_seal bigint, {fields_ddl(fields)}",
        JSON_OPTIONS,
    )
    is_well_formed = expr(
        "json_array_length(concat('[', replace(_text, 'Infinity', '1'), ']')) = 1"
    )
    return when(needs_reparse, when(is_well_formed, reparsed)).otherwise(
        F.col("_record")
    )


def _field_expr(name: str) -> str:
    value = f"_exact.{name}"
    return (
        f"IF(abs({value}) < double('inf'), {value}, NULL)"
        if name in NUMERIC_FIELDS
        else value
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Decode each ``payload`` and add its ``fields`` as columns. Malformed payloads never raise an error.

    A numeric field is null unless it holds a finite, unquoted number. A text field is null if absent, null or
    an unquoted NaN; other non-string values become their JSON text without whitespace. An invalid field does not
    affect the others, and duplicate keys resolve to the last value. All fields are null if the payload is not
    a single UTF-8 JSON object.
    """
    parsed_df = _parse_payloads(messages, fields).withColumn(
        "_exact", explode(array(_reparse_record(fields)))
    )
    input_cols = (f"`{name}`" for name in messages.columns)
    return parsed_df.selectExpr(
        *input_cols, *(f"{_field_expr(name)} AS {name}" for name in fields)
    )


def decode_records(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Decode messages for storage, keeping their topic position and ``fields`` and dropping the payload."""
    return decode_messages(messages, fields).drop("payload")


def is_blank_record() -> Column:
    """Return a predicate that is true when all record fields are null, as they are for a malformed payload."""
    return expr(" AND ".join(f"{name} IS NULL" for name in RECORD_FIELDS))


def with_rejection_reason(decoded_df: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check a decoded message fails, or null if it is valid for reporting."""
    reason = (
        when(expr("payload IS NULL OR length(payload) = 0"), "empty")
        .when(is_blank_record(), "unreadable")
        .when(isnull("Transaction_ID"), "no_transaction_id")
        .when(isnull(parse_sale_date(F.col("Date"))), "no_day")
        .when(isnull("Total_Amount"), "no_amount")
    )
    return decoded_df.withColumn("reason", reason)

"""Tests for parsing dates, numbers, JSON payloads and CSV lines. All malformed inputs are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, unix_seconds

from tests.support import get_executed_plan, make_messages, transactions, collect_tuples
from tillflow.functions.dates import (
    parse_date_bound,
    parse_sale_date,
    to_utc_date,
    truncate_to_utc_hour,
)
from tillflow.functions.numbers import format_money, parse_number
from tillflow.operators.messages import decode_records, encode_messages, is_blank_record
from tillflow.runtime import create_small_dataframe
from tillflow.schema import RECORD_FIELDS


def make_single_column_df(spark, values, data_type="string", name="value"):
    return create_small_dataframe(
        spark, [{name: value} for value in values], f"{name} {data_type}"
    )


def make_csv_lines_df(spark, lines):
    return make_single_column_df(spark, lines, name="csv_line")


def assert_expression_results(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(
            collect_tuples(
                make_single_column_df(spark, cases, data_type).select(
                    "value", expression
                )
            )
        )
        == cases
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_sale_date(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid = {
        "9/8/2023": date(2023, 9, 8),
        "09/08/2023": date(2023, 9, 8),
        "2/29/2024": date(2024, 2, 29),
    }
    out_of_range = ["2/29/2023", "13/1/2023", "0/1/2023", "1/1/0000"]
    malformed = [
        "9/8/23",
        "2023-09-08",
        "9/8/2023 10:00",
        " 9/8/2023",
        "9/8/2023\n",
        "9/8/20234",
        "٩/٨/٢٠٢٣",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parse_sale_date(col("value")),
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_parse_date_bound(spark):
    valid = {"2024-03-05": date(2024, 3, 5), "2024-3-5": date(2024, 3, 5)}
    invalid = [
        "2024-02-30",
        "2024-03",
        "2024",
        "2024-03-05T10",
        "2024-03-05 ",
        "24-03-05",
        "3/5/2024",
        "",
        None,
    ]
    assert_expression_results(
        spark, parse_date_bound(col("value")), valid | dict.fromkeys(invalid)
    )


def test_parse_number(spark):
    valid = {
        "7": 7,
        " 7.0 ": 7,
        "7e0": 7,
        "+007": 7,
        "1.25e+02": 125,
        "-.5": -0.5,
        "5.": 5,
    }
    invalid = [
        "12,5",
        "$12.50",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        ".",
        "7\n",
        "7 7",
        "",
        None,
    ]
    assert_expression_results(
        spark, parse_number("value"), valid | dict.fromkeys(invalid)
    )


def test_format_money_rounds_half_away_from_zero(spark):
    cases = {
        1234.5: "1234.50",
        1.005: "1.01",
        1.00499999999: "1.01",
        -2.675: "-2.68",
        -0.001: "0.00",
    }
    assert_expression_results(
        spark,
        format_money("value"),
        cases | {1e15: "1000000000000000.00", None: None},
        "double",
    )


def test_hours_and_dates_use_utc_regardless_of_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamps_df = make_single_column_df(
        spark, [datetime(1969, 12, 31, 23, 45, tzinfo=timezone.utc)], "timestamp"
    )
    result = timestamps_df.select(
        unix_seconds(truncate_to_utc_hour("value")), to_utc_date("value")
    )
    assert collect_tuples(result) == [(-3600, date(1969, 12, 31))]


def decode_payloads(spark, payloads):
    return dict(
        zip(
            payloads,
            collect_tuples(
                decode_records(make_messages(spark, payloads)), "Age", "Name"
            ),
        )
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        b'{"Name": "x", "Age": 1, "extra": {"Age": 2}}': (1, "x"),
        b' {"age": 1, "Name": "x"}\n': (None, "x"),
        b'{"Age": "1.5", "Name": 7}': (None, "7"),
        b'{"Age": [1], "Name": true}': (None, "true"),
        b'{"Age": true, "Name": {"a": [1, 2]}}': (None, '{"a":[1,2]}'),
        b'{"Age": 1e999, "Name": ""}': (None, ""),
        b'{"Age": -Infinity, "Name": null}': (None, None),
        b'{"Phone": "none", "Age": 2.5e1}': (25, None),
    }
    assert decode_payloads(spark, cases) == cases


def test_unquoted_nan_is_null_and_nan_in_string_fields_is_preserved(spark):
    cases = {
        b'{"Age": NaN, "Name": NaN}': (None, None),
        b'{"Age": "NaN", "Name": "NaN"}': (None, "NaN"),
        rb'{"City": NaN, "Name": "\"NaN\"", "Age": 1}': (1, '"NaN"'),
        rb'{"City": "\\", "State":NaN, "Name": "a\": NaN, b"}': (None, 'a": NaN, b'),
        b'{"City": "' + rb"\"N" * 50_000 + b'", "Name": NaN, "Age": 1}': (1, None),
    }
    assert decode_payloads(spark, cases) == cases


def test_duplicate_json_keys_use_last_value(spark):
    cases = {
        b'{"Age": 1, "Age": 2, "Name": "x", "Name": "y"}': (2, "y"),
        b'{"Age": 1, "Age": "2", "Name": "x", "Name": NaN}': (None, None),
        b'{"Age": "1", "Age": 2.5}': (2.5, None),
        b'{"Age": 3, "Age": {"a": 1, "a": 2}, "Name": "{a: b, c}"}': (
            None,
            "{a: b, c}",
        ),
    }
    assert decode_payloads(spark, cases) == cases


def test_non_string_values_in_string_field_preserve_raw_json(spark):
    literals = [
        "5551234567.0",
        "1.50",
        "1e999",
        "-2E-3",
        r'[1.10,{"Name":2.0,"é\n":"\"\\"}]',
    ]
    cases = {
        f'{{"N\\u0061me" : {literal} ,\n"Age": 3}}'.encode(): (3, literal)
        for literal in literals
    }
    assert decode_payloads(spark, cases) == cases
    assert all(
        json.loads(payload)["Name"] == json.loads(text)
        for payload, (_, text) in cases.items()
    )


def test_malformed_payload_decodes_to_all_nulls(spark):
    payload = b'{"Age": 1, "Phone": "x", "extra": {"tags": ["a"]}, "more": [1], "Name": "\\u00e9"}'
    truncated = [payload[:length] for length in range(len(payload))]
    wrapped = [
        b"[" + payload + b"]",
        payload + b" x",
        payload + payload,
        payload + b"," + payload,
    ]
    wrapped += [
        payload + b"]}junk",
        payload + b",{}]}",
        payload + b'], "_objects": [{},' + payload,
    ]
    other_invalid = [
        None,
        b"ping",
        b"null",
        b"7",
        b"{'Age': 1}",
        b'{"Age": 1,}',
        b'{"Age": 1, "Name": "\xff"}',
    ]
    other_invalid += [b'{"Age": 1, "Name": {,}}']
    records = decode_records(make_messages(spark, truncated + wrapped + other_invalid))
    assert records.filter(is_blank_record()).count() == len(
        truncated + wrapped + other_invalid
    )


def test_payload_is_parsed_once_with_multiple_filters(spark):
    records = (
        decode_records(make_messages(spark, [{"Age": 1}]))
        .filter(~is_blank_record())
        .filter("Age > 0")
    )
    assert get_executed_plan(records).count("from_json(StructField(_objects") == 1


def test_messages_encode_as_strict_json_with_all_fields(spark):
    record = {
        "Transaction_ID": 3000000002.0,
        "Name": 'é "😀" \\\n',
        "City": "",
        "Amount": 0.1 + 0.2,
    }
    df = transactions(spark, [{**record, "Age": math.nan, "Year": math.inf}]).drop(
        "ingest_seq"
    )
    expected = dict.fromkeys(RECORD_FIELDS) | record
    assert json.loads(encode_messages(df).first().payload) == expected
    assert decode_records(encode_messages(df)).first().asDict() == expected

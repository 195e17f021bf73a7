"""Generate a small dataset dominated by edge-case values, ties, duplicates and one hot key.

All people, IDs and deliberately corrupted payloads and lines are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NOON
from tillflow.schema import NUMERIC_FIELDS, RECORD_FIELDS

FILES_PER_TABLE = 3
NULL_AND_NON_FINITE_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Unknown",
    "NaN",
    '"NaN"',
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "é",
    "é",
    "ｚ",
    "😀",
]
TYPICAL_VALUES = {
    "Transaction_ID": [3e9] * 30 + [3e9 + offset for offset in range(60)],
    "Customer_ID": [99001.0] * 12
    + [9.0, 10.0, 10.5, 100.0, 2e7, -4.0, *map(float, range(20, 38))],
    "Name": ["Ana", "ana", "Ana ", "Bo"],
    "Age": [-1.0, 0.0, 30.0, 31.0, 130.0],
    "Gender": ["Female", "Male"],
    "Income": ["Low", "High"],
    "Customer_Segment": ["Regular", "Premium"],
    "Date": [
        *(
            "1/5/2024",
            "01/05/2024",
            "2/29/2024",
            "3/5/2024",
            "3/31/2024",
            "4/1/2024",
            "6/30/2024",
            "7/1/2024",
        ),
        *("12/31/2023", "1/1/2024", "1/1/1970", "1/1/0001", "12/31/9999", "10/10/1582"),
        *(
            "2/30/2024",
            "13/1/2024",
            "1/5/24",
            " 1/5/2024",
            "1/5/2024 ",
            "2024-01-05",
            "1/1/0000",
        ),
    ],
    "Year": [2023.0, 2024.0],
    "Total_Purchases": [-1.0, 0.0, 1.0, 2.0],
    "Amount": [5.0, 10.0],
    "Total_Amount": [-10.0, 0.0, 5.0, 10.0, 20.0, 0.1, 0.2, 1.005, 900.0],
    "Product_Category": ["Home Decor", "Home Decor", "Books"],
    "Product_Type": ["Lamps", "Lamps", "Lamps", "lamps", "Lamps ", "Tea", "Pens"],
    "Shipping_Method": ["Standard", "Express"],
    "Payment_Method": ["Cash", "Card"],
    "Order_Status": ["Pending", "Shipped", "Delivered"],
    "Ratings": [0.0, 1.0, 3.5, 5.0, 6.0],
}
DATE_BOUNDS = [
    *(
        "2024-01-05",
        "2024-1-5",
        "2024-03-31",
        "2024-4-1",
        "2023-12-31",
        "1970-01-01",
        "0001-01-01",
    ),
    *(
        "9999-12-31",
        "2024-06-30",
        None,
        "",
        "2024-02-30",
        "1/5/2024",
        " 2024-01-05",
        "2024-01",
    ),
]
NUMERIC_CSV_VALUES = [
    "7",
    " 7.0 ",
    "+7e0",
    ".5",
    "5.",
    "12,5",
    "$12.50",
    "NaN",
    "inf",
    "1d",
    "0x10",
    "1e999",
    " ",
]
RAW_CUSTOMER_IDS = [
    "99001",
    "99001",
    "99001.0",
    " 10 ",
    "009",
    "2e7",
    "77",
    "C-10",
    "10,5",
    "NaN",
    "",
    None,
]

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
RECORD_COLUMNS = {
    name: pa.float64() if name in NUMERIC_FIELDS else pa.string()
    for name in RECORD_FIELDS
}
REQUEST_COLUMNS = {"request_id": pa.int64(), "requested_at": UTC_TIMESTAMP}
TABLE_COLUMNS = {
    "retail_transactions": {"ingest_seq": pa.int64(), **RECORD_COLUMNS},
    "retail_messages": {
        "topic_offset": pa.int64(),
        "topic_partition": pa.int32(),
        "sent_at": UTC_TIMESTAMP,
        "payload": pa.binary(),
    },
    "retail_csv_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "csv_line": pa.string(),
    },
    "report_requests": {
        **REQUEST_COLUMNS,
        **dict.fromkeys(["route", "start_text", "end_text", "category"], pa.string()),
    },
    "recommend_requests": {**REQUEST_COLUMNS, "customer_text": pa.string()},
}


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    def sample_value(field: str):
        edge_cases, defaults = (
            (NULL_AND_NON_FINITE_NUMBERS, [1.0])
            if field in NUMERIC_FIELDS
            else (EDGE_CASE_TEXTS, ["x"])
        )
        return rng.choice(
            edge_cases if rng.random() < 0.2 else TYPICAL_VALUES.get(field, defaults)
        )

    base_records = [
        {field: sample_value(field) for field in RECORD_FIELDS} for _ in range(count)
    ]
    return rng.choices([*base_records, *[dict.fromkeys(RECORD_FIELDS)] * 5], k=count)


def _generate_payload(rng: random.Random, record: dict) -> bytes | None:
    message = {
        field: math.nan if value is None else value for field, value in record.items()
    }
    payload = json.dumps(message).encode()
    if rng.random() < 0.8:
        return payload
    mistyped = {
        **message,
        "Total_Amount": "5.0",
        "Age": [1],
        "Name": 7,
        "Income": None,
        "extra": {"Age": 1},
    }
    malformed = [
        None,
        b"",
        b"{}",
        b"ping",
        b"\x00\xff\xfe",
        payload[: len(payload) // 2],
        b"[" + payload + b"]",
        payload + b"x",
    ]
    return rng.choice(
        [*malformed, *[json.dumps(mistyped, ensure_ascii=False).encode()] * 4]
    )


def _generate_csv_line(rng: random.Random, record: dict) -> str:
    cells = [
        "" if value in NULL_AND_NON_FINITE_NUMBERS else str(value)
        for value in record.values()
    ]
    if rng.random() < 0.3:
        cells[RECORD_FIELDS.index(rng.choice(NUMERIC_FIELDS))] = rng.choice(
            NUMERIC_CSV_VALUES
        )
    cells = rng.choice(
        [
            *[cells] * 20,
            cells[:12],
            cells[:29],
            [*cells, ""],
            [*cells, "a,b"],
            [],
            RECORD_FIELDS,
        ]
    )
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if rng.random() < 0.1 else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(cells)
    return buffer.getvalue()


def write_dataset(output_dir: Path, rows: int = 400) -> str:
    """Write each table as a directory of Parquet files and return the dataset path."""
    rng = random.Random(7)
    records = _generate_records(rng, 2 * rows)
    stored_records = records[:rows]
    incoming_records = records[rows // 2 : rows + rows // 2]
    routes = ["historical_sales", "product_popularity"]
    categories = [None, "", "Lamps", "LAMPS", "Books", " "]
    report_requests = [
        (
            request_id,
            NOON,
            rng.choice(routes),
            *rng.choices(DATE_BOUNDS, k=2),
            rng.choice(categories),
        )
        for request_id in range(rows // 2)
    ]
    recommend_requests = [
        (request_id, NOON, rng.choice(RAW_CUSTOMER_IDS))
        for request_id in range(rows // 8)
    ]
    tables = {
        "retail_transactions": [
            (2**55 + 7 * i, *record.values()) for i, record in enumerate(stored_records)
        ],
        "retail_messages": [
            (
                100 + i // 3,
                i % 3,
                NOON + timedelta(minutes=20 * rng.randrange(60)),
                _generate_payload(rng, record),
            )
            for i, record in enumerate(incoming_records)
        ],
        "retail_csv_lines": [
            (i, "export.csv", _generate_csv_line(rng, record))
            for i, record in enumerate(incoming_records)
        ],
        "report_requests": report_requests + report_requests[:5] * 10,
        "recommend_requests": recommend_requests + recommend_requests[:3] * 10,
    }
    for name, table_rows in tables.items():
        schema = pa.schema(TABLE_COLUMNS[name])
        rng.shuffle(table_rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            part_rows = [
                dict(zip(schema.names, row))
                for row in table_rows[part::FILES_PER_TABLE]
            ]
            pq.write_table(
                pa.Table.from_pylist(part_rows, schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)

"""Helpers for building small test corpora, including edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ker lo min dus tra fe gol shi pen ur wat".split()

# Synthetic edge cases: null, blank, a single word, unusual whitespace, non-ASCII scripts and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "no break here \x1c\x85",
    "İß 中文 😀 É",
    "\x00",
    "x" * 5000,
]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    column_names = [column.split()[0].strip("`") for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators use internally."""
    default_names = (
        "key",
        "row",
        "rank",
        "tie",
        "label",
        "draw",
        "_salt",
        "_key",
        "dotted.name",
    )
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in dict.fromkeys((*default_names, *names))),
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]

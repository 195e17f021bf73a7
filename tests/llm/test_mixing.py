"""Test Poisson resampling against a reference inverse CDF, and check the resulting source proportions."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.support import get_executed_plan, collect_tuples
from tillflow.llm import mixing
from tillflow.llm.tables import deterministic_uniform
from tillflow.operators.joins import BROADCAST_LIMIT_SETTING

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def inverse_poisson_cdf(probability: float, rate: float) -> int:
    copies, cdf = -1, 0.0
    while cdf <= probability:
        copies += 1
        cdf += math.exp(copies * math.log(rate) - rate - math.lgamma(copies + 1))
    return copies


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_copy_counts_match_inverse_poisson_cdf(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rates = {"rare": 0.05, "even": 1.0, None: 7.5, "tiny": 3000.0}
    sources = [*["rare", "even", None] * 100, "tiny", "tiny", "unrated"]
    docs = make_df(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    mixed_df = mixing.resample_documents(
        docs, make_df(spark, rates.items(), "source string, rate double"), seed=5
    )
    draws = collect_tuples(
        docs.select(
            "doc_id",
            "source",
            deterministic_uniform(xxhash64(lit(5), "doc_id", "text")),
        )
    )
    assert sorted(collect_tuples(mixed_df, "doc_id", "copy_number")) == [
        (doc_id, copy)
        for doc_id, source, draw in draws[:-1]
        for copy in range(inverse_poisson_cdf(draw, rates[source]))
    ]


def test_mix_matches_target_weights_with_deterministic_order(spark):
    text_source_pairs = [
        ("z", None),
        *[("x" * 9, "hot")] * 9,
        ("y" * 99, "long"),
        *[("x" * 9, "hot")] * 9,
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(text_source_pairs * 1000)]
    docs = make_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    weights = {"hot": 5, "long": 4.5, None: 0.5, "absent": 7}
    mixed_df = mixing.mix_sources(docs, weights, epochs=2.0)
    assert not any(
        node in get_executed_plan(mixed_df)
        for node in ("Python", "Pandas", "InArrow", "SinglePartition")
    )
    result = mixed_df.collect()
    source_sizes = Counter()
    for row in result:
        source_sizes[row.source] += len(row.text) + 1
    total = 2 * sum(len(text) + 1 for _, text, _ in rows)
    assert source_sizes == pytest.approx(
        {"hot": 0.5 * total, "long": 0.45 * total, None: 0.05 * total}, rel=0.06
    )
    assert [row.shuffle_key for row in result] == sorted(
        row.shuffle_key for row in result
    )
    assert len({row.source for row in result[:200]}) == 3
    assert (
        mixing.mix_sources(docs.repartition(7), weights, epochs=2.0).collect() == result
    )


def test_default_weight_is_square_root_of_source_size(spark):
    docs = make_df(
        spark,
        [(1, "x" * 89, "large"), (2, "x" * 8, "small"), (3, None, "small")],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    assert sorted(collect_tuples(mixing.compute_repetition_rates(docs))) == [
        ("large", 90, pytest.approx(0.75), pytest.approx(75 / 90)),
        ("small", 10, pytest.approx(0.25), pytest.approx(2.5)),
    ]


def test_resamples_edge_case_and_duplicate_rows_with_all_columns(spark):
    rows = [
        *((None, text, None) for text in EDGE_CASE_TEXTS),
        (1, "twice", None),
        (1, "twice", None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        "copies",
        "rate",
        "origin",
        "Copy_Number",
    )
    mixed_df = mixing.mix_sources(docs, epochs=30.0)
    assert mixed_df.columns == [*docs.columns[:-1], "copy_number", "shuffle_key"]
    row_counts = Counter(collect_tuples(mixed_df, "text", "copies", "copy_number"))
    assert {(text, extra) for text, extra, _ in row_counts} == {
        (text, "extra") for _, text, _ in rows
    }
    assert all(
        count == 1 + (text == "twice") for (text, _, _), count in row_counts.items()
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    docs = make_df(spark, [(1, "text", "web")], DOCUMENT_WITH_SOURCE_SCHEMA)
    assert (
        mixing.mix_sources(make_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)).collect()
        == []
    )
    assert mixing.mix_sources(docs, {}).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(docs, {"web": -1})

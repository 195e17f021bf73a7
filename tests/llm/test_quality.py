"""Tests for quality metrics against a Python reference, and for filtering held-out prose and synthetic low-quality text."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillflow.llm import quality


def plain_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def count_ngrams(*texts: str) -> Counter:
    return Counter(
        ngram for words in map(words_of, texts) for ngram in (*words, *pairwise(words))
    )


def generate_low_quality_text(seed: int) -> str:
    text = generate_text(seed, 80)
    return (
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
    )[seed % 3]


def test_metrics_match_reference_and_only_heuristics_apply_with_empty_target(spark):
    passage = generate_text("nine", 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n\n \n \na \na\r\na",
        "#*$%&|<> @!",
        "ha " * 9,
        "ha " * 8,
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    texts += [
        f"{passage} {generate_text(2, filler_length)} {passage}"
        for filler_length in (41, 42)
    ] + [passage, passage, generate_text(3, 60_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "assessment", "bucket"
    )
    model = quality.fit_quality_model(make_documents(spark, []), docs)
    actual = collect_by_doc_id(quality.assess_quality(docs, model), "assessment")
    assert [tuple(row) for row in actual] == [
        (*row, not row[-1], 0.0) for row in map(plain_measures, texts)
    ]


def test_log_ratio_matches_smoothed_multinomials_and_threshold_is_inclusive(spark):
    good_text = "a b c a b"
    bad_text = "x x x b"
    test_text = " ".join(f"{word} w{i}" for i, word in enumerate("abxab" * 2))
    target = count_ngrams(good_text)
    corpus = count_ngrams(good_text, bad_text)
    ngrams = count_ngrams(f"a b {test_text}")
    scale = target.total() / corpus.total()
    expected = fmean(
        math.log((target[x] + 5) / (max(corpus[x] - 1, 0) * scale + 5))
        for x in ngrams.elements()
    )
    model = quality.fit_quality_model(
        make_documents(spark, [good_text]), make_documents(spark, [good_text, bad_text])
    )
    docs = make_df(spark, [(None, f"a b {test_text}")] * 2)
    actual = quality.assess_quality(docs, model).first().assessment.log_ratio
    assert actual == pytest.approx(expected)
    assert (
        quality.assess_quality(docs, model, threshold=actual)
        .filter("assessment.kept")
        .count()
        == 2
    )


def test_keeps_held_out_prose_and_rejects_low_quality_text(spark):
    docs = make_documents(
        spark,
        [
            (
                generate_low_quality_text(seed)
                if seed % 7 == 0
                else generate_text(seed, 80)
            )
            for seed in range(1400)
        ],
    )
    model = quality.fit_quality_model(
        docs.filter("doc_id < 500 AND doc_id % 7 > 0"), docs
    )
    assert collect_by_doc_id(
        quality.assess_quality(docs, model), "assessment.kept"
    ) == [seed % 7 > 0 for seed in range(1400)]
    assert quality.assess_quality(make_documents(spark, []), model).collect() == []

"""Tests for substring deduplication against a brute-force reference that tracks every window."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_tuples
from tillflow.llm import recompression, substring_dedup
from tillflow.llm.arrays import splitmix64
from tillflow.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows: list[tuple[int, str | None]], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def generate_adversarial_texts(seed: int, count: int) -> list[str]:
    """Generate worst cases for consistent parsing: runs, periodic text, a two-word vocabulary and shared substrings."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 80).split()]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 5)):
            source_words = rng.choice(texts)
            fragments = (
                source_words[rng.randrange(len(source_words)) :][: rng.randint(17, 45)],
                rng.choices("abc", k=rng.randint(1, 5)) * rng.randint(1, 25),
                rng.choices("ab", [5, 1], k=rng.randint(1, 50)),
                generate_text(rng.random(), rng.randint(1, 30)).split(),
            )
            words += rng.choice(fragments)
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize("window", [1, 2, 5, 20, 50])
def test_identical_windows_get_same_anchor_regardless_of_position(window):
    words = " ".join(generate_adversarial_texts(window, 300)).split()
    hashes = splitmix64(
        np.unique(words, return_inverse=True)[1].astype(np.uint64) + np.uint64(window)
    )
    starts = np.arange(len(words) - window + 1)
    anchors = {}
    for start, anchor_id, position in zip(
        starts, *recompression.find_window_anchors(hashes, starts, window)
    ):
        anchor = anchor_id, position - start
        assert (
            anchors.setdefault(tuple(words[start : start + window]), anchor) == anchor
        )


def test_non_repetitive_text_needs_far_fewer_anchors_than_windows():
    hashes = splitmix64(np.arange(1, 20_001, dtype=np.uint64))
    anchor_ids, _ = recompression.find_window_anchors(
        hashes, np.arange(len(hashes) - 19), 20
    )
    assert len(set(anchor_ids)) < len(anchor_ids) / 5


@pytest.mark.parametrize(
    "window, small_steps", [(20, False), (20, True), (3, True), (1, False)]
)
def test_deduplication_matches_brute_force(spark, monkeypatch, window, small_steps):
    if small_steps:
        monkeypatch.setattr(substring_dedup, "PARSED_WINDOWS", 70)
        monkeypatch.setattr(substring_dedup, "COMBINED_STRETCHES", 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_adversarial_texts(window, 150),
        *[generate_text("copied", 60)] * 70,
        generate_text("copied", 60).upper(),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_words", "start", "repeated"
    )
    assert sorted(
        collect_tuples(remove_repeated_passages(docs, window))
    ) == brute_force_dedup(list(enumerate(texts)), window)


def test_long_text_is_deduplicated_without_truncation(spark):
    long_text = generate_text("long", 150_000)
    rows = [(-5, f"{long_text} {long_text[:400]}"), (2**62, long_text[-400:])]
    assert sorted(
        collect_tuples(remove_repeated_passages(make_df(spark, rows)))
    ) == brute_force_dedup(rows, 20)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1, 30)
    other_text = generate_text(2, 25)
    rows = [(None, text), (4, text), (4, text), (5, text), (5, text), (4, other_text)]
    result = collect_tuples(
        remove_repeated_passages(make_df(spark, rows)), "doc_id", "text"
    )
    assert Counter(result) == Counter(
        [(None, ""), (4, text), (4, text), (5, ""), (5, ""), (4, other_text)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []

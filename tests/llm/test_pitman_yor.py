"""Tests for the Pitman-Yor model against exact seating probabilities and a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillflow.llm import pitman_yor, seating
from tillflow.llm.bigram_grid import Coded, Grid, compress_array, decompress_array
from tillflow.llm.pitman_yor import SamplerConfig, score_documents
from tillflow.llm.tables import ScratchTable

SINGLE_SWEEP_SAMPLER = SamplerConfig(burn_in=0, samples=1)


def extract_bigrams(text: str | None) -> list[tuple[str, str]]:
    return list(pairwise([" ", *words_of(text, lower=True), " "]))


def expected_unigram_metrics(train_texts: list[str | None], text: str | None) -> tuple:
    word_counts = Counter(
        word for train_text in train_texts for _, word in extract_bigrams(train_text)
    )
    tokens = [word for _, word in extract_bigrams(text)]
    total = word_counts.total()
    base_score = sum(
        math.log10((word_counts[word] + 0.1) / (total + 0.1 * (len(word_counts) + 1)))
        for word in tokens
    )
    return (
        len(tokens),
        sum(word in word_counts for word in tokens),
        total,
        pytest.approx(base_score, rel=1e-10),
    )


def generate_markov_text(seed: int, length: int, vocab_size: int = 40) -> str:
    """Generate text in which most words depend on the previous word."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(length):
        word = (
            (7 * word + rng.randint(1, 2)) % vocab_size
            if rng.random() < 0.6
            else int(vocab_size ** rng.random())
        )
        words.append(f"w{word}")
    return " ".join(words)


class Restaurant:
    """Reference Chinese restaurant process that tracks the size of each table."""

    def __init__(
        self, parent: "Restaurant | float", rng: random.Random, discount: float = 0.8
    ):
        self.parent = parent
        self.draw = rng
        self.discount = discount
        self.tables = defaultdict(list)
        self.customers = 0
        self.table_count = 0

    def _weights(self, dish: str) -> list[float]:
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(dish)
        )
        new_table_weight = (1 + self.discount * self.table_count) * parent_prob
        return [*(size - self.discount for size in self.tables[dish]), new_table_weight]

    def probability(self, dish: str) -> float:
        return sum(self._weights(dish)) / (1 + self.customers)

    def move(self, dish: str, delta: int) -> None:
        """Add a customer if ``delta`` is 1, or remove one if it is -1."""
        sizes = [*self.tables[dish], 0]
        table = self.draw.choices(
            range(len(sizes)), self._weights(dish) if delta > 0 else sizes
        )[0]
        sizes[table] += delta
        self.customers += delta
        if sizes[table] == max(delta, 0):
            self.table_count += delta
            if isinstance(self.parent, Restaurant):
                self.parent.move(dish, delta)
        self.tables[dish] = [size for size in sizes if size]


def sequential_gibbs(train_texts: list[str], test_texts: list[str]) -> float:
    train_bigrams, test_bigrams = (
        [pair for text in texts for pair in extract_bigrams(text)]
        for texts in (train_texts, test_texts)
    )
    parent = Restaurant(
        1 / (len({word for _, word in train_bigrams}) + 1), random.Random(0)
    )
    contexts = defaultdict(lambda: Restaurant(parent, parent.draw))
    samples = []
    for sweep in range(30):
        for context, word in train_bigrams:
            if sweep:
                contexts[context].move(word, -1)
            contexts[context].move(word, 1)
        samples.append(
            [contexts[context].probability(word) for context, word in test_bigrams]
        )
    return np.log10(np.mean(samples[10:], axis=0)).sum()


@pytest.mark.parametrize("kind", [np.uint64, np.int64, np.int32, np.float32])
@pytest.mark.parametrize(
    "values", [[], [0, 255], [70_000, 3], [-1, 2**31 - 1], [2**63 - 1]]
)
def test_array_compression_round_trip(kind, values):
    array = np.array(values, np.int64).astype(kind)
    assert decompress_array(compress_array(array)).tolist() == array.tolist()


def test_encoding_sorted_runs_matches_numpy_unique():
    column = np.sort(
        np.random.default_rng(0).integers(500, size=(8, 200), dtype=np.uint64)
    ).ravel()
    assert all(
        map(
            np.array_equal,
            Coded.of(column, in_runs=True),
            np.unique(column, return_inverse=True),
        )
    )


@pytest.mark.parametrize("kind", [np.uint64, np.int64, np.int32])
@pytest.mark.parametrize(
    "values", [[], [7], [5, 0, 5, 3], [2**63 - 1, 2**63 - 2, 1, -(2**63), 0, -1, 1, -2]]
)
def test_encoding_orders_extreme_and_adjacent_values(kind, values):
    column = np.array(values, np.int64).astype(kind)
    assert all(
        map(np.array_equal, Coded.of(column), np.unique(column, return_inverse=True))
    )


def test_stirling_numbers_are_cached_across_draws(monkeypatch):
    calls = []
    original_stirling = seating.log_stirling_numbers
    monkeypatch.setattr(
        seating,
        "log_stirling_numbers",
        lambda *args: calls.append(1) or original_stirling(*args),
    )
    for seed in range(3):
        seating.sample_table_counts(
            np.arange(300), np.ones(300), 0.37, np.random.default_rng(seed)
        )
    assert len(calls) == 1


def test_seating_probabilities_from_stirling_numbers_sum_to_one():
    discount, strength, customers = 0.6, 2.5, 30
    table_weights = np.cumprod([1, *(strength + discount * np.arange(customers))])
    total = (
        np.exp(seating.log_stirling_numbers(discount, customers)[customers])
        @ table_weights
    )
    assert total == pytest.approx(np.prod(strength + np.arange(customers)))


@pytest.mark.parametrize("customers", [2, 7, 256, 257, 2000])
@pytest.mark.parametrize("weight", [0.001, 0.7, 20.0, 300.0, 1e5])
def test_sampled_table_counts_match_exact_conditional_mean(customers, weight):
    table_counts = np.arange(customers + 1)
    log_weights = seating.log_stirling_numbers(0.8, customers)[
        customers
    ] + table_counts * math.log(weight)
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = seating.sample_table_counts(
        np.full(5000, customers), np.full(5000, weight), 0.8, np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(exact_probs @ table_counts, rel=0.04)


def test_held_out_score_matches_sequential_sampler_and_beats_unigram_baseline(spark):
    texts = [generate_markov_text(seed, 50) for seed in range(60)]
    scores = score_documents(
        make_documents(spark, texts),
        col("doc_id") >= 10,
        SamplerConfig(burn_in=2, samples=2),
    )
    model_score, unigram_score = (
        scores.filter("doc_id < 10").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert model_score == pytest.approx(
        sequential_gibbs(texts[10:], texts[:10]), rel=0.01
    )
    assert model_score > 0.85 * unigram_score


def test_counts_are_exact_with_edge_cases_skew_and_limited_fan_out(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(30)),
        "la " * 50_000,
        "MiXed É case",
        "mixed é CASE",
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, "another text"),
        (None, "no id"),
        (None, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "score", "trains", "cell")
    result = score_documents(
        docs, col("doc_id") % 4 > 0, SINGLE_SWEEP_SAMPLER, Grid(3, fan_out=2)
    ).collect()
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 4]
    expected = [
        (doc_id, *expected_unigram_metrics(train_texts, text)) for doc_id, text in rows
    ]
    assert sorted((row[:5] for row in result), key=lambda row: str(row[:3])) == sorted(
        expected, key=lambda x: str(x[:3])
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        and row.score < 0
        for row in result
    )


def test_score_is_exact_when_unique_tokens_make_seating_deterministic(spark):
    result = score_documents(
        make_documents(spark, ["a b", "b c"]), col("doc_id") == 0, SINGLE_SWEEP_SAMPLER
    )
    oov_prob = (1 + 0.8 * 3) / 4 / 4
    unigram_prob = 0.2 / 4 + oov_prob
    bigram_prob = (0.2 + 1.8 * unigram_prob) / 2
    backoff = 1.8 / 2
    expected = [
        3 * math.log10(bigram_prob),
        math.log10(backoff * unigram_prob * backoff * oov_prob * unigram_prob),
    ]
    assert collect_by_doc_id(result, "score") == pytest.approx(expected, rel=1e-6)
    assert bigram_prob + backoff * (2 * unigram_prob + oov_prob) == pytest.approx(1)


def test_sweeps_do_not_rewrite_bigrams_and_only_scores_remain_on_disk(
    spark, monkeypatch
):
    writes = []

    def scratch_table_spy(*args, **kwargs) -> ScratchTable:
        table = ScratchTable(*args, **kwargs)
        files = [Path(urlparse(uri).path) for uri in table.rows.inputFiles()]
        writes.append((files[0], sum(file.stat().st_size for file in files)))
        return table

    monkeypatch.setattr(pitman_yor, "ScratchTable", scratch_table_spy)
    texts = [
        " ".join(f"w{word}" for word in words)
        for words in np.random.default_rng(0).integers(0, 2000, (50, 6000))
    ]
    assert score_documents(
        make_documents(spark, texts), sampler=SamplerConfig(burn_in=1, samples=2)
    ).count() == len(texts)
    files, sizes = zip(*writes)
    assert sum(size > sizes[0] / 2 for size in sizes) == 2
    assert [file for file in files if file.exists()] == [files[-1]]


def test_scores_are_independent_of_sample_batch_size(spark, monkeypatch):
    docs = make_documents(spark, [generate_markov_text(seed, 50) for seed in range(20)])
    sampler = SamplerConfig(burn_in=0, samples=3)
    expected = collect_by_doc_id(score_documents(docs, sampler=sampler), "score")
    monkeypatch.setattr(pitman_yor, "HELD_SAMPLES", 2)
    assert collect_by_doc_id(
        score_documents(docs, sampler=sampler), "score"
    ) == pytest.approx(expected, rel=1e-12)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_documents(
        make_documents(spark, ["a b"]), lit(False), SINGLE_SWEEP_SAMPLER
    )
    assert tuple(untrained_scores.first()) == (0, 3, 0, 0, 0.0, 0.0, 1.0)
    assert (
        score_documents(
            make_documents(spark, []), sampler=SINGLE_SWEEP_SAMPLER
        ).collect()
        == []
    )

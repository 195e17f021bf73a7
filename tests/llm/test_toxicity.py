"""Tests for the label model on simulated votes and the classifier on held-out texts. All toxic text is synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillflow.llm import toxicity
from tillflow.llm.label_model import AGAINST, FOR, UNLABELLED, fit_label_model

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "Moron!", "STUPID", "worthless,", "“scum”"]
SYNTHETIC_INSULTS = [stem + suffix for stem in ("zorv", "quix") for suffix in SYLLABLES]


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 300)).split()
    for _ in range(3 + len(words) // 50 if insults else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.85, 0.8, 0.85, 0.9, 0.7])
    true_labels = rng.random(50_000) < 0.3
    positive_votes = (
        rng.random((len(true_labels), len(accuracies))) < accuracies
    ) == true_labels[:, None]
    votes = np.where(
        np.column_stack([positive_votes, positive_votes[:, -1]]), FOR, AGAINST
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.accuracies == pytest.approx([*accuracies, 0.7], abs=0.02)
    assert model.correlations[5, 6] > 0.5 and model.correlations[0, 1:].max() < 0.01
    # The Bayes-optimal posterior counts the duplicated labelling function only once.
    log_odds = np.log(0.3 / 0.7) + np.where(positive_votes, 1, -1) @ np.log(
        accuracies / (1 - accuracies)
    )
    assert np.abs(model.posterior(votes) - 1 / (1 + np.exp(-log_odds))).mean() < 0.01


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark,
        [
            generate_toxic_text(
                seed, {0: INSULTS, 1: SYNTHETIC_INSULTS}.get(seed % 12, [])
            )
            for seed in range(900)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        *((doc_id, int(doc_id % 12 < 2)) for doc_id in range(240)),
        (None, 1),
        (300, None),
        (0, 1),
        (-1, 1),
    ]
    docs = with_conflicting_columns(
        corpus.union(make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])),
        "toxic",
        "votes",
    )
    return toxicity.fit_toxicity_model(
        docs, make_df(spark, labels, LABEL_SCHEMA), sample_documents=600
    )


def test_classifies_held_out_texts_including_out_of_lexicon_insults(corpus, model):
    is_toxic = [
        score >= toxicity.TOXICITY_THRESHOLD
        for score in collect_by_doc_id(
            toxicity.score_toxicity(corpus, model), "toxicity"
        )
    ]
    assert is_toxic[240:] == [doc_id % 12 < 2 for doc_id in range(240, 900)]


def test_empty_texts_score_lowest_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text("long", 30_000)
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} {' '.join(INSULTS * 3)}"]
        ),
        "toxicity",
    )
    null_score, empty_score, *clean_scores, toxic_score = collect_by_doc_id(
        toxicity.score_toxicity(docs, model), "toxicity"
    )
    assert (
        0 < null_score == empty_score <= min(clean_scores) <= max(clean_scores) < 0.2
        and toxic_score >= toxicity.TOXICITY_THRESHOLD
    )


def test_drop_toxic_preserves_clean_rows_duplicates_and_columns(spark, model):
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                (1, "fine"),
                (1, "fine"),
                (None, None),
                (2, generate_toxic_text(0, INSULTS)),
            ],
        )
    )
    clean_df = toxicity.drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and collect_tuples(clean_df, "doc_id") == [
        (1,),
        (1,),
        (None,),
    ]


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    texts = [
        (
            f"{generate_toxic_text(seed, INSULTS)} snark snark"
            if seed % 5 == 0
            else generate_toxic_text(seed, [])
        )
        for seed in range(300)
    ]
    model = toxicity.fit_toxicity_model(make_documents(spark, texts))
    test_docs = make_documents(
        spark, ["so so so", "snark snark snark", generate_toxic_text(999, INSULTS)]
    )
    neutral_score, learned_score, lexicon_score = collect_by_doc_id(
        toxicity.score_toxicity(test_docs, model), "toxicity"
    )
    assert (
        learned_score > 3 * neutral_score
        and lexicon_score >= toxicity.TOXICITY_THRESHOLD
    )


def test_empty_training_set_falls_back_to_predefined_labelling_functions(spark):
    model = toxicity.fit_toxicity_model(
        make_documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert toxicity.score_toxicity(make_documents(spark, []), model).collect() == []
    clean_df = toxicity.drop_toxic(
        make_documents(spark, ["Take out the trash.", "Go to hell, you stupid idiot."]),
        model,
    )
    assert collect_tuples(clean_df, "doc_id") == [(0,)]

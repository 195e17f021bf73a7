"""Test the segmentation lattice against brute-force enumeration, and the classifier on held-out texts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.language_id import (
    load_default_vocabulary,
    fit_language_model,
    identify_language,
)
from tillflow.llm.lattice import SegmentationLattice, Vocabulary

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages; the first two use the same letters in a different order.
LANGUAGES = {
    "one": "ab ter on is".split(),
    "two": "ba ret no si".split(),
    "three": "жи ло вет да".split(),
}
PIECES = sorted(
    {
        b"ab",
        b"aba",
        b" a",
        b"bab",
        b"abcd",
        "é".encode(),
        *(bytes([byte]) for byte in range(256)),
    }
)


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


def test_forward_backward_matches_brute_force_enumeration():
    words = ["ababab", "a", "éab", "abcabcd", "z"]
    weights = np.array([2, 1, 3, 1, 5])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    log_likelihoods = []
    counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        path_probs = {
            tuple(path): piece_probs[path].prod()
            for path in enumerate_segmentations(f" {word}".encode())
        }
        log_likelihoods.append(math.log(sum(path_probs.values())))
        for path, probability in path_probs.items():
            np.add.at(
                counts, list(path), weight * probability / sum(path_probs.values())
            )
    lattice = SegmentationLattice(pa.array(words), Vocabulary.of(PIECES))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(np.log(piece_probs), weights) == pytest.approx(
        counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(20)
    ]
    docs = make_df(
        spark,
        [*rows, rows[0], (None, "ignored"), ("one", None), ("two", "")],
        LABELLED_SCHEMA,
    )
    return fit_language_model(
        with_conflicting_columns(docs, "uses", "count"), load_default_vocabulary()
    )


def test_identifies_short_held_out_texts(spark, model):
    expected = [lang for lang in LANGUAGES for _ in range(30)]
    docs = make_documents(
        spark,
        [
            generate_text(-seed, 5, LANGUAGES[lang]).upper() + "!"
            for seed, lang in enumerate(expected, 1)
        ],
    )
    predictions = collect_by_doc_id(identify_language(docs, model), "language")
    assert [row.code for row in predictions] == expected and all(
        0.5 < row.probability <= 1 for row in predictions
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    mostly_lang_two = f"{generate_text(1, 5000, LANGUAGES['one'])} {generate_text(2, 50_000, LANGUAGES['two'])}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        "́",
        mostly_lang_two,
        mostly_lang_two,
        "ter" * 500_000,
        "中文",
    ]
    predictions = collect_by_doc_id(
        identify_language(
            with_conflicting_columns(make_documents(spark, texts), "language"), model
        ),
        "language",
    )
    assert [tuple(row) for row in predictions[:7]] == [
        *[("und", 0.0)] * 4,
        ("two", 1.0),
        ("two", 1.0),
        ("one", 1.0),
    ]
    assert predictions[7].code in LANGUAGES


def test_breaks_ties_by_language_code(spark):
    model = fit_language_model(
        make_df(spark, [("b", "ab"), ("a", "ab")], LABELLED_SCHEMA),
        Vocabulary.of(PIECES),
        1,
    )
    assert tuple(
        identify_language(make_documents(spark, ["ab"]), model).first().language
    ) == ("a", 0.5)


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_language_model(
        make_df(spark, [], LABELLED_SCHEMA), Vocabulary.of(PIECES), 1
    )
    assert (
        identify_language(make_documents(spark, ["ab"]), model).first().language.code
        == "und"
    )
    assert identify_language(make_documents(spark, []), model).collect() == []

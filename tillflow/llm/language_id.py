"""Language identification with one unigram model per language over a shared, fixed vocabulary of byte pieces.

The forward algorithm sums a text's likelihood over all segmentations, so each language can favour different ones.
Pieces never cross word boundaries, so the sum factorises over words and each distinct word in a chunk is scored
once. Piece probabilities are learned by expectation-maximisation; the vocabulary itself is never changed.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.llm.arrays import group_sums
from tillflow.llm.lattice import SegmentationLattice, Vocabulary
from tillflow.llm.tables import sum_partition_vectors
from tillflow.llm.words import (
    CHUNK_BYTES,
    Words,
    chunk_batches,
    chunk_slices,
    map_texts,
    to_struct_array,
    sanitise_text,
)
from tillflow.runtime import checkpoint

UNDETERMINED = "und"
VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ITERATIONS = 3
# Additive smoothing for expected piece counts, so that no text has zero probability in any language.
SMOOTHING = 0.01
# Bounds the model size: it is sent to every task and has one row of piece probabilities per language.
MAX_LANGUAGES = 512
# Larger text chunks benefit more from word deduplication; lattices are built in smaller chunks.
TEXT_CHUNK_BYTES = 4 * CHUNK_BYTES
LATTICE_BYTES = 2**16
# Longer words are split, because the forward algorithm takes one step per byte of the longest word.
MAX_WORD_CHARS = 256


def load_default_vocabulary() -> Vocabulary:
    """Load the public multilingual vocabulary from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(Path(os.environ[VOCABULARY_DIR_ENV_VAR]) / VOCABULARY_FILE)


def _split_words(texts: pa.Array) -> Words:
    words = Words.of_letters(texts)
    if pc.binary_length(words.flat).to_numpy().max(initial=0) <= MAX_WORD_CHARS:
        return words
    return Words.split(
        pc.replace_substring_regex(words.joined(), rf"\S{{{MAX_WORD_CHARS}}}", r"\0 ")
    )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models stored as ``log_probabilities[language, piece]``, with languages in code point order."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's lower-case words under each language."""
        words = _split_words(texts)
        distinct_words, inverse_indices = words.distinct()
        word_scores = np.zeros((len(self.languages), len(distinct_words)))
        for chunk in chunk_slices(distinct_words, LATTICE_BYTES):
            lattice = SegmentationLattice(distinct_words[chunk], self.vocabulary)
            word_scores[:, chunk] = [
                lattice.log_likelihoods(log_probs)
                for log_probs in self.log_probabilities
            ]
        return np.column_stack(
            [
                group_sums(scores[inverse_indices], words.offsets)
                for scores in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return to_struct_array(
                code=pa.repeat(UNDETERMINED, len(texts)),
                probability=np.zeros(len(texts)),
            )
        scores = self.log_likelihoods(texts) + self.log_priors
        has_letter = pc.match_substring_regex(texts, r"\pL")
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        codes = pc.if_else(
            has_letter,
            pa.array(self.languages).take(scores.argmax(axis=1)),
            UNDETERMINED,
        )
        return to_struct_array(
            code=codes, probability=pc.if_else(has_letter, posterior, 0.0)
        )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, TEXT_CHUNK_BYTES):
        for language, rows in _group_by_language(batch):
            words, counts = _split_words(rows["text"]).flat.value_counts().flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(words)), "text": words, "uses": counts}
            )


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> np.ndarray:
    expected = np.zeros(model.log_probabilities.shape)
    for batch in chunk_batches(batches, LATTICE_BYTES):
        for language, rows in _group_by_language(batch):
            lang_idx = model.languages.index(language)
            lattice = SegmentationLattice(rows["text"], model.vocabulary)
            expected[lang_idx] += lattice.expected_counts(
                model.log_probabilities[lang_idx], rows["uses"].to_numpy()
            )
    return expected.ravel()


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = ITERATIONS
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    The texts are read once and aggregated into word counts per language. Each iteration is one pass over those counts.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitise_text().alias("text")
    ).dropna(subset="lang")
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    uniform = np.full((len(doc_counts), vocabulary.size), -np.log(vocabulary.size))
    model = LanguageModel(
        vocabulary, list(doc_counts), np.log(list(doc_counts.values())), uniform
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, text string, uses long"
    )
    word_counts = checkpoint(
        partial_counts.groupBy("lang", "text")
        .agg(F.sum("uses").alias("uses"))
        .sortWithinPartitions("lang")
    )
    for _ in range(iterations):
        expected = sum_partition_vectors(
            word_counts, partial(_expected_piece_counts, model=model), uniform.size
        )
        counts = expected.reshape(uniform.shape) + SMOOTHING
        model = replace(
            model, log_probabilities=np.log(counts / counts.sum(axis=1, keepdims=True))
        )
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the ``code`` and ``probability`` of the full text's most likely language.

    Ties are broken by the first code. The result is ``und`` with probability 0 if the text is null or has no letters,
    or if the model has no languages. Duplicate rows are preserved, empty input gives empty output, and other columns
    pass through, except that an existing ``language`` column is overwritten.
    """
    return docs.withColumn(
        "language",
        map_texts(
            model.predict, "code string, probability double", limit=TEXT_CHUNK_BYTES
        ),
    )

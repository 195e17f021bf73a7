"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio (based on Xie et al., "DSIR", 2023).

Unigrams and bigrams are hashed into a fixed number of buckets and counted separately in a trusted target dataset and
in the raw corpus. A text's score is the mean log ratio of the two multinomials over its n-grams. Content found in the
corpus but not in the target, such as spam and formatting artifacts, pushes the score below zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillflow.llm.arrays import SpanHasher, span_coverage_mask, group_sums, hash_pairs
from tillflow.llm.tables import sum_partition_vectors
from tillflow.llm.words import (
    Words,
    chunk_batches,
    map_texts,
    to_struct_array,
    sanitise_text,
)

BUCKETS = 2**20
# Per-bucket pseudocount that shrinks the target towards the corpus, so sparse buckets have little effect.
SMOOTHING = 5.0
# In nats per n-gram: reject a text once its n-grams are about 14% less likely under the target than under the corpus.
THRESHOLD = -0.15

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
ASSESSMENT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, log_ratio double"
)


def _ngram_buckets(
    words: Words, hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    bigram_starts = words.window_starts(2)
    text_indices = words.owners
    ngram_hashes = np.append(
        hashes, hash_pairs(hashes[bigram_starts], hashes[bigram_starts + 1])
    )
    return (ngram_hashes % np.uint64(buckets)).astype(np.int64), np.append(
        text_indices, text_indices[bigram_starts]
    )


def _count_batch_buckets(batches: Iterator[pa.RecordBatch], buckets: int) -> np.ndarray:
    counts = np.zeros(buckets)
    for batch in chunk_batches(batches):
        words = Words.split(batch["text"])
        counts += np.bincount(
            _ngram_buckets(words, words.hashes(), buckets)[0], minlength=buckets
        )
    return counts


def _aggregate_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    texts = docs.select(sanitise_text().alias("text"))
    return sum_partition_vectors(
        texts, partial(_count_batch_buckets, buckets=buckets), buckets
    )


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of target probability to corpus probability."""

    log_ratios: np.ndarray


def fit_quality_model(
    target: DataFrame,
    corpus: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
) -> QualityModel:
    """Fit log ratios from n-gram counts over the full ``text`` of both tables. The target may be a corpus subset.

    Rows are not deduplicated. If either table has no words, all log ratios are 0 and only the heuristic rules apply.
    """
    target_counts = _aggregate_bucket_counts(target, buckets)
    corpus_counts = _aggregate_bucket_counts(corpus, buckets)
    if not target_counts.any() or not corpus_counts.any():
        return QualityModel(np.zeros(buckets))
    # Use leave-one-out corpus counts; otherwise every rare word missing from the target would penalise its text.
    # Scaling the corpus to the target's size gives both smoothed multinomials the same denominator.
    scaled_corpus_counts = np.maximum(corpus_counts - 1, 0) * (
        target_counts.sum() / corpus_counts.sum()
    )
    return QualityModel(
        np.log(target_counts + smoothing) - np.log(scaled_corpus_counts + smoothing)
    )


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """For each text, count the words covered by sliding windows that occur more than once in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_pairs(
        SpanHasher(hashes)(starts, starts + REPEAT_WINDOW), words.owners[starts]
    )
    window_ids = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    dup_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return group_sums(
        span_coverage_mask(dup_starts, dup_starts + REPEAT_WINDOW, len(hashes)),
        words.offsets,
        np.int64,
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _assess_chunk(
    chunk: pa.Array, model: QualityModel, threshold: float
) -> pa.StructArray:
    words = Words.split(chunk)
    texts = chunk.to_pylist()
    hashes = words.hashes()
    bucket_ids, text_indices = _ngram_buckets(words, hashes, len(model.log_ratios))
    log_ratio = np.bincount(
        text_indices, model.log_ratios[bucket_ids], len(texts)
    ) / np.maximum(2 * words.counts - 1, 1)
    repeat_counts = _count_repeated_words(words, hashes)
    fails_rules = (words.counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=group_sums(
            pc.utf8_length(words.flat).to_numpy(), words.offsets, np.int64
        ),
        n_symbols=[sum(map(text.count, SYMBOLS)) for text in texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in texts],
        n_repeat_words=repeat_counts,
        base_failed=fails_rules,
        kept=~fails_rules & (log_ratio >= threshold),
        log_ratio=log_ratio,
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add an ``assessment`` struct column with quality metrics for the full text and two filter flags.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts characters in ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    repeated 8-grams. ``base_failed`` is true for texts with fewer than 20 words or more than 30% repeated words.
    ``kept`` is true if the text passes those rules and ``log_ratio >= threshold``. The threshold is inclusive, and
    identical texts get the same result.

    Null and empty texts have all-zero metrics and fail. Duplicate rows are preserved, and empty input returns an
    empty DataFrame. An existing ``assessment`` column is overwritten; all other columns pass through.
    """
    return docs.withColumn(
        "assessment",
        map_texts(
            partial(_assess_chunk, model=model, threshold=threshold), ASSESSMENT_TYPE
        ),
    )

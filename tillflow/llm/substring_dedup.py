"""Exact substring deduplication: remove later occurrences of long passages without shuffling every window.

1. Recompression assigns each window an anchor symbol. Consecutive windows with the same anchor form a *span*, and
   only spans are shuffled, keyed by anchor.
2. If a span's anchor is unique, its windows are unique. If an identical span occurs earlier, they are duplicates.
3. Windows are compared individually only where different spans share an anchor, e.g. at the ends of a copied passage.

Words are compared by 64-bit hash, and every match requires two hashes to agree.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lag,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    SpanHasher,
    span_coverage_mask,
    group_sums,
    hash_pairs,
    concat_ranges,
    run_start_mask,
)
from tillflow.llm.recompression import find_window_anchors
from tillflow.llm.tables import ScratchTable, select_keyed_texts
from tillflow.llm.words import Words, chunk_batches, batch_by_size

WINDOW_SIZE = 20
# Per-task batch sizes: windows parsed at a time (regardless of text length) and spans pre-aggregated at a time.
PARSED_WINDOWS = 2**16
COMBINED_STRETCHES = 2**18

DOCUMENT_KEY_COLUMNS = ("rank", "tie")
UNSHARED, CONTESTED, REPEATED = range(3)
SPAN_SCHEMA = "anchor long, digest long, rank long, tie long, start long, windows long, verdict long"
WINDOW_SCHEMA = "head long, tail long, rank long, tie long, start long"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def _get_position_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict:
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    return {
        **{name: batch[name].take(doc_idx) for name in DOCUMENT_KEY_COLUMNS},
        "start": starts - words.offsets[doc_idx],
    }


def _extract_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words.split(batch["text"])
        hashes = words.hashes()
        all_starts = words.window_starts(window)
        span_hasher = SpanHasher(hashes)
        for offset in range(0, len(all_starts), PARSED_WINDOWS):
            starts = all_starts[offset : offset + PARSED_WINDOWS]
            anchors, positions = find_window_anchors(
                hashes[starts[0] : starts[-1] + window], starts - starts[0], window
            )
            first_idx = np.flatnonzero(run_start_mask(anchors, positions))
            sizes = np.diff(first_idx, append=len(starts))
            digests = span_hasher(
                starts[first_idx], starts[first_idx] + sizes + window - 1
            )
            keys = {
                "anchor": anchors[first_idx].view(np.int64),
                "digest": digests.view(np.int64),
            }
            yield pa.record_batch(
                {
                    **keys,
                    **_get_position_columns(batch, words, starts[first_idx]),
                    "windows": sizes,
                }
            )


def _preaggregate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Classify spans map-side. One representative row per anchor keeps its key; the rest are salted to avoid skew."""
    sort_columns = ("anchor", "digest", *DOCUMENT_KEY_COLUMNS, "start")
    for batch_group in batch_by_size(
        _extract_spans(batches, window), len, COMBINED_STRETCHES
    ):
        spans = pa.concat_batches(batch_group).sort_by(
            [(name, "ascending") for name in sort_columns]
        )
        spans = spans.filter(
            run_start_mask(*(spans[name].to_numpy() for name in sort_columns))
        )
        anchors, digests, ranks, tiebreakers, starts = (
            spans[name].to_numpy() for name in sort_columns
        )
        is_representative = run_start_mask(anchors)
        is_new = run_start_mask(anchors, digests)
        group_ids = np.cumsum(is_representative) - 1
        statuses = np.select(
            [~is_new, np.bincount(group_ids, is_new)[group_ids] > 1],
            [REPEATED, CONTESTED],
            UNSHARED,
        )
        salted_keys = hash_pairs(
            hash_pairs(tiebreakers.view(np.uint64), ranks), starts
        ).view(np.int64)
        spans = spans.set_column(
            0, "anchor", pa.array(np.where(is_representative, anchors, salted_keys))
        )
        yield spans.append_column("verdict", pa.array(statuses))


def _classify_spans(texts_df: DataFrame, window: int) -> DataFrame:
    """Collect the ``repeated`` (duplicate) and ``contested`` (ambiguous) spans per document with a shared anchor."""
    spans_df = texts_df.mapInArrow(
        partial(_preaggregate_spans, window=window), SPAN_SCHEMA
    )
    by_anchor = Window.partitionBy("anchor").orderBy(
        "digest", *DOCUMENT_KEY_COLUMNS, "start"
    )
    full_frame = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Spans from duplicate input rows have the same position, so they must not count as repeats of each other.
    is_later = lag("place").over(by_anchor) != col("place")
    is_repeat = (col("verdict") == REPEATED) | (
        is_later & (lag("digest").over(by_anchor) == col("digest"))
    )
    has_multiple_digests = F.min("digest").over(full_frame) != F.max("digest").over(
        full_frame
    )
    is_locally_ambiguous = F.max("verdict").over(full_frame) == CONTESTED
    status = when(is_repeat, REPEATED).when(
        has_multiple_digests | is_locally_ambiguous, CONTESTED
    )
    classified_df = spans_df.withColumn(
        "place", xxhash64(*DOCUMENT_KEY_COLUMNS, "start")
    ).withColumn("verdict", status)
    agg_exprs = (
        collect_set(
            when(col("verdict") == target_status, struct("start", "windows"))
        ).alias(name)
        for name, target_status in (("repeated", REPEATED), ("contested", CONTESTED))
    )
    return (
        classified_df.dropna(subset="verdict")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*agg_exprs)
    )


def _get_window_starts(spans: pa.ListArray, words: Words) -> np.ndarray:
    """Expand per-document span lists into window start offsets in ``words``."""
    starts, sizes = (field.to_numpy() for field in spans.flatten().flatten())
    return concat_ranges(
        words.offsets[spans.value_parent_indices().to_numpy()] + starts, sizes
    )


def _extract_ambiguous_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        batch = batch.filter(
            batch["contested"].value_lengths().fill_null(0).to_numpy() > 0
        )
        words = Words.split(batch["text"])
        span_hasher = SpanHasher(words.hashes())
        starts = _get_window_starts(batch["contested"], words)
        midpoints = starts + window // 2
        head = span_hasher(starts, midpoints).view(np.int64)
        tail = span_hasher(midpoints, starts + window).view(np.int64)
        yield pa.record_batch(
            {"head": head, "tail": tail, **_get_position_columns(batch, words, starts)}
        )


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words.split(batch["text"])
        earliest = batch["earliest"]
        is_repeat = np.zeros(len(words.flat), bool)
        is_repeat[_get_window_starts(batch["contested"], words)] = True
        is_repeat[
            words.offsets[earliest.value_parent_indices().to_numpy()]
            + earliest.flatten().to_numpy()
        ] = False
        is_repeat[_get_window_starts(batch["repeated"], words)] = True
        starts = np.flatnonzero(is_repeat)
        is_removed = span_coverage_mask(starts, starts + window, len(is_repeat))
        counts = {
            "n_words": words.counts,
            "n_removed": group_sums(is_removed, words.offsets, np.int64),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **counts,
                "text": words.keep(~is_removed).joined(),
            }
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each input row.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either in a document with
    a smaller id or at an earlier start in the same document. Windows are matched against the original input, and
    words are compared verbatim. The remaining words are joined with spaces.

    Null and blank texts give an empty string. Null ids sort last, and ties on id are broken by a hash of the text.
    Rows with the same id and text count as one document and all get the same result. Other columns are ignored, and
    empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts_df = select_keyed_texts(docs)
    annotated_df = texts_df.join(
        ScratchTable(_classify_spans(texts_df, window), "stretches").rows,
        list(DOCUMENT_KEY_COLUMNS),
        "left",
    )
    first_occurrences_df = (
        annotated_df.mapInArrow(
            partial(_extract_ambiguous_windows, window=window), WINDOW_SCHEMA
        )
        .groupBy("head", "tail")
        .agg(F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("place"))
        .select("place.*")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list("start").alias("earliest"))
    )
    resolved_df = annotated_df.join(
        first_occurrences_df, list(DOCUMENT_KEY_COLUMNS), "left"
    )
    return resolved_df.mapInArrow(
        partial(_remove_repeats, window=window), RESULT_SCHEMA
    )

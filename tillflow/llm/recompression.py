"""Locally consistent parsing by recompression (Jeż, 2015), used to assign an anchor to each word window.

Each round compresses runs of the same symbol, then partitions the alphabet into left and right symbols and compresses
each left-right pair. A symbol's name is a hash of what it replaces and its side is one bit of that hash, so all tasks
agree on names without a shared dictionary. Identical passages therefore get identical symbols, except near their ends.

Each symbol tracks its context: the words that determine it. The same context always produces the same symbol. A
window's anchor is the highest-level symbol whose context fits in the window, so identical windows share an anchor.
"""

import math
from typing import NamedTuple

import numpy as np

from tillflow.llm.arrays import SpanHasher, hash_pairs, sizes_to_offsets, run_start_mask

LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Symbols(NamedTuple):
    """One level of the parse. Positions are word offsets, and all three position arrays are sorted ascending."""

    names: np.ndarray
    starts: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def num_rounds_for_window(window: int) -> int:
    """Return the number of rounds needed for contexts to cover half a window.

    Contexts start at 4 words and grow by a third each round. Longer contexts fit in fewer windows, which produces
    more anchors to shuffle; shorter ones match by chance.
    """
    return max(round(math.log(window / 6, 4 / 3)), 1)


def _group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first_idx = np.flatnonzero(is_group_start)
    return first_idx, np.append(first_idx[1:], len(is_group_start)) - 1


def compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Replace each maximal run of the same symbol with a single symbol."""
    first_idx, last_idx = _group_bounds(run_start_mask(symbols.names))
    names = symbols.names[first_idx]
    runs = np.flatnonzero(last_idx > first_idx)
    names[runs] = hash_pairs(names[runs], last_idx[runs] - first_idx[runs])
    starts = symbols.starts[first_idx]
    ends = np.append(starts[1:], len(word_hashes))
    # One adjacent word determines a run boundary, unless that word could belong to another repetition.
    ambiguous_start = word_hashes.take(starts - 1, mode="clip") == word_hashes[ends - 1]
    ambiguous_end = word_hashes.take(ends, mode="clip") == word_hashes[starts]
    return Symbols(
        names,
        starts,
        np.minimum(
            symbols.context_starts.take(first_idx - ambiguous_start, mode="clip"),
            starts - 1,
        ),
        np.maximum(
            symbols.context_ends.take(last_idx + ambiguous_end, mode="clip"), ends + 1
        ),
    )


def compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Replace each adjacent left-right pair of symbols with a single symbol."""
    is_left = (symbols.names >> np.uint64(round_number % 64) & np.uint64(1)).astype(
        bool
    )
    first_idx, last_idx = _group_bounds(np.append(True, ~is_left[:-1] | is_left[1:]))
    names = symbols.names[first_idx]
    pairs = np.flatnonzero(last_idx > first_idx)
    names[pairs] = hash_pairs(names[pairs], symbols.names[last_idx[pairs]])
    # An unpaired symbol's context includes the one neighbour it could have been paired with.
    return Symbols(
        names,
        symbols.starts[first_idx],
        symbols.context_starts.take(first_idx - ~is_left[first_idx], mode="clip"),
        symbols.context_ends.take(last_idx + is_left[last_idx], mode="clip"),
    )


def build_parse_levels(word_hashes: np.ndarray, num_rounds: int) -> list[Symbols]:
    """Build the parse levels bottom-up from a non-empty sequence of word hashes. Level 0 holds the words."""
    positions = np.arange(len(word_hashes))
    levels = [Symbols(word_hashes, positions, positions, positions + 1)]
    for round_number in range(num_rounds):
        levels.append(
            compress_pairs(compress_runs(levels[-1], word_hashes), round_number)
        )
    return levels


def find_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash (symbol name plus context) and anchor position for each window in ``starts``.

    Within a level, the largest name is selected, with ties broken by earliest position. ``word_hashes`` may hold
    several concatenated texts, because a symbol whose context crosses a text boundary never fits in a window.
    """
    span_hasher = SpanHasher(word_hashes)
    anchors = np.zeros(len(starts), np.uint64)
    positions = np.zeros(len(starts), np.int64)
    pending = np.arange(len(starts))
    for level in reversed(
        build_parse_levels(word_hashes, num_rounds_for_window(window))
    ):
        if not len(pending):
            break
        # Contexts are sorted, so those inside a window form a contiguous range of symbols.
        low = sizes_to_offsets(
            np.bincount(level.context_starts + 1, minlength=len(word_hashes))
        )[starts[pending] + 1]
        high = np.cumsum(np.bincount(level.context_ends))[starts[pending] + window]
        has_anchor = low < high
        ranks = level.names & ~LOW_32_BITS_MASK | LOW_32_BITS_MASK - np.arange(
            len(level.names), dtype=np.uint64
        )
        bounds = np.column_stack([low[has_anchor], high[has_anchor]]).ravel()
        max_ranks = np.maximum.reduceat(np.append(ranks, np.uint64(0)), bounds)[::2]
        best_idx = (LOW_32_BITS_MASK - (max_ranks & LOW_32_BITS_MASK)).astype(np.int64)
        context_hash = span_hasher(
            level.context_starts[best_idx], level.context_ends[best_idx]
        )
        resolved = pending[has_anchor]
        pending = pending[~has_anchor]
        anchors[resolved], positions[resolved] = (
            hash_pairs(level.names[best_idx], context_hash),
            level.starts[best_idx],
        )
    return anchors, positions

"""Word segmentation lattices over a fixed vocabulary, with forward-backward sums over all segmentations.

A lattice has one node per byte boundary of each word and one edge per piece that spans two nodes. Nodes are
ordered primarily by position within the word, so one vectorised NumPy step advances all words by one byte.
"""

import base64
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges

BYTE_VALUES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte pieces. ``steps[i]`` is the transition into node ``i + 1``, encoded as ``256 * parent + byte``."""

    size: int
    steps: pd.Index
    piece_of_step: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary with piece ids in byte order. All single bytes are added, so any word can be segmented."""
        sorted_pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(BYTE_VALUES))} - {b""}
        )
        transitions: dict[int, int] = {}
        terminal_steps = []
        for piece in sorted_pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * BYTE_VALUES + byte, len(transitions) + 1
                )
            terminal_steps.append(node - 1)
        piece_of_step = np.full(len(transitions), -1, np.int32)
        piece_of_step[terminal_steps] = np.arange(len(sorted_pieces))
        return cls(
            len(sorted_pieces),
            pd.Index(list(transitions), dtype=np.int64),
            piece_of_step,
        )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64-encoded piece and its rank on each line."""
        return cls.of(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )


class SegmentationLattice:
    """All segmentations of a batch of words, each prefixed with a space."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        sizes = pc.binary_length(words).to_numpy() + 1
        # Sort by descending length, so the words still active at any position form a prefix of the batch.
        self._order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self._order]
        prefixed = pc.binary_join_element_wise("", words.take(self._order), " ")
        word_bytes = np.frombuffer(prefixed.buffers()[2], np.uint8, sizes.sum())
        self._layers = sizes_to_offsets(np.cumsum(np.bincount(sizes)[::-1])[::-1])
        self._finals = self._layers[sizes] + np.arange(len(sizes))

        word_ids = sizes_to_group_ids(sizes)
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        targets = (self._layers[positions + 1] + word_ids).astype(np.int32)
        has_next = positions + 1 < sizes[word_ids]
        sources = (self._layers[positions] + word_ids).astype(np.int32)
        cursors = np.arange(len(word_bytes))
        trie_nodes = np.zeros(len(word_bytes), np.int64)
        edges = []
        while len(cursors):
            steps = vocabulary.steps.get_indexer(
                trie_nodes * BYTE_VALUES + word_bytes[cursors]
            )
            pieces = np.where(steps >= 0, vocabulary.piece_of_step[steps], -1)
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((steps >= 0) & has_next[cursors])
            edges.append((sources[matched], targets[cursors[matched]], pieces[matched]))
            sources = sources[active]
            cursors = cursors[active] + 1
            trie_nodes = steps[active] + 1

        # Edges of equal length have distinct end nodes, which allows a vectorised counting sort by end node.
        in_degree = np.zeros(self._layers[-1], np.int32)
        for _, ends, _ in edges:
            in_degree[ends] += 1
        self._first_edges = sizes_to_offsets(in_degree)
        self._starts, self._ends, self._pieces = np.empty(
            (3, self._first_edges[-1]), np.int32
        )
        next_slot = self._first_edges.copy()
        for starts, ends, pieces in edges:
            slots = next_slot[ends]
            (
                self._starts[slots],
                self._ends[slots],
                self._pieces[slots],
                next_slot[ends],
            ) = (starts, ends, pieces, slots + 1)

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the total log-probability of all paths into each node."""
        log_alpha = np.zeros(self._layers[-1])
        for start, stop in pairwise(self._layers[1:]):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            ends = self._ends[edges] - start
            offsets = self._first_edges[start:stop] - edges.start
            scores = (
                log_alpha[self._starts[edges]] + log_probabilities[self._pieces[edges]]
            )
            max_scores = np.maximum.reduceat(scores, offsets)
            log_alpha[start:stop] = max_scores + np.log(
                np.bincount(ends, np.exp(scores - max_scores[ends]))
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        result = np.empty(len(self._order))
        result[self._order] = self._forward(log_probabilities)[self._finals]
        return result

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given the word frequencies in ``weights``."""
        log_alpha = self._forward(log_probabilities)
        edge_counts = np.exp(
            log_alpha[self._starts]
            + log_probabilities[self._pieces]
            - log_alpha[self._ends]
        )
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._finals] = weights[self._order]
        for stop, start in pairwise(self._layers[:0:-1]):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            edge_counts[edges] *= node_counts[self._ends[edges]]
            np.add.at(node_counts, self._starts[edges], edge_counts[edges])
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

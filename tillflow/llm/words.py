"""Tokenisation of Arrow text batches within a Spark task, in chunks that bound memory use."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillflow.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
)

T = TypeVar("T")

# Intermediate arrays use tens of bytes per byte of text, so this limits a worker to about 100 MB.
CHUNK_BYTES = 2**21
# Matches the seed of Spark's xxhash64, so strings hash identically in Python and Spark.
HASH_SEED = 42
# Translation table that maps every non-letter ASCII byte to a space.
LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``limit`` bytes. Texts are never split, so a slice can exceed the limit by one text."""
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1] // limit
    )
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(run_start_mask(chunk_ids)), len(texts)])
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks whose ``text`` column holds about ``limit`` bytes."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], limit):
            yield batch[chunk_slice]


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def sanitise_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the output of :func:`sanitise_text`, one chunk at a time."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in chunk_slices(texts, limit):
                yield func(texts[chunk_slice])
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_chunks, return_type)(sanitise_text(column))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class Words:
    """Tokenised texts stored as a ragged array. The words of text ``i`` are ``flat[offsets[i]:offsets[i + 1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalising. Null texts produce no words."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        tokens = cls(token_lists.flatten(), token_lists.offsets.to_numpy())
        return tokens.keep(pc.binary_length(tokens.flat).to_numpy() > 0)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lower-case runs of Unicode letters and combining marks."""
        lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        # ASCII separators are too frequent to replace cheaply with a regex, so they use a translation table instead.
        lowered = pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pM]+", " ")
        _, offsets, data = lowered.buffers()
        translated = pa.py_buffer(data.to_pybytes().translate(LETTER_BYTES))
        return cls.split(
            pa.StringArray.from_buffers(
                len(lowered), offsets, translated, offset=lowered.offset
            )
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_group_ids(self.counts)

    def keep(self, mask: np.ndarray) -> "Words":
        """Filter words by a boolean mask, preserving text boundaries."""
        return Words(self.flat.filter(mask), sizes_to_offsets(mask)[self.offsets])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        vocabulary, word_ids = self.distinct()
        return hash_strings(vocabulary)[word_ids]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window_size`` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.offsets, self.flat), " "
        )

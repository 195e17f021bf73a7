"""Partition a corpus's bigrams over a square grid: the context hash selects the row and the word hash the column.

A frequent context is spread over a whole row and a frequent word over a whole column, yet each touches only the square
root of the cell count. Bigrams are shuffled as *messages*: rows whose binary columns are compressed NumPy arrays.
Compared with one Spark row per token, this takes a quarter of the bytes and a far smaller fraction of the time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import sizes_to_offsets, run_start_mask
from tillflow.llm.words import (
    Words,
    chunk_batches,
    chunk_slices,
    hash_strings,
    batch_by_size,
)

# A task partitions this many bytes of text, or this many forwarded bigrams, at a time.
BLOCK_BYTES = 2**23
BLOCK_BIGRAMS = 2**20
# Tokenisation uses ten times the memory of its output, so each block is tokenised in smaller chunks.
SPLIT_BYTES = 2**20
# Marks the end of a text and serves as the context of its first word. A space cannot collide with a real word.
BOUNDARY_TOKEN = " "
# Parquet compression and dictionary encoding gain nothing on messages, and allocate large off-heap buffers.
MESSAGE_WRITE_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping bytes by significance helps small or sorted values compress."""
    if (
        values.dtype.kind == "i"
        and values.min(initial=0) >= 0
        and (max_value := values.max(initial=0)) < 2**31
    ):
        values = values.astype(np.min_scalar_type(max_value))
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    # Copying whole planes is several times faster than `tobytes`, which walks a transposed array byte by byte.
    return values.dtype.char.encode() + zstandard.compress(
        np.concatenate(byte_planes), 1
    )


def decompress_array(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_array`, returning integers narrower than 64 bits as int32."""
    dtype = np.dtype(chr(compressed[0]))
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    values = np.column_stack(byte_planes).view(dtype).ravel()
    return (
        values.astype(np.int32) if dtype.kind in "iu" and dtype.itemsize < 8 else values
    )


def build_message_schema(
    int_cols: Iterable[str], array_cols: Iterable[str]
) -> pa.Schema:
    """Build the Arrow schema for messages with the given integer and compressed array columns."""
    return pa.schema(
        [
            *((name, pa.int64()) for name in int_cols),
            *((name, pa.binary()) for name in array_cols),
        ]
    )


def encode_messages(rows: Iterable[dict], schema: pa.Schema) -> pa.Table:
    """Convert ``rows`` to an Arrow table, compressing their arrays."""
    encoded = [
        {
            name: compress_array(x) if isinstance(x, np.ndarray) else x
            for name, x in row.items()
        }
        for row in rows
    ]
    # NumPy cannot reuse memory retained by Arrow's allocator, so their peak usage would otherwise add up on a worker.
    pa.default_memory_pool().release_unused()
    return pa.Table.from_pylist(encoded, schema)


def decode_messages(messages: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    """Yield the rows of ``messages`` one at a time, decompressing their arrays."""
    for i in range(len(messages)):
        (row,) = messages.slice(i, 1).to_pylist()
        yield {
            name: decompress_array(x) if isinstance(x, bytes) else x
            for name, x in row.items()
        }


def assign_hash_ranges(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each hash to one of ``num_ranges`` equal-width ranges, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int64
    )


def iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted array with the slice covering its run."""
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(sorted_values)), len(sorted_values)]
    ):
        yield int(sorted_values[start]), slice(start, stop)


def sort_with_indices(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integers and their original indices, several times faster than ``argsort``.

    Each sort key packs the row index below the value's high bits, so a single sort orders both.
    """
    index_bits = len(column).bit_length()
    keys = column.astype(np.uint64)
    keys -= column.min(initial=0).astype(np.uint64)
    keys >>= max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys <<= index_bits
    keys |= np.arange(len(column), dtype=np.uint64)
    keys.sort()
    keys &= 2**index_bits - 1
    sorted_values = column.take(order := keys.view(np.int64))
    if (sorted_values[1:] < sorted_values[:-1]).any():
        # Some values differ only in the truncated bits. A stable merge sort fixes a nearly sorted array quickly.
        fixup_order = np.argsort(sorted_values, stable=True)
        return sorted_values.take(fixup_order), order.take(fixup_order)
    return sorted_values, order


class Coded(NamedTuple):
    """A dictionary-encoded column: ``places`` indexes the distinct ``values``. Both factory methods sort the values."""

    values: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray, in_runs: bool = False) -> "Coded":
        """Dictionary-encode a column. Set ``in_runs`` if it is a few sorted runs, to merge them without a full sort."""
        if in_runs:
            sorted_values = column.take(order := np.argsort(column, stable=True))
        else:
            sorted_values, order = sort_with_indices(column)
        is_run_start = run_start_mask(sorted_values)
        codes = np.empty(len(column), np.int32)
        codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        return cls(sorted_values.compress(is_run_start), codes)

    @classmethod
    def joined(cls, chunks: Sequence["Coded"]) -> "Coded":
        """Concatenate encoded columns, merging their dictionaries."""
        values, code_map = cls.of(np.concatenate([chunk.values for chunk in chunks]))
        offsets = sizes_to_offsets([len(chunk.values) for chunk in chunks])
        return cls(
            values,
            np.concatenate(
                [code_map[offset:].take(x.places) for offset, x in zip(offsets, chunks)]
            ),
        )

    def repeat(self, repeats: np.ndarray) -> "Coded":
        """Repeat each row by the corresponding count in ``repeats``."""
        return Coded(self.values, np.repeat(self.places, repeats))

    def take(self, indices: np.ndarray) -> "Coded":
        """Select the given rows, keeping the full dictionary."""
        return Coded(self.values, self.places[indices])


Bigrams = dict[str, Coded]


def _encode_tokens(texts: pa.Array) -> tuple[Coded, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    vocabulary, codes = words.distinct()
    hashes = hash_strings(pa.concat_arrays([vocabulary, pa.array([BOUNDARY_TOKEN])]))
    return (
        Coded(hashes, np.insert(codes, words.offsets[1:], len(vocabulary))),
        words.counts + 1,
    )


def extract_bigrams(texts: pa.Array) -> tuple[Bigrams, np.ndarray]:
    """Return each token's hashed ``context`` and ``word`` and the token count per text, including boundary tokens."""
    chunks, counts = zip(
        *(
            _encode_tokens(texts[chunk_slice])
            for chunk_slice in chunk_slices(texts, SPLIT_BYTES)
        )
    )
    tokens = Coded.joined(chunks)
    return {
        "context": Coded(tokens.values, np.roll(tokens.places, 1)),
        "word": tokens,
    }, np.concatenate(counts)


def merge_bigrams(messages: Iterable[dict], columns: Sequence[str]) -> Bigrams:
    """Concatenate the bigrams from several messages."""
    chunks = {name: [] for name in columns}
    for message in messages:
        for name in columns:
            chunks[name].append(
                Coded(message[f"{name}_values"], message[f"{name}_places"])
            )
    return {name: Coded.joined(chunks.pop(name)) for name in columns}


def iter_merged_blocks(
    messages: Iterable[dict], columns: Sequence[str], limit: int = BLOCK_BIGRAMS
) -> Iterator[Bigrams]:
    """Merge messages into blocks of about ``limit`` bigrams, yielding one block at a time."""
    for batch in batch_by_size(
        messages, lambda message: len(message["word_places"]), limit
    ):
        yield merge_bigrams(batch, columns)


@dataclass(frozen=True)
class Grid:
    """A ``side`` by ``side`` partitioning grid. Each block is split into at most ``fan_out`` messages."""

    side: int
    fan_out: int = 256

    @classmethod
    def for_size(cls, text_bytes: int, cell_bytes: int) -> "Grid":
        """Return the smallest grid with at most ``cell_bytes`` of text per cell."""
        return cls(max(math.ceil(math.sqrt(text_bytes / cell_bytes)), 2))

    @property
    def cells(self) -> int:
        """The number of cells."""
        return self.side**2

    def _cut(self, bigrams: Bigrams, span: int) -> Iterator[dict]:
        """Split bigrams into one message per group of ``span`` consecutive cells, keyed by the group's first cell."""
        row, column = (
            assign_hash_ranges(hashes, self.side)
            .astype(np.min_scalar_type(self.cells))
            .take(codes)
            for hashes, codes in (bigrams["context"], bigrams["word"])
        )
        target_cells = (row * self.side + column) // span * span
        order = np.argsort(target_cells, kind="stable")
        code_map = np.empty(
            max(len(encoded.values) for encoded in bigrams.values()), np.int32
        )
        for cell, run in iter_runs(target_cells[order]):
            message = {"cell": cell}
            for name, encoded in bigrams.items():
                codes = encoded.places.take(order[run])
                used_codes = np.sort(codes)
                used_codes = used_codes.compress(run_start_mask(used_codes)).astype(
                    np.intp
                )
                code_map[used_codes] = np.arange(len(used_codes))
                message |= {
                    f"{name}_values": encoded.values.take(used_codes),
                    f"{name}_places": code_map.take(codes),
                }
            yield message

    def deal(
        self,
        texts: DataFrame,
        extract: Callable[[pa.RecordBatch], Bigrams],
        columns: Sequence[str],
    ) -> DataFrame:
        """Apply ``extract`` to blocks of texts and partition the bigram ``columns`` into messages keyed by ``cell``.

        Large grids use a multi-stage shuffle, so messages stay large regardless of the number of cells.
        """
        schema = build_message_schema(
            ["cell"], (f"{name}_{field}" for name in columns for field in Coded._fields)
        )

        def emit_messages(
            batches: Iterator[pa.RecordBatch], span: int
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches, BLOCK_BYTES):
                yield from encode_messages(
                    self._cut(extract(batch), span), schema
                ).to_batches()

        def forward_messages(
            batches: Iterator[pa.RecordBatch], span: int
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_merged_blocks(
                (msg for batch in batches for msg in decode_messages(batch)), columns
            ):
                yield from encode_messages(self._cut(block, span), schema).to_batches()

        span = 1
        while span * self.fan_out < self.cells:
            span *= self.fan_out
        messages = texts.mapInArrow(
            partial(emit_messages, span=span), from_arrow_schema(schema)
        )
        while span > 1:
            salted = messages.withColumn(
                "lane", spark_partition_id() % span
            ).repartition("cell", "lane")
            span //= self.fan_out
            messages = salted.sortWithinPartitions("cell").mapInArrow(
                partial(forward_messages, span=span), messages.schema
            )
        return messages

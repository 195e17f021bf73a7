"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

The 64 bits form a ring of ``max_distance + 1`` segments. If two fingerprints are within that Hamming distance, there
is a start segment from which every chain of ``n`` consecutive segments differs by at most its proportional share of
the distance. For a distance of 3 these budgets are 0, 1, 2 and 3 bits. The first two define the shuffle key, longer
chains prune candidate pairs within a bucket, and only the remaining pairs get the full Hamming distance check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    lower,
    lpad,
    posexplode,
    struct,
    xxhash64,
)

from tillflow.llm.arrays import group_sums, sizes_to_offsets
from tillflow.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    find_component_roots,
    rebatch_by_key,
)
from tillflow.llm.tables import document_key
from tillflow.llm.words import Words, hash_strings, map_texts
from tillflow.operators.joins import lookup_join, salted_join
from tillflow.runtime import checkpoint

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# Buckets with more fingerprints than this are split further, without losing any matching pair.
BUCKET_LIMIT = 2048
# Number of parts in a chain's second segment. It differs by at most one bit, so at most one part can differ.
SUB_BUCKET_PARTS = 4
# A task compacts its buffered edges into a spanning forest once their count exceeds this limit.
MAX_PENDING_EDGES = 2**20


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    starts = words.window_starts(shingle_words)
    shingles = pc.binary_join_element_wise(
        *(words.flat.take(starts + step) for step in range(shingle_words)), " "
    )
    shingle_counts = np.maximum(words.counts - shingle_words + 1, 0)
    hashes = hash_strings(shingles)
    offsets = sizes_to_offsets(shingle_counts)
    result = np.zeros(len(texts), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        majority = (
            2 * group_sums((hashes >> bit) & np.uint64(1), offsets) > shingle_counts
        )
        result |= majority.astype(np.uint64) << bit
    is_short = (words.counts > 0) & (shingle_counts == 0)
    result[is_short] = hash_strings(
        words.keep(is_short[words.owners]).joined().filter(is_short)
    )
    return pa.array(result.view(np.int64))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a signed 64-bit integer: the bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle; null or blank text gives 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _build_bitmask(bits: np.ndarray) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


@dataclass(frozen=True)
class SegmentLayout:
    """Layout of a fingerprint's segments and the Hamming distance budget of each segment chain."""

    max_distance: int

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def segment(self, index: int) -> np.ndarray:
        """Return the bit positions of a segment. The index wraps around."""
        return np.array_split(np.arange(FINGERPRINT_BITS), self.size)[index % self.size]

    def chain_masks(self, length: int) -> np.ndarray:
        """Return a bitmask of ``length`` consecutive segments for each start segment."""
        segment_masks = np.array(
            [_build_bitmask(self.segment(index)) for index in range(self.size)]
        )
        return np.bitwise_or.reduce(
            [np.roll(segment_masks, -step) for step in range(length)]
        )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits for a chain, in proportion to its length."""
        return length * self.max_distance // self.size

    def keys(self) -> list[tuple[int, int]]:
        """Return the (start segment, signed mask) pairs used for bucketing.

        Two fingerprints whose chain is within its first two budgets match under one of that chain's masks.
        """
        return [
            (start, int((chain_mask & ~_build_bitmask(part)).view(np.int64)))
            for start, chain_mask in enumerate(self.chain_masks(2))
            for part in np.array_split(self.segment(start + 1), SUB_BUCKET_PARTS)
        ]


def _assign_buckets(fingerprints_df: DataFrame, ring: SegmentLayout) -> DataFrame:
    bucket_keys = [
        struct(
            xxhash64(lit(index), col("fingerprint").bitwiseAND(mask)).alias("bucket"),
            lit(start).alias("start"),
        )
        for index, (start, mask) in enumerate(ring.keys())
    ]
    return fingerprints_df.select(inline(array(*bucket_keys)), "fingerprint")


def _split_oversized_buckets(
    entries_df: DataFrame, ring: SegmentLayout, bucket_limit: int
) -> DataFrame:
    """Split buckets with more than ``bucket_limit`` fingerprints so that every matching pair still shares a bucket.

    A bucket's varying bits are assigned round-robin to ``max_distance + 1`` parts, so a matching pair agrees on at
    least one part. Each iteration fixes a fraction of the varying bits, which bounds the number of iterations.
    """
    varying_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    part_bits = f"transform({varying_bits}, (bit, turn) -> if(turn % {ring.size} = part, shiftleft(1L, bit), 0L))"
    masks = f"transform(sequence(0, {ring.size - 1}), part -> aggregate({part_bits}, 0L, (mask, bit) -> mask | bit))"
    completed_dfs = []
    while True:
        oversized_df = checkpoint(
            entries_df.groupBy("bucket")
            .agg(
                count("*").alias("members"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(
                (col("members") > bucket_limit) & (bit_count("varying") >= ring.size)
            )
            .select("bucket", expr(masks).alias("masks"))
        )
        if not oversized_df.count():
            return reduce(DataFrame.union, completed_dfs, entries_df)
        joined_df = lookup_join(entries_df, oversized_df, ["bucket"])
        completed_dfs.append(
            joined_df.filter("masks IS NULL").select(*entries_df.columns)
        )
        entries_df = checkpoint(
            joined_df.select("*", posexplode("masks").alias("part", "mask")).selectExpr(
                "xxhash64(bucket, part, fingerprint & mask) AS bucket",
                "start",
                "fingerprint",
            )
        )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentLayout
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's matching pairs, with fewer edges than the bucket has members."""
    chains = [
        (ring.chain_masks(length), ring.budget(length))
        for length in range(2, ring.size)
    ]
    for batch in rebatch_by_key(batches, "bucket"):
        buckets, starts, fingerprints = (
            batch[name].to_numpy() for name in ("bucket", "start", "fingerprint")
        )
        remaining_in_bucket = (
            np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
        )
        active = np.arange(len(buckets))
        nodes = fingerprints[:0]
        parents = fingerprints[:0]
        for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
            left = active = active[remaining_in_bucket[active] >= offset]
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            for masks, budget in chains:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            nodes = np.append(nodes, fingerprints[left])
            parents = np.append(parents, fingerprints[left + offset])
            if len(nodes) > MAX_PENDING_EDGES:
                nodes, parents = to_star_edges(nodes, parents)
        yield pa.record_batch(
            list(to_star_edges(nodes, parents)), names=["node", "parent"]
        )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add a ``root`` column holding the smallest ``fingerprint`` in each row's connected component.

    Fingerprints are connected if they differ by at most ``max_distance`` bits, and are deduplicated before the
    search. ``df`` is read several times, so pass a saved or checkpointed table.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // SUB_BUCKET_PARTS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS // SUB_BUCKET_PARTS - 1}"
        )
    ring = SegmentLayout(max_distance)
    entries_df = _split_oversized_buckets(
        _assign_buckets(df.select("fingerprint").distinct(), ring), ring, bucket_limit
    )
    partitioned_df = entries_df.repartition("bucket").sortWithinPartitions("bucket")
    roots_df = find_component_roots(
        partitioned_df.mapInArrow(partial(_find_bucket_edges, ring=ring), EDGE_SCHEMA)
    )
    joined_df = salted_join(df, roots_df.toDF("fingerprint", "root"), ["fingerprint"])
    return checkpoint(joined_df.withColumn("root", coalesce("root", "fingerprint")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` (the group's smallest id) for each input row.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null or duplicate id are
    grouped by their own text; a group with only null ids has a null ``component_id``. Other columns are ignored, and
    empty input gives empty output.
    """
    fingerprints_df = checkpoint(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    grouped_df = group_fingerprints(fingerprints_df, max_distance)
    min_ids_df = grouped_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    hex_col = lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0"))
    return salted_join(grouped_df, min_ids_df, ["root"]).select(
        "doc_id", hex_col.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    fingerprints_df = checkpoint(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    min_keys_df = (
        group_fingerprints(fingerprints_df, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    keyed_df = docs.select(
        document_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_df.join(min_keys_df, "key", "left_semi").select("row.*")

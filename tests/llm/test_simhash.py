"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_tuples
from tillflow.llm import simhash
from tillflow.llm.components import find_component_roots


def plain_fingerprint(text: str | None) -> int:
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: list[int], labels: list[int], max_distance: int
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    components = np.array(labels)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while not np.array_equal(
        propagated := np.where(adjacency, components, components.max()).min(axis=1),
        components,
    ):
        components = propagated
    return components.tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    base_words = generate_text("base", 600).split()
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 600, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "É",
        "é",
        "a b c " * 20_000,
        *variants,
        *variants[:3],
    ]
    texts += [generate_text(seed, 4 + seed) for seed in range(30)]
    fingerprints = list(map(plain_fingerprint, texts))
    components = brute_force_components(fingerprints, list(range(len(texts))), 3)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "component_id", "root"
    )
    assert sorted(collect_tuples(simhash.near_duplicate_groups(docs))) == [
        (doc_id, f"{value:016x}", component)
        for doc_id, (value, component) in enumerate(zip(fingerprints, components))
    ]
    assert len(set(components)) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_segment_chain_filter_has_no_false_negatives(distance):
    layout = simhash.SegmentLayout(distance)
    bit_flips = [
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    ]
    xor_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    matched = False
    for start, mask in layout.keys():
        is_candidate = xor_masks & np.uint64(mask % 2**64) == 0
        for length in range(1, layout.size + 1):
            is_candidate &= np.bitwise_count(
                xor_masks & layout.chain_masks(length)[start]
            ) <= layout.budget(length)
        matched |= is_candidate
    assert matched.all()


@pytest.mark.parametrize("distance, bucket_limit", [(3, 60), (5, simhash.BUCKET_LIMIT)])
def test_grouping_handles_skewed_buckets_and_long_chains(
    spark, setting, distance, bucket_limit
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 7)))
        for _ in range(500)
    ]
    for _ in range(60):
        chain.append(
            chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        )
    fingerprints = [value - 2**63 for value in cluster + chain]
    grouped_df = simhash.group_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint long"), distance, bucket_limit
    )
    assert sorted(collect_tuples(grouped_df)) == sorted(
        zip(fingerprints, brute_force_components(fingerprints, fingerprints, distance))
    )


@pytest.mark.parametrize("batch_rows", [1, 16])
def test_connected_components_are_independent_of_batch_size(spark, setting, batch_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (1, 0),
        (1, 0),
    ]
    roots = find_component_roots(make_df(spark, edges, "node long, parent long"))
    assert sorted(collect_tuples(roots)) == [(x, 0) for x in range(1, 100)] + [
        (x, 200) for x in (*range(201, 300), 999)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (3, text_c),
        (9, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "fingerprint", "root")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(collect_tuples(deduped_df, "doc_id", "text")) == Counter(
        [(3, text_a), (None, text_b), (3, text_c), (8, " ")]
    )
    groups = collect_tuples(
        simhash.near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert Counter(groups) == Counter(
        [(7, 3), *[(3, 3)] * 3, (None, 3), (None, None), (9, 8), (8, 8)]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []

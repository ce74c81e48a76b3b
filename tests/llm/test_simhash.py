"""Test SimHash near-deduplication against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_prose,
    reference_component_ids,
    words,
)
from tests.support import create_df, read_table
from threadmill.llm.grouping import TILE_KEYS, assign_tiles
from threadmill.llm.simhash import (
    BitPlanes,
    build_block_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_components,
)


def reference_fingerprint(text):
    tokens = words((text or "").encode().lower().decode())
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_hamming_distances(fingerprints):
    values = np.asarray(fingerprints).view(np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def generate_similar_fingerprints(n):
    """Generate up to `n` distinct fingerprints, most within a few bits of an earlier one."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flipped_bits)
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_plane_pairs_match_brute_force_in_each_range(radius):
    fingerprints = np.tile(generate_similar_fingerprints(200), 2)
    starts, stops = np.sort(
        np.random.default_rng(0).integers(
            0, len(fingerprints) + 1, (2, len(fingerprints))
        ),
        0,
    )
    actual = [
        p
        for a, b in BitPlanes(fingerprints).close_pairs(starts, stops, radius)
        for p in zip(a, b)
    ]
    pairs_within_radius = zip(
        *np.nonzero(pairwise_hamming_distances(fingerprints) <= radius)
    )
    assert sorted(actual) == [
        (a, b) for a, b in pairs_within_radius if starts[a] <= b < stops[a]
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 4), (10**7, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bits_are_excluded_by_at_least_one_mask(n_fingerprints, n_masks):
    masks = build_block_masks(n_fingerprints, 3)
    rng = random.Random(2)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_sharding_large_buckets_preserves_connected_components(spark):
    fingerprints = generate_similar_fingerprints(700)
    node_index = {fingerprint: i for i, fingerprint in enumerate(fingerprints.tolist())}
    nodes_df = create_df(
        spark, [(fingerprint,) for fingerprint in node_index], "node long"
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for a, b in build_fingerprint_edges(nodes_df, shard_size=16).collect():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = True
    assert reference_component_ids(adjacency) == reference_component_ids(
        pairwise_hamming_distances(fingerprints) <= 3
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    members_df = spark.range(9000).selectExpr(
        "id AS node", "IF(id % 3 = 0, -1, id) AS bucket"
    )
    assert (
        assign_tiles(members_df, 200)
        .groupBy(*TILE_KEYS)
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 500
    )


def test_edge_case_and_long_texts_match_reference(spark):
    long_text = generate_prose(random.Random(3), 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO words",
        long_text,
        long_text + " more",
        "x y " * 70_000,
    ]
    expected = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    actual = collect_sorted(simhash_components(create_documents_df(spark, texts)))
    assert [row.fingerprint for row in actual] == expected.view(np.int64).tolist()
    assert [row.component_id for row in actual] == reference_component_ids(
        pairwise_hamming_distances(expected) <= 3
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c, d = (generate_prose(random.Random(seed), 200) for seed in range(4))
    rows = [
        (5, a),
        (None, a),
        (7, a),
        (1, b),
        (1, b),
        (1, c),
        (None, d),
        (None, d),
        (9, None),
        (8, ""),
    ]
    docs = create_df(
        spark,
        [(*row, "k", 0) for row in rows],
        "doc_id long, text string, key string, block int",
    )
    actual = drop_near_duplicates(docs).collect()
    assert len(actual) == 5
    assert set(actual) == {
        (*row, "k", 0) for row in [(5, a), (1, b), (1, c), (None, d), (8, "")]
    }

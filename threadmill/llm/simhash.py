"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

Fingerprints within Hamming distance `radius` differ in at most `radius` blocks, so they are bucketed
by every combination of all but `radius` blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates
for Web Crawling", 2007). No matching pair is missed. Fingerprints are deduplicated before the
search, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from threadmill.llm.batches import (
    Batches,
    as_bytes,
    find_group_ends_per_row,
    map_batches,
    expand_ranges_chunked,
    rebatch_by_group,
    with_arrow_columns,
)
from threadmill.llm.grouping import (
    TILE_KEYS,
    assign_tiles,
    union_sets,
    with_component_ids,
)
from threadmill.operators.membership import filter_by_keys
from threadmill.operators.skew import salted_lookup
from threadmill.runtime import (
    keeps_only_result,
    materialize,
    materialize_measured,
    spread,
)

BITS = 64
SEED = 42

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_TARGET_BUCKET_SIZE = 256
_SHINGLE_CHUNK_SIZE = 1 << 15
_BLOCK_CHUNK_SIZE = 1 << 14


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(bits), axis=1, bitorder="little").view(
        np.uint64
    )


def _compute_majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_CHUNK_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the SimHash `fingerprint`: the bits that are set in over half of a text's shingle hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        bits = np.array(
            [_compute_majority_bits(text, shingle_words) for text in as_bytes(texts)]
        )
        return {"fingerprint": _pack_bits(bits).ravel().view(np.int64)}

    return with_arrow_columns(
        spread(docs), ["text"], compute_fingerprints, "fingerprint long"
    )


class BitPlanes:
    """Bit-sliced fingerprints: word `b` of plane `p` holds bit `p` of the 64 fingerprints in block `b`."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints
        self._planes = _pack_bits(
            _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).T
        )

    def close_pairs(
        self, starts: np.ndarray, stops: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs `(i, j)` within Hamming distance `radius`, where `starts[i] <= j < stops[i]`."""
        first_blocks = starts // _LANES
        stop_blocks = np.where(stops > starts, -(-stops // _LANES), first_blocks)
        for rows, blocks in expand_ranges_chunked(
            first_blocks, stop_blocks, _BLOCK_CHUNK_SIZE
        ):
            n_lanes_before = np.maximum(starts[rows] - blocks * _LANES, 0).astype(
                np.uint64
            )
            n_lanes_after = np.maximum((blocks + 1) * _LANES - stops[rows], 0).astype(
                np.uint64
            )
            lanes = (_ALL_LANES_MASK << n_lanes_before) & (
                _ALL_LANES_MASK >> n_lanes_after
            )
            rows, blocks, lanes = self._within(radius, rows, blocks, lanes)
            match_indices, lane_indices = np.nonzero(_unpack_bits(lanes))
            yield rows[match_indices], blocks[match_indices] * _LANES + lane_indices

    def _within(
        self, radius: int, rows: np.ndarray, blocks: np.ndarray, lanes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter each block's `lanes` to those within Hamming distance `radius` of its query row.

        Each lane has a binary counter initialised to overflow once the distance exceeds the radius.
        A carry-save adder processes two planes at a time, and a block is pruned once all of its
        lanes have overflowed.
        """
        counter_width = max(1, radius.bit_length())
        initial_count = 2**counter_width - 1 - radius
        counters = np.array(
            [lanes * np.uint64(initial_count >> i & 1) for i in range(counter_width)]
        )
        for plane in range(0, BITS, 2):
            first_diff, second_diff = (
                self._differing(p, rows, blocks) for p in (plane, plane + 1)
            )
            partial_sum = first_diff ^ second_diff
            carry = (first_diff & second_diff) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for counter_bit in counters[1:]:
                counter_bit ^= carry
                carry &= ~counter_bit
            lanes = lanes & ~carry
            if plane % 8 == 6:
                active = np.flatnonzero(lanes)
                rows, blocks, lanes, counters = (
                    rows[active],
                    blocks[active],
                    lanes[active],
                    counters[:, active],
                )
        return rows, blocks, lanes

    def _differing(
        self, plane: int, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        broadcast_bits = -(self._fingerprints[rows] >> plane & 1)
        return self._planes[plane, blocks] ^ broadcast_bits.view(np.uint64)


def _find_spanning_edges(
    batches: Batches, radius: int
) -> Iterator[dict[str, np.ndarray]]:
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        nodes, shard, bucket, low, high = (
            tiles[c].to_numpy() for c in ["node", "shard", *TILE_KEYS]
        )
        roots = np.arange(len(nodes))
        starts = np.where(
            low == high, roots + 1, find_group_ends_per_row(bucket, low, high, shard)
        )
        for a, b in BitPlanes(nodes).close_pairs(
            starts, find_group_ends_per_row(bucket, low, high), radius
        ):
            union_sets(roots, a, b)
        is_non_root = nodes[roots] != nodes
        yield {"a": nodes[roots][is_non_root], "b": nodes[is_non_root]}


def build_block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` bits match under at least one.

    More blocks give longer keys but more masks, so this uses the fewest that keep buckets small.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}.")
    key_bits = np.log2(max(n_fingerprints / _TARGET_BUCKET_SIZE, 1))
    n_blocks = min(
        max(int(np.ceil(radius * BITS / (BITS - key_bits))), radius + 1), BITS
    )
    blocks = [bits.sum() for bits in np.array_split(1 << np.arange(BITS), n_blocks)]
    return [
        int(np.bitwise_or.reduce(key_blocks))
        for key_blocks in combinations(blocks, n_blocks - radius)
    ]


def build_fingerprint_edges(
    nodes: DataFrame, radius: int = 3, shard_size: int = 4096
) -> DataFrame:
    """Return edges `(a, b)` that connect all distinct `node` fingerprints within `radius` bits."""
    masks = map(lit, build_block_masks(nodes.count(), radius))
    buckets = array(*(xxhash64(mask, col("node").bitwiseAND(mask)) for mask in masks))
    tiles = (
        assign_tiles(nodes.select("node", explode(buckets).alias("bucket")), shard_size)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "shard", "node")
    )
    return map_batches(
        tiles, partial(_find_spanning_edges, radius=radius), "a long, b long"
    )


@keeps_only_result
def simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, shard_size: int = 4096
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row of `docs`, including duplicates.

    Documents whose fingerprints differ in at most `radius` bits are connected, and `component_id`
    is the smallest id in the connected component. All texts without words share a component. Null
    ids are ignored when choosing the component id.

    Texts may be of any length. Empty input gives empty output. Other columns are ignored.

    Args:
        shard_size: Approximate number of fingerprints per bucket shard. Tasks compare shards pairwise.
    """
    doc_nodes = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    doc_nodes = materialize(doc_nodes.selectExpr("doc_id", "fingerprint AS node"))
    nodes = materialize(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = with_component_ids(
        nodes, build_fingerprint_edges(nodes, radius, shard_size)
    )
    return salted_lookup(doc_nodes, components, ["node"]).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `simhash_components`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and rows with the same id and text are interchangeable.
    """
    key = expr(
        "struct(doc_id IS NULL AS has_no_id, doc_id, xxhash64(text) AS text_hash)"
    )
    components = simhash_components(
        docs.select(key.alias("doc_id"), "text"), shingle_words, radius
    )
    canonical_counts, n_keys = materialize_measured(
        components.groupBy(col("doc_id").alias("key")).agg(
            expr("count_if(doc_id = component_id) AS n_first")
        ),
        single="count_if(n_first = 1)",
        repeated="count_if(n_first > 1)",
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))

    def filter_docs(condition: str, n_included: int) -> DataFrame:
        included = canonical_counts.filter(condition)
        excluded = canonical_counts.filter(f"NOT {condition}")
        return filter_by_keys(
            keyed_docs, included.select("key"), excluded.select("key"), n_included
        )

    deduped = filter_docs("n_first = 1", n_keys["single"])
    if n_keys["repeated"]:
        deduped = deduped.unionByName(
            filter_docs("n_first > 1", n_keys["repeated"]).dropDuplicates(["key"])
        )
    return deduped.select("row.*")

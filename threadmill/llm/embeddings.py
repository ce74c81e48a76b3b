"""Find near-duplicate embeddings with lattice hashing and verify them by exact cosine similarity.

Identical vectors are deduplicated before the search. A pair is counted in the first hash table
where it collides, so tasks emit only per-vector counts and a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, expr

from threadmill.llm.batches import (
    Batches,
    find_group_ends_per_row,
    map_batches,
    expand_ranges_chunked,
    find_group_starts,
    factorize_row_indices,
    rebatch_by_group,
    with_arrow_columns,
)
from threadmill.llm.grouping import (
    TILE_KEYS,
    assign_tiles,
    union_sets,
    with_component_ids,
)
from threadmill.llm.lattice import LatticeHash, probes_home_cell
from threadmill.operators.skew import salted_lookup
from threadmill.runtime import keeps_only_result, materialize

_PAIRS_PER_CHUNK = 1 << 19
_VALUES_PER_CHUNK = 1 << 17
_MAX_PRODUCTS_PER_PAIR = 8
_SEARCH_KEYS = ["width", "table"]
_IS_FINITE_NONZERO_SQL = """
    forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"""


def _to_matrix_and_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix and norms. Exact scaling prevents overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _hash_to_regions(
    vectors: pa.Array, hashing: LatticeHash, n_tables: int
) -> dict[str, list]:
    dims = vectors.value_lengths().to_numpy()
    regions = np.empty((len(vectors), n_tables), np.int64)
    for dim in np.unique(dims):
        matrix, norms = _to_matrix_and_norms(vectors.filter(dims == dim))
        for table in range(n_tables):
            regions[dims == dim, table] = hashing.regions(
                matrix / norms[:, None], table
            )
    return {"regions": list(regions)}


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's distinct candidate pairs, where one row probes the other's home cell."""
    shard, bucket, low, high = (
        tiles[name].to_numpy() for name in ["shard", *TILE_KEYS]
    )
    tile_ids = find_group_ends_per_row(bucket, low, high)
    # Each row is indexed under its own shard and probes the other shard if the tile has two.
    home_keys = cells[:, 0] + 2 * tile_ids + (shard > low)
    probe_keys = cells + (2 * tile_ids + (shard < high))[:, None]
    home_order = np.argsort(home_keys)
    starts, stops = (
        home_keys[home_order].searchsorted(probe_keys, side)
        for side in ("left", "right")
    )
    # Rows in the same cell would match each other twice, so probe in one direction only.
    starts[low == high, 0] = np.argsort(home_order)[low == high] + 1
    starts[shard > low, 0] = stops[shard > low, 0]
    for probe_indices, positions in expand_ranges_chunked(
        starts.ravel(), stops.ravel(), _PAIRS_PER_CHUNK
    ):
        (a, cell_indices), b = (
            np.divmod(probe_indices, cells.shape[1]),
            home_order[positions],
        )
        is_candidate = tile_ids[a] == tile_ids[b]
        reversed_pairs = np.flatnonzero((cell_indices > 0) & (a > b))
        is_candidate[reversed_pairs] &= ~probes_home_cell(
            cells, b[reversed_pairs], a[reversed_pairs]
        )
        yield a[is_candidate], b[is_candidate]


def _compute_cosine_similarities(
    matrix: np.ndarray, norms: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of rows in `a` and `b`.

    Among near-duplicates most pairs are candidates, so a single matrix product is much cheaper.
    """
    (left, i), (right, j) = factorize_row_indices(
        a, len(matrix)
    ), factorize_row_indices(b, len(matrix))
    if len(left) * len(right) <= _MAX_PRODUCTS_PER_PAIR * len(a):
        return (matrix[left] @ matrix[right].T)[i, j] / (norms[a] * norms[b])
    n_chunks = 1 + len(a) * matrix.shape[1] // _VALUES_PER_CHUNK
    chunks = zip(np.array_split(a, n_chunks), np.array_split(b, n_chunks))
    dot_products = np.concatenate(
        [np.einsum("ij,ij->i", matrix[i], matrix[j]) for i, j in chunks]
    )
    return dot_products / (norms[a] * norms[b])


def _find_similarity_links(
    tiles: pa.RecordBatch, hashing: LatticeHash
) -> dict[str, object]:
    """Return each node `a` with new links in this table, its `n_links` and component root `b`."""
    table = tiles["table"][0].as_py()
    n_copies = tiles["n_copies"].to_numpy()
    matrix, norms = _to_matrix_and_norms(tiles["embedding"])
    unit_vectors = matrix / norms[:, None]
    roots = np.arange(len(matrix))
    n_links = np.zeros(len(matrix), np.int64)
    for a, b in _generate_candidate_pairs(tiles, hashing.cells(unit_vectors, table)):
        is_link = _compute_cosine_similarities(matrix, norms, a, b) >= hashing.threshold
        a, b = a[is_link], b[is_link]
        for prev_table in range(table):
            is_new = ~hashing.meet(unit_vectors, a, b, prev_table)
            a, b = a[is_new], b[is_new]
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        union_sets(roots, a, b)
    nodes = tiles["node"]
    linked = np.flatnonzero(n_links)
    return {
        "a": nodes.take(linked),
        "b": nodes.take(roots[linked]),
        "n_links": n_links[linked],
    }


def _links(batches: Batches, hashing: LatticeHash) -> Iterator[dict[str, object]]:
    for batch in rebatch_by_group(batches, [*_SEARCH_KEYS, *TILE_KEYS]):
        starts = find_group_starts(*(batch[name].to_numpy() for name in _SEARCH_KEYS))
        for start, stop in pairwise([*starts, len(batch)]):
            yield _find_similarity_links(batch.slice(start, stop - start), hashing)


@keeps_only_result
def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.98,
    shard_size: int = 4096,
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row.

    Rows with the same label and dimension are linked if their cosine similarity is at least
    `threshold`; duplicate rows are linked to each other. `component_id` is the smallest id in the
    connected component, and the row with that id is `kept`. A row has no links if its label is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite value. A null
    id never identifies a component and is never kept.

    Supports empty input. Other columns are ignored.

    Args:
        recall: Expected recall for pairs exactly at the threshold. It is higher for closer pairs.
        shard_size: Approximate number of vectors per shard of a region. Tasks compare shard pairs.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    digest_sql = "substr(unhex(sha2(to_json(struct(label, embedding)), 256)), 1, 16)"
    keyed_df = vectors.selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label) AS label_hash",
        f"IF(label IS NOT NULL AND {_IS_FINITE_NONZERO_SQL}, {digest_sql}, NULL) AS node",
    )
    members_df = materialize(keyed_df.drop("embedding"))
    max_label_count = (
        members_df.groupBy("label_hash")
        .agg(count("node").alias("n"))
        .agg(F.max("n"))
        .first()
    )
    hashing = LatticeHash.with_regions(
        threshold, (max_label_count[0] or 0) / shard_size
    )

    distinct_df = keyed_df.groupBy("node").agg(
        F.min("vec_id").alias("first_id"),
        count("node").alias("n_copies"),
        *(any_value(name).alias(name) for name in ("label_hash", "embedding")),
    )
    compute_regions = partial(
        _hash_to_regions, hashing=hashing, n_tables=hashing.n_tables(recall)
    )
    nodes_df = materialize(
        with_arrow_columns(
            distinct_df.filter("n_copies > 0"),
            ["embedding"],
            compute_regions,
            "regions array<long>",
        )
    )
    bucketed_df = nodes_df.selectExpr(
        "*", "posexplode(regions) AS (table, region)"
    ).selectExpr(
        "node",
        "n_copies",
        "embedding",
        "table",
        "size(embedding) AS width",
        "xxhash64(label_hash, size(embedding), table, region) AS bucket",
    )
    tiles_df = (
        assign_tiles(bucketed_df, shard_size)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*_SEARCH_KEYS, *TILE_KEYS)
    )
    links_df = materialize(
        map_batches(
            tiles_df,
            partial(_links, hashing=hashing),
            "a binary, b binary, n_links long",
        )
    )

    degrees_df = links_df.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = with_component_ids(
        nodes_df.select("node", "first_id", "n_copies"), links_df
    )
    joined_df = salted_lookup(
        members_df, components_df.join(degrees_df, "node", "left"), ["node"], "left"
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(n_copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", expr("(vec_id = component_id) IS TRUE"))

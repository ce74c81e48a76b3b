"""Filter wide rows by key while shuffling as few of them as possible.

Every broadcast in this module is guarded by a row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from threadmill.operators.bloom import BloomFilter
from threadmill.operators.skew import lookup, salted_lookup
from threadmill.runtime import materialize, materialize_measured

# Each limit caps a broadcast table at roughly 200 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BITS = 1_200_000_000
MIN_BLOOM_FILTER_KEYS = 250_000

_NUMBER_BYTES = 8
# Gives a Bloom filter false positive rate of about 0.5%.
_BITS_PER_KEY = 12


def _build_broadcast_filter(
    keys_df: DataFrame, keys: Sequence[str], n_keys: int
) -> BloomFilter | None:
    """Build a broadcast Bloom filter over `keys_df`, or return None if it would be too large."""
    n_bits = n_keys * _BITS_PER_KEY
    if n_bits > MAX_BROADCAST_BITS:
        return None
    bloom = BloomFilter.of(keys_df, keys, n_bits)
    return BloomFilter(broadcast(materialize(bloom.blocks)), bloom.n_blocks)


def prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Drop nearly all rows whose key is not in `keys_df`, without shuffling `df`.

    Matching rows are always kept. This only saves work for a later exact step, so `df` is returned
    unchanged if there are too many keys. `keys_df` is counted unless `n_keys` is given.
    """
    bloom = _build_broadcast_filter(
        keys_df, keys, keys_df.count() if n_keys is None else n_keys
    )
    return bloom.passing(df, keys) if bloom else df


def prefilter_by_key_count(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Filter like `prefilter`, but use a faster broadcast semi join when `n_keys` is small."""
    if n_keys <= min(MIN_BLOOM_FILTER_KEYS, MAX_BROADCAST_KEYS):
        return lookup(df, broadcast(keys_df), keys_df.columns, "left_semi")
    bloom = _build_broadcast_filter(keys_df, keys_df.columns, n_keys)
    return bloom.passing(df, keys_df.columns) if bloom else df


def prefiltered_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup` in which rows ruled out by a Bloom filter bypass the shuffle."""
    bloom = _build_broadcast_filter(lookup_df, keys, lookup_df.count())
    if not bloom:
        return lookup(df, lookup_df, keys, "left")
    unmatched_df = bloom.probe(df, keys, "passes").filter("NOT passes").drop("passes")
    joined_df = lookup(bloom.passing(df, keys), lookup_df, keys, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def adaptive_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow `lookup_df`, using a broadcast if it has few rows and salting otherwise."""
    lookup_df, metrics = materialize_measured(lookup_df, n="count(*)")
    if metrics["n"] <= MAX_BROADCAST_KEYS:
        return lookup(df, broadcast(lookup_df), keys, how)
    return salted_lookup(df, lookup_df, keys, how)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    excluded_keys_df: DataFrame,
    n_keys: int,
    like: DataFrame | None = None,
    key_bytes: float = _NUMBER_BYTES,
) -> DataFrame:
    """Return exactly the rows whose key is one of the `n_keys` distinct rows of `keys_df`.

    Small key sets are broadcast directly. Larger ones are broadcast as a Bloom filter, along with
    its few false positives. `df` is shuffled only if those are also too large to broadcast.

    Args:
        excluded_keys_df: Distinct keys to exclude. Must cover every key of `df` not in `keys_df`.
        like: See `salted_lookup`.
        key_bytes: The mean key size. A Bloom filter uses a fixed number of bits per key, so wider
            keys lower the threshold for switching to one.
    """
    keys = keys_df.columns
    if n_keys <= min(
        MIN_BLOOM_FILTER_KEYS * _NUMBER_BYTES / key_bytes, MAX_BROADCAST_KEYS
    ):
        return lookup(df, broadcast(keys_df), keys)
    if bloom := _build_broadcast_filter(keys_df, keys, n_keys):
        false_positives, metrics = materialize_measured(
            bloom.passing(excluded_keys_df, keys), n="count(*)"
        )
        if metrics["n"] <= MAX_BROADCAST_KEYS:
            flagged_keys = broadcast(false_positives.withColumn("by_chance", lit(True)))
            flagged_df = lookup(bloom.passing(df, keys), flagged_keys, keys, "left")
            return flagged_df.filter("by_chance IS NULL").drop("by_chance")
    return salted_lookup(df, keys_df, keys, like=like)

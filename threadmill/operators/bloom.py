"""A Bloom filter stored as a DataFrame, so its size is not limited by a single machine.

Each key sets one bit in each of the eight 64-bit words of one block (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each block is a row, so building the
filter takes one aggregation, and probing it takes one join on the block index.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

_WORDS = range(8)
_BITS_PER_BLOCK = 64 * len(_WORDS)
_SAVED_SCHEMA = ", ".join(
    ["block long", *(f"word_{n} long" for n in _WORDS), "n_blocks long"]
)


def _block_and_hash_columns(keys: Sequence[str], n_blocks: int) -> list[Column]:
    """Return columns for a key's `block` index and the hash that determines its bit positions.

    `block` is made non-nullable, or the join would add a null filter that recomputes the key.
    """
    keys_sql = ", ".join(f"`{name}`" for name in keys)
    return [
        expr(f"coalesce(pmod(xxhash64({keys_sql}), {n_blocks}), 0) AS block"),
        expr(f"xxhash64(1, {keys_sql}) AS bit_hash"),
    ]


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bit_hash, {6 * word_index}) & 63 AS INT))"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of `n_blocks` blocks. `blocks` holds only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_bits: int) -> "BloomFilter":
        """Build a filter over the composite key formed by the `keys` columns.

        Ten bits per key give a false positive rate of about 1%, and sixteen about 0.1%.
        """
        n_blocks = max(1, math.ceil(n_bits / _BITS_PER_BLOCK))
        positions = df.select(*_block_and_hash_columns(keys, n_blocks))
        word_aggs = (expr(f"bit_or({_bit_mask_sql(n)}) AS word_{n}") for n in _WORDS)
        return cls(positions.groupBy("block").agg(*word_aggs), n_blocks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        saved_df = spark.read.schema(_SAVED_SCHEMA).parquet(path)
        first_row = saved_df.select("n_blocks").first()
        return cls(saved_df.drop("n_blocks"), first_row.n_blocks if first_row else 1)

    def save(self, path: str) -> None:
        self.blocks.withColumn(
            "n_blocks", lit(self.n_blocks).cast("long")
        ).write.parquet(path)

    def probe(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Add `output_col`: true if the row's key may be in the filter, false if definitely not."""
        all_bits_set = " AND ".join(
            f"(word_{n} & {_bit_mask_sql(n)}) != 0" for n in _WORDS
        )
        return (
            df.select("*", *_block_and_hash_columns(keys, self.n_blocks))
            .join(self.blocks, "block", "left")
            .select(*df.columns, expr(f"({all_bits_set}) IS TRUE").alias(output_col))
        )

    def passing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.probe(df, keys, "passes").filter("passes").drop("passes")

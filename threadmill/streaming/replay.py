"""Replay stored tables through a streaming job to backfill its state or test it."""

from collections.abc import Callable, Mapping
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from threadmill.filesystem import HadoopDirectory
from threadmill.runtime import Item, run_concurrently, create_empty_df
from threadmill.sources.inputs import read_parquet_stream
from threadmill.streaming.progress import StreamConfig


def split_into_chunks(items: list[Item], n_chunks: int = 2) -> list[list[Item]]:
    """Split `items` into `n_chunks` contiguous chunks of roughly equal size."""
    boundaries = [len(items) * i // n_chunks for i in range(n_chunks + 1)]
    return [items[start:end] for start, end in pairwise(boundaries)]


def replay(
    tables: Mapping[str, DataFrame],
    start_query: Callable[[Mapping[str, DataFrame], StreamConfig], StreamingQuery],
    work_dir: str,
    n_chunks: int = 2,
) -> None:
    """Replay `tables` as file streams, in date order and in chunks of whole days.

    Each table is read and copied once, so select only the columns that the job uses. After each
    chunk, the query resumes from its checkpoint, processes the available data and stops.

    Args:
        start_query: Starts the query, given a mapping from each table name to its stream.
        work_dir: A new directory in shared storage for the input files and the checkpoint.
    """
    spark = next(iter(tables.values())).sparkSession
    root = HadoopDirectory(spark, work_dir)

    def stage_table(name: str) -> list[tuple[str, str]]:
        staging_path = f"{work_dir}/waiting/{name}"
        df = tables[name].withColumn("day", col("batch_date"))
        df.write.parquet(staging_path, partitionBy="day")
        partitions = HadoopDirectory(spark, staging_path).subfolders()
        if not partitions:
            create_empty_df(spark, tables[name].schema).write.parquet(
                f"{work_dir}/inbox/{name}/empty"
            )
        return [(name, partition) for partition in partitions]

    staged_partitions = list(
        chain.from_iterable(run_concurrently(spark, stage_table, tables))
    )
    streams = {
        name: read_parquet_stream(spark, f"{work_dir}/inbox/{name}/*", table.schema)
        for name, table in tables.items()
    }
    for chunk in split_into_chunks(
        sorted({partition for _, partition in staged_partitions}), n_chunks
    ):
        for name, partition in staged_partitions:
            if partition in chunk:
                root.move(
                    f"waiting/{name}/{partition}",
                    f"inbox/{name}/{partition.removeprefix('day=')}",
                )
        start_query(streams, StreamConfig(f"{work_dir}/checkpoint")).awaitTermination()

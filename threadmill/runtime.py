"""Spark runtime helpers for shared scratch storage, size estimation and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from threadmill.filesystem import HadoopDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_TASK_BYTES = 32 << 10
_WELL_SPLIT_BYTES_PER_CORE = 16 << 20

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process, as with `local[8]`."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="threadmill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-process session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{_get_temp_folder().name}"


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/threadmill-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in this context in a scratch folder that is deleted on exit."""
    folder = new_shared_path(spark)
    with HadoopDirectory(spark, folder).temporary():
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def _new_scratch_path(spark: SparkSession) -> str:
    scope_folder = _scratch_folder.get()
    return (
        f"{scope_folder}/{uuid.uuid4().hex}" if scope_folder else new_shared_path(spark)
    )


def save(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fail if `path` already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to shared storage, which survives executor loss.

    Unlike a checkpoint, a table gives downstream joins accurate size statistics instead of an
    estimate that grows with each iteration. It is deleted when the enclosing `scratch_scope`,
    if any, exits.
    """
    return save(df, _new_scratch_path(df.sparkSession))


def materialize_measured(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the named SQL aggregates during the same write."""
    observation = Observation()
    metrics = (expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metrics)), observation.get


def keeps_only_result(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(transform)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        result_path = _new_scratch_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return save(transform(df, *args, **kwargs), result_path)

    return wrapper


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (on-disk size for a file scan) without reading data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few megabytes of compressed pages fit in one input split but take minutes to parse. Inputs
    large enough to saturate the cluster are returned unchanged to avoid a shuffle.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    if n_partitions < 2 or size_bytes >= n_cores * _WELL_SPLIT_BYTES_PER_CORE:
        return df
    return df.repartition(n_partitions)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

"""Shared helpers for plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadmill.feeds import FEEDS, Feed
from threadmill.runtime import run_concurrently, new_shared_path, union_all
from threadmill.sources.inputs import Inputs, with_feed
from threadmill.sources.warehouse import ParquetWarehouse
from threadmill.sources.workspace import Workspace


def init_run(spark: SparkSession, data_dir: str) -> tuple[Inputs, Workspace]:
    """Return the input tables in `data_dir` and a new output workspace."""
    return Inputs(spark, data_dir), Workspace(spark, new_shared_path(spark))


def run_per_feed(spark: SparkSession, job: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run a job for all feeds concurrently and union the results, adding a `feed` column."""
    return union_all(
        run_concurrently(spark, lambda feed: with_feed(job(feed), feed), FEEDS)
    )


def create_working_copy(
    inputs: Inputs, workspace: Workspace, feed: Feed
) -> ParquetWarehouse:
    """Create a shallow clone of the feed's warehouse without copying or modifying its files."""
    return workspace.warehouse(feed).adopt(inputs.path(f"{feed.name}_warehouse"))

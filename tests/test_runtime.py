"""Tests for scratch table locations, cleanup and concurrent job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from threadmill.filesystem import HadoopDirectory
from threadmill.plans.catalog import discover_plans
from threadmill.runtime import (
    run_concurrently,
    new_shared_path,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def session(master, checkpoint_dir=None):
    """A stand-in for a session on `master` whose `spark.checkpoint.dir` is `setting`."""
    mock_spark = Mock()
    mock_spark.conf.get.return_value = checkpoint_dir
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    return mock_spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs://cluster/scratch/")
    assert get_shared_folder(spark) == "hdfs://cluster/scratch"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_local_mode_falls_back_to_temp_dir():
    spark = session("local[8]")
    assert Path(get_shared_folder(spark).removeprefix("file:")).is_dir()
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_scope_uses_shared_folder_and_removes_only_its_own_data(
    spark, tmp_path
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_shared_path(spark)).parent == shared_dir
    outer_df = materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(outer_df).count() == 3
    assert set(shared_dir.iterdir()) == paths_before and outer_df.count() == 3
    with pytest.raises(FileExistsError), HadoopDirectory(
        spark, str(tmp_path)
    ).temporary():
        pass
    assert tmp_path.exists()


@pytest.mark.parametrize("name", ["follow_up_chains", "news_story_clusters"])
def test_iterative_plan_cleans_up_intermediate_results(spark, odd_dir, name):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    assert discover_plans()[name](spark, odd_dir).count()
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])

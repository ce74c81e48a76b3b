"""Tests for commenter erasure: which rows are deleted or kept, and which files may be removed."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    create_batch_df,
    batch_row,
    create_df,
    count_spark_jobs,
    settings,
)
from threadmill import schemas
from threadmill.cli import main
from threadmill.feeds import FORUM
from threadmill.jobs.erasure import ErasureReport, erase_commenters
from threadmill.jobs.load import LoadOptions, backfill
from threadmill.jobs.recovery import withdraw_batch
from threadmill.sources.daily import DatedTable
from threadmill.sources.manifest import Manifest
from threadmill.sources.warehouse import ParquetWarehouse

# All nicknames are synthetic.
ERASED_AUTHOR = "ab**"
SIMILAR_AUTHORS = ["AB**", "ab** ", "abcd"]

ONE_TASK_PER_FILE_CONF = {"spark.sql.files.maxPartitionBytes": "1m"}


@pytest.fixture
def stores(spark, workspace):
    """Load two days. One DAY_2 comment is dropped as a duplicate of one by `ERASED_AUTHOR`."""
    rows = [
        batch_row(f"@{ERASED_AUTHOR} {name}", DAY_1, c_author=name)
        for name in [*SIMILAR_AUTHORS, None]
    ]
    rows += [
        batch_row(text, DAY_1, c_author=ERASED_AUTHOR)
        for text in ("same", "same", None)
    ]
    rows += [
        batch_row("same", DAY_2, c_author="twin"),
        batch_row("own", DAY_2, c_author="late"),
    ]
    batches = workspace.batches(FORUM)
    target = workspace.warehouse(FORUM)
    batches.land(create_batch_df(spark, *rows), [DAY_1, DAY_2])
    backfill(batches, target, options=LoadOptions(create=True))
    return batches, target


def collect_authors(df):
    return to_multiset(row.c_author for row in df.collect())


def list_files(folder):
    return {file for file in Path(folder).rglob("*") if file.is_file()}


def find_files_with_erased_author(folder):
    parquet_files = (file for file in list_files(folder) if file.suffix == ".parquet")
    return {
        f
        for f in parquet_files
        if ERASED_AUTHOR in pq.ParquetFile(f).read()["c_author"].to_pylist()
    }


def test_erases_only_exact_matches_and_purges_current_run_files(stores, workspace):
    batches, target = stores
    assert erase_commenters([ERASED_AUTHOR], *stores) == ErasureReport(2, 3, [])
    assert collect_authors(target.read()) == to_multiset([*SIMILAR_AUTHORS, "late"])
    assert collect_authors(batches.read()) == to_multiset(
        [*SIMILAR_AUTHORS, None, "twin", "late"]
    )
    assert not find_files_with_erased_author(workspace.root)

    files_before = list_files(workspace.root)
    assert erase_commenters([ERASED_AUTHOR], *stores) == ErasureReport(0, 0, [])
    assert list_files(workspace.root) == files_before


def test_erasure_runs_one_scan_and_one_rewrite_per_table(spark, stores, tmp_path):
    undated = ParquetWarehouse(spark, str(tmp_path / "undated"))
    undated.create()
    undated.append(stores[1].read())
    # One job finds a match; a second counts the matches while rewriting the remaining rows.
    job_counts = [
        count_spark_jobs(spark, partial(table.erase, [ERASED_AUTHOR]))
        for table in (*stores, undated)
    ]
    assert job_counts == [2, 2, 2]


def test_single_write_scan_short_circuits_on_first_match(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    folder = manifest.new_folder()
    spark.range(20_000, numPartitions=2).write.parquet(str(tmp_path / folder))
    early_match_predicate = expr(
        "IF(id % 10000 < 5000, id % 10000 = 7, raise_error('read too far'))"
    )
    assert manifest.written_with([folder], spark.read, early_match_predicate) == {
        folder
    }


@pytest.mark.parametrize("n_writes", [1, 2])
def test_finds_single_match_across_files_with_nulls_and_duplicates(
    spark, workspace, n_writes
):
    target = workspace.warehouse(FORUM)
    target.create()
    other_authors = [None, None, "", *SIMILAR_AUTHORS, *SIMILAR_AUTHORS]
    padded_rows = [
        {"c_author": name, "content": "makes a larger file"} for name in other_authors
    ]
    with settings(
        spark, ONE_TASK_PER_FILE_CONF | {"spark.sql.files.maxRecordsPerFile": 1}
    ):
        for rows in [[*padded_rows, {"c_author": ERASED_AUTHOR}], padded_rows][
            :n_writes
        ]:
            target.append(create_df(spark, rows, schemas.WAREHOUSE_SCHEMA))
        assert [target.erase([name]) for name in ("nobody", ERASED_AUTHOR)] == [0, 1]
    assert collect_authors(target.read()) == to_multiset(other_authors * n_writes)


def test_counts_dated_and_undated_matches_and_preserves_other_rows(spark, stores):
    _, target = stores
    names = [ERASED_AUTHOR, ERASED_AUTHOR, None, None, ""]
    target.append(
        create_df(
            spark, [{"c_author": name} for name in names], schemas.WAREHOUSE_SCHEMA
        )
    )
    rows = [
        {"c_author": name, "batch_date": day}
        for name in names
        for day in (DAY_2, DAY_3, None)
    ]
    target.append(
        create_df(spark, rows, schemas.prepend_batch_date(schemas.WAREHOUSE_SCHEMA))
    )
    expected = to_multiset(target.read().filter(f"NOT c_author <=> '{ERASED_AUTHOR}'"))

    assert erase_commenters([ERASED_AUTHOR], *stores) == ErasureReport(10, 3, [])
    assert to_multiset(target.read()) == expected
    assert collect_authors(target.loaded_on(DAY_3)) == to_multiset([None, None, ""])


def test_empty_partitions_stay_registered_and_do_not_affect_count(spark, workspace):
    batches = workspace.batches(FORUM)
    batches.land(
        create_batch_df(spark, *[batch_row(c_author=ERASED_AUTHOR)] * 2),
        [DAY_1, DAY_2, DAY_3],
    )
    assert [batches.erase(names) for names in ([], ["nobody"], [ERASED_AUTHOR])] == [
        0,
        0,
        2,
    ]
    assert batches.days() == [DAY_1, DAY_2, DAY_3] and batches.read().isEmpty()

    batches.land(create_batch_df(spark, batch_row(c_author="replaced")), [DAY_1, DAY_2])
    batches.land(create_batch_df(spark, batch_row()), [DAY_1])
    assert batches.erase(["replaced"]) == 0 and batches.read().count() == 1


def test_later_runs_apply_stored_erasure_requests(spark, stores, workspace):
    erase_commenters([ERASED_AUTHOR], *stores)
    erased_author_df = create_batch_df(
        spark, *(batch_row(t, DAY_3, c_author=ERASED_AUTHOR) for t in ("same", "own"))
    )
    batches = workspace.batches(FORUM)
    target = workspace.warehouse(FORUM)
    assert backfill(DatedTable(erased_author_df), target).n_new == 0
    batches.land(erased_author_df, [DAY_3])
    assert collect_authors(backfill(batches, target).appended) == to_multiset(["twin"])
    withdraw_batch(
        DatedTable(batches.read().unionByName(erased_author_df)), target, DAY_2
    )
    assert collect_authors(target.read()) == to_multiset(SIMILAR_AUTHORS)
    assert not find_files_with_erased_author(workspace.root)


def test_erasure_covers_quarantined_rows_and_overwritten_partitions(
    spark, stores, workspace
):
    batches, target = stores
    withdraw_batch(batches, target, DAY_1)
    batches.land(create_batch_df(spark, batch_row("new", DAY_1)), [DAY_1])
    path_before = batches.paths()[DAY_1]
    assert erase_commenters([ERASED_AUTHOR], *stores) == ErasureReport(2, 0, [])
    assert collect_authors(target.withdrawn_rows(DAY_1)) == to_multiset(SIMILAR_AUTHORS)
    assert (
        collect_authors(target.read())
        == collect_authors(batches.read([DAY_2]))
        == to_multiset(["twin", "late"])
    )
    assert batches.paths()[DAY_1] == path_before and not find_files_with_erased_author(
        workspace.root
    )


def test_files_from_earlier_runs_are_reported_but_not_deleted(
    stores, workspace, capsys
):
    files_before = list_files(workspace.root)
    affected_files = find_files_with_erased_author(workspace.root)
    main(["erase", "--workspace", workspace.root, "--feed", "forum", ERASED_AUTHOR])
    reported_paths = json.loads(capsys.readouterr().out)["forum"]["left_to_remove"]
    assert (
        files_before <= list_files(workspace.root)
        and find_files_with_erased_author(workspace.root) == affected_files
    )
    assert all(
        any(file.is_relative_to(path) for path in reported_paths)
        for file in affected_files
    )
    assert collect_authors(workspace.warehouse(FORUM).read()) == to_multiset(
        [*SIMILAR_AUTHORS, "late"]
    )


def test_adopted_files_are_unregistered_and_reported_until_deleted(
    spark, stores, tmp_path
):
    batches, source = stores
    source.read().write.parquet(str(tmp_path / "theirs"))
    files_before = list_files(tmp_path / "theirs")
    target = ParquetWarehouse(spark, str(tmp_path / "ours")).adopt(
        str(tmp_path / "theirs")
    )
    for _ in range(2):
        (reported_path,) = erase_commenters(
            [ERASED_AUTHOR], batches, target
        ).left_to_remove
        assert (
            reported_path.endswith("/theirs")
            and list_files(tmp_path / "theirs") == files_before
        )
    assert collect_authors(target.read()) == to_multiset([*SIMILAR_AUTHORS, "late"])


@pytest.mark.parametrize("n_published", [0, 1, 2])
def test_interrupted_erasure_preserves_other_rows(
    stores, workspace, monkeypatch, n_published
):
    def collect_other_rows():
        return [
            to_multiset(store.read().filter(f"NOT c_author <=> '{ERASED_AUTHOR}'"))
            for store in stores
        ]

    expected = collect_other_rows()
    remaining_saves = [Manifest.save] * n_published
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Manifest, "save", lambda *args: remaining_saves.pop()(*args))
        erase_commenters([ERASED_AUTHOR], *stores)
    assert collect_other_rows() == expected
    erase_commenters([ERASED_AUTHOR], *stores)
    assert collect_other_rows() == expected and not find_files_with_erased_author(
        workspace.root
    )

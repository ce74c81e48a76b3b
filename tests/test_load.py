"""Tests for load behavior against the Parquet and database warehouses."""

import hashlib
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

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
from threadmill.feeds import FORUM, NEWS
from threadmill.jobs.load import (
    MAX_DAYS_COUNTED_IN_WRITE,
    LoadOptions,
    backfill,
    incremental_load,
    load_days,
    rows_to_append,
)
from threadmill.sources.daily import DatedTable, MissingDayError
from threadmill.sources.flat_files import batch_files
from threadmill.sources.inputs import Inputs
from threadmill.sources.manifest import ConcurrentWriteError
from threadmill.sources.warehouse import ParquetWarehouse

CREATE_OPTIONS = LoadOptions(create=True)


@pytest.fixture
def in_parquet(workspace):
    return workspace.warehouse(FORUM)


@pytest.fixture(params=["in_parquet", "in_database"])
def target(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def batches(spark):
    return lambda *rows: DatedTable(create_batch_df(spark, *rows))


def test_news_load_reads_previous_day_and_fails_if_batch_is_missing(
    batches, in_parquet
):
    source = batches(batch_row("first"), batch_row("second", DAY_2))
    assert incremental_load(
        NEWS, DAY_2, source, in_parquet, CREATE_OPTIONS
    ).n_new_by_day == {DAY_1: 1}
    with pytest.raises(MissingDayError):
        incremental_load(NEWS, DAY_1, source, in_parquet)


def test_backfill_matches_sequential_daily_loads(spark, odd_dir, workspace):
    source = DatedTable(Inputs(spark, odd_dir).batches(FORUM))
    backfill_table = workspace.warehouse(FORUM)
    daily_table = workspace.warehouse(NEWS)
    day_4 = DAY_3 + timedelta(days=1)
    report = backfill(source, backfill_table, DAY_1, day_4, CREATE_OPTIONS)

    counts = {
        day: load_days(source, daily_table, [day], CREATE_OPTIONS).n_new
        for day in (DAY_1, DAY_2, DAY_3)
    }
    assert (report.n_new_by_day, report.missing_days) == (counts, [day_4])
    assert to_multiset(backfill_table.read()) == to_multiset(daily_table.read())


def test_restart_does_not_drop_or_duplicate_rows_with_same_fingerprint(
    batches, workspace
):
    source = batches(*[batch_row()] * 4)
    interrupted_writer = workspace.warehouse(FORUM)
    interrupted_writer.create()
    interrupted_writer.stage(
        rows_to_append(source.read([DAY_1]), interrupted_writer.read()).limit(2)
    )

    assert backfill(source, workspace.warehouse(FORUM)).n_new == 4
    assert workspace.warehouse(FORUM).read().count() == 4


def test_multi_day_load_counts_rows_without_extra_spark_job(spark, batches, workspace):
    source = batches(batch_row(), batch_row(), batch_row("later", DAY_2))
    warehouse = workspace.warehouse(FORUM)
    baseline = workspace.warehouse(NEWS)
    warehouse.create()
    baseline.create()
    days = source.days()
    batch = source.read(days)
    n_append_jobs = count_spark_jobs(
        spark, lambda: baseline.append(rows_to_append(batch, baseline.read()))
    )
    assert (
        count_spark_jobs(spark, lambda: load_days(source, warehouse, days))
        == n_append_jobs
    )


@pytest.mark.parametrize(
    "n_days", [0, 3, MAX_DAYS_COUNTED_IN_WRITE, MAX_DAYS_COUNTED_IN_WRITE + 1]
)
def test_restart_reports_daily_row_counts_for_any_number_of_days(
    batches, in_parquet, n_days
):
    n_copies = {DAY_1 + timedelta(days=n): (n + 1) % 3 for n in range(n_days)}
    rows = [batch_row(str(day), day) for day, n in n_copies.items() for _ in range(n)]
    source = batches(
        *rows, *(batch_row(None, day) for day in n_copies), batch_row("no day", None)
    )
    backfill(source, in_parquet, last_day=DAY_1, options=CREATE_OPTIONS)

    expected = {day: n if day > DAY_1 else 0 for day, n in n_copies.items()}
    assert backfill(source, in_parquet).n_new_by_day == expected
    assert in_parquet.read().count() == len(rows)


def test_second_commit_of_concurrent_loads_is_rejected(batches, workspace):
    source = batches(batch_row())
    stale_writer = workspace.warehouse(FORUM)
    stale_writer.create()
    pending_df = rows_to_append(source.read([DAY_1]), stale_writer.read())
    load_days(source, workspace.warehouse(FORUM), [DAY_1])
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(pending_df)
    assert stale_writer.read().count() == 1


def test_corrupt_table_is_not_treated_as_empty(spark, batches, workspace, in_parquet):
    load_days(batches(batch_row()), in_parquet, [DAY_1], CREATE_OPTIONS)
    (file,) = Path(workspace.root).rglob("*.parquet")
    assert pq.read_schema(file).names == list(schemas.WAREHOUSE_COLUMNS)
    # Simulate file corruption.
    file.write_bytes(b"not a Parquet file")
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": True}
    with settings(spark, ignore_corrupt_conf), pytest.raises(Py4JJavaError):
        load_days(batches(batch_row()), in_parquet, [DAY_1], CREATE_OPTIONS)


def test_table_is_not_created_over_existing_data(spark, odd_dir, batches, tmp_path):
    Inputs(spark, odd_dir).warehouse(FORUM).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileExistsError, match="adopt"):
        backfill(
            batches(batch_row()),
            ParquetWarehouse(spark, f"{tmp_path}/plain"),
            options=CREATE_OPTIONS,
        )


def test_load_without_new_rows_adds_no_write_directory(batches, workspace, in_parquet):
    for _ in range(3):
        load_days(batches(batch_row()), in_parquet, [DAY_1], CREATE_OPTIONS)
    assert len(list(Path(workspace.root).rglob("write=*"))) == 1


@pytest.mark.parametrize("values", [[], [None], [None, "", "twice", "twice"]])
def test_append_does_not_read_back_written_files(spark, workspace, in_parquet, values):
    df = create_df(spark, [(value,) * 9 for value in values], schemas.WAREHOUSE_SCHEMA)
    in_parquet.create()
    assert count_spark_jobs(spark, lambda: in_parquet.append(df)) == 1
    assert to_multiset(in_parquet.read()) == to_multiset(df)
    assert len(list(Path(workspace.root).rglob("write=*"))) == bool(values)


def test_daily_load_counts_rows_without_extra_spark_job(spark, batches, workspace):
    source = batches(batch_row(), batch_row(), batch_row("other"))
    warehouse = workspace.warehouse(FORUM)
    baseline = workspace.warehouse(NEWS)
    warehouse.create()
    baseline.create()
    batch = source.read([DAY_1])
    n_append_jobs = count_spark_jobs(
        spark, lambda: baseline.append(rows_to_append(batch, baseline.read()))
    )
    assert (
        count_spark_jobs(
            spark, lambda: incremental_load(FORUM, DAY_1, source, warehouse)
        )
        == n_append_jobs
    )


def test_empty_batch_skips_warehouse_scan(
    spark, batches, workspace, in_parquet, tmp_path
):
    load_days(batches(batch_row()), in_parquet, [DAY_1], CREATE_OPTIONS)
    files = batch_files(spark, str(tmp_path), FORUM)
    untyped_table = pa.table({name: pa.nulls(0) for name in schemas.BATCH_COLUMNS})
    pq.write_table(untyped_table, files.path(DAY_2))
    (warehouse_file,) = Path(workspace.root).rglob("*.parquet")
    # Deliberately corrupt the warehouse file so that any attempt to read it fails.
    warehouse_file.write_bytes(b"not a Parquet file")
    assert incremental_load(FORUM, DAY_2, files, in_parquet).n_new_by_day == {DAY_2: 0}


def test_small_corrupt_batch_is_not_treated_as_empty(spark, in_parquet, tmp_path):
    files = batch_files(spark, str(tmp_path), FORUM)
    # Simulate file corruption.
    Path(files.path(DAY_1)).write_bytes(b"not a Parquet file")
    with pytest.raises(Py4JJavaError):
        incremental_load(FORUM, DAY_1, files, in_parquet, CREATE_OPTIONS)


def test_load_prunes_other_date_partitions(spark, tmp_path, in_parquet):
    path = str(tmp_path / "by_day")
    create_batch_df(spark, batch_row(), batch_row("x", DAY_3)).write.parquet(
        path, partitionBy="batch_date"
    )
    for file in tmp_path.glob(f"by_day/batch_date={DAY_3}/*.parquet"):
        # Deliberately corrupt the other partition so that any attempt to read it fails.
        file.write_bytes(b"not a Parquet file")
    df = spark.read.schema(schemas.DATED_BATCHES_SCHEMA).parquet(path)
    assert (
        incremental_load(FORUM, DAY_1, DatedTable(df), in_parquet, CREATE_OPTIONS).n_new
        == 1
    )
    assert backfill(DatedTable(df), in_parquet, DAY_1, DAY_2).missing_days == [DAY_2]


def test_adopt_requires_new_table_and_matching_schema(odd_dir, in_parquet):
    with pytest.raises(ValueError, match="dup_hash"):
        in_parquet.adopt(f"{odd_dir}/forum_batches.parquet")
    in_parquet.adopt(f"{odd_dir}/forum_warehouse.parquet")
    with pytest.raises(FileExistsError):
        in_parquet.adopt(f"{odd_dir}/news_warehouse.parquet")


def test_once_per_fingerprint_keeps_first_row_and_is_idempotent(batches, in_parquet):
    source = batches(
        batch_row(c_author="b"), batch_row(c_author="a"), batch_row(c_author="a")
    )
    options = LoadOptions(once_per_fingerprint=True, create=True)
    assert [backfill(source, in_parquet, options=options).n_new for _ in "12"] == [1, 0]
    assert in_parquet.read().first().c_author == "a"

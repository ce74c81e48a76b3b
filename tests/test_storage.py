"""Tests for table storage: round trips, overwrites and incomplete writes."""

import csv
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, upper

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    create_arrow_table,
    to_multiset,
    create_batch_df,
    batch_row,
    create_df,
    settings,
)
from threadmill import schemas
from threadmill.feeds import FORUM, NEWS
from threadmill.sources.daily import (
    DatedTable,
    MissingDayError,
    read_batch,
    write_batch,
)
from threadmill.sources.flat_files import batch_files, open_url_list_store
from threadmill.sources.keyed import KeyedTable
from threadmill.sources.layouts import read_url_list, write_url_list
from threadmill.sources.manifest import (
    ConcurrentWriteError,
    Manifest,
    find_orphan_folders,
)
from threadmill.sources.warehouse import MissingTableError

EDGE_CASE_URLS = [
    "a,b",
    '"quoted"',
    'mid"quote',
    " padded ",
    "엔진+오일🚗",
    "back\\slash\\",
    "line\nfeed",
    "carriage\r\nreturn\r",
    "#fragment",
    "community_list",
    "NULL",
    "a,b",
]


def collect_comment_texts(df):
    return sorted(row.c_content for row in df.collect())


def test_url_lists_round_trip_as_standard_csv(spark, workspace):
    rows = [(DAY_1, url) for url in [*EDGE_CASE_URLS, None, "", "\u3000"]]
    store = workspace.url_lists(FORUM)
    store.land(
        create_df(spark, rows, "batch_date date, url string").coalesce(1),
        [DAY_1, DAY_2],
    )

    assert to_multiset(store.read()) == to_multiset(
        (DAY_1, url) for url in EDGE_CASE_URLS
    )
    for day, urls in {DAY_1: EDGE_CASE_URLS, DAY_2: []}.items():
        (file,) = Path(store.paths()[day]).glob("*.csv")
        with file.open(newline="", encoding="utf-8") as csv_file:
            assert list(csv.reader(csv_file)) == [
                ["community_list"],
                *([url] for url in urls),
            ]


def test_read_url_list_requires_matching_header(spark, tmp_path):
    path = str(tmp_path / "queue")
    urls_df = create_df(spark, [(url,) for url in EDGE_CASE_URLS], "url string")
    write_url_list(urls_df, path, NEWS.list_header)
    assert to_multiset(read_url_list(spark, path, NEWS.list_header)) == to_multiset(
        urls_df
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_url_list(spark, path, FORUM.list_header).collect()


def test_land_overwrites_only_requested_partitions(spark, workspace):
    store = workspace.batches(FORUM)
    store.land(
        create_batch_df(spark, batch_row("a"), batch_row("b", DAY_2)), [DAY_1, DAY_2]
    )
    store.land(
        create_batch_df(spark, batch_row("c", DAY_2), batch_row("stray")), [DAY_2]
    )
    assert collect_comment_texts(store.read()) == ["a", "c"]

    store.land(create_batch_df(spark), [DAY_2])
    assert store.days() == [DAY_1, DAY_2]
    assert collect_comment_texts(store.read()) == ["a"]
    assert collect_comment_texts(
        spark.read.parquet(*find_orphan_folders(spark, workspace.root))
    ) == ["c"]
    for folder in store.paths().values():
        file = next(Path(folder).glob("*.parquet"))
        assert pq.read_schema(file).names == list(schemas.BATCH_COLUMNS)


def test_feeds_are_isolated_and_missing_day_raises(spark, tmp_path):
    batch_df = create_batch_df(
        spark, batch_row(None), batch_row(""), batch_row("")
    ).drop("batch_date")
    write_batch(batch_df, str(tmp_path), FORUM, DAY_2)
    assert to_multiset(read_batch(spark, str(tmp_path), FORUM, DAY_2)) == to_multiset(
        batch_df
    )
    for feed, day in [(FORUM, DAY_1), (NEWS, DAY_2)]:
        with pytest.raises(MissingDayError):
            read_batch(spark, str(tmp_path), feed, day)
    with pytest.raises(MissingDayError):
        DatedTable(create_batch_df(spark, batch_row())).read([DAY_1, DAY_2])


def test_uncommitted_writes_are_not_visible(spark, workspace):
    store = workspace.batches(FORUM)
    store.land(create_batch_df(spark, batch_row("kept")), [DAY_1])
    updates_df = create_batch_df(spark, batch_row("lost"), batch_row("lost", DAY_2))
    store.stage(updates_df)
    with pytest.raises(Exception, match="stopped"):
        failing_df = updates_df.withColumn(
            "title", raise_error("stopped").cast("string")
        )
        store.land(failing_df, [DAY_1, DAY_2])
    assert store.days() == [DAY_1]
    assert collect_comment_texts(store.read()) == ["kept"]


def test_reads_use_snapshot_isolation(spark, workspace):
    store = workspace.batches(FORUM)
    store.land(create_batch_df(spark, batch_row("old")), [DAY_1])
    snapshot_df = store.read()
    store.land(snapshot_df.withColumn("c_content", upper("c_content")), [DAY_1])
    assert (
        collect_comment_texts(snapshot_df),
        collect_comment_texts(store.read()),
    ) == (["old"], ["OLD"])


def test_store_is_relocatable(spark, tmp_path):
    write_batch(
        create_batch_df(spark, batch_row()), str(tmp_path / "here"), FORUM, DAY_1
    )
    shutil.copytree(tmp_path / "here", tmp_path / "over there")
    copied_df = read_batch(spark, f"file:{tmp_path}/over there", FORUM, DAY_1)
    assert collect_comment_texts(copied_df) == ["hello"]
    assert all("/here/" not in file for file in copied_df.inputFiles())


def test_flat_batches_use_filename_date_and_allow_untyped_empty_files(spark, tmp_path):
    untyped_table = pa.table({name: pa.nulls(0) for name in schemas.BATCH_COLUMNS})
    pq.write_table(
        create_arrow_table([batch_row()], schemas.BATCH_SCHEMA),
        tmp_path / "20240301_news.parquet",
    )
    pq.write_table(untyped_table, tmp_path / "20240302_news.parquet")
    pq.write_table(untyped_table, tmp_path / "20240303_community.parquet")
    store = batch_files(spark, str(tmp_path), NEWS)

    assert store.days() == [DAY_1, DAY_2]
    assert [row.asDict() for row in store.read(store.days()).collect()] == [batch_row()]
    with pytest.raises(MissingDayError):
        store.read([DAY_3])


def test_overwriting_flat_batch_archives_previous_file(spark, tmp_path):
    pq.write_table(
        create_arrow_table([batch_row("old")], schemas.BATCH_SCHEMA),
        tmp_path / "20240301_news.parquet",
    )
    store = batch_files(spark, str(tmp_path), NEWS)
    store.land(create_batch_df(spark, batch_row("other day")), DAY_2)
    store.land(create_batch_df(spark), DAY_1)
    assert store.days() == [DAY_1, DAY_2] and collect_comment_texts(
        store.read(store.days())
    ) == ["other day"]
    assert len(list(tmp_path.glob("_replaced/*/20240301_news.parquet"))) == 1


def test_corrupt_flat_file_raises_instead_of_reading_as_empty(spark, tmp_path):
    # These corrupt files are synthetic.
    (tmp_path / "20240301_news.parquet").write_bytes(b"")
    (tmp_path / "20240302_news.parquet").write_bytes(b"not a Parquet file")
    store = batch_files(spark, str(tmp_path), NEWS)
    for day in (DAY_1, DAY_2):
        ignore_corrupt_files = settings(
            spark, {"spark.sql.files.ignoreCorruptFiles": True}
        )
        with ignore_corrupt_files, pytest.raises((MissingDayError, Py4JJavaError)):
            store.read([day]).collect()


def test_incomplete_export_is_ignored(spark, tmp_path):
    (tmp_path / "20240301_news.parquet" / "_temporary").mkdir(parents=True)
    store = batch_files(spark, str(tmp_path), NEWS)
    assert store.days() == [] and store.read([]).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_externally_written_url_lists_are_read_unchanged(spark, tmp_path, line_end):
    urls = [url for url in EDGE_CASE_URLS if "\n" not in url]
    with (tmp_path / "20240302_community_URL.csv").open(
        "w", newline="", encoding="utf-8"
    ) as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [u] for u in ["community_list", *urls]
        )
    actual_df = open_url_list_store(spark, str(tmp_path), FORUM).read([DAY_2])
    assert to_multiset(actual_df) == to_multiset((DAY_2, url) for url in urls)


def test_manifest_loads_latest_version_and_rejects_stale_writer(spark, tmp_path):
    writer = Manifest(spark, str(tmp_path))
    stale_writer = Manifest(spark, str(tmp_path))
    assert stale_writer.load() is None
    for number in range(20):
        writer.save({"number": number})
        assert Manifest(spark, str(tmp_path)).load() == {"number": number}
    with pytest.raises(ConcurrentWriteError):
        stale_writer.save({})


def get_partition_dirs(table):
    return {Path(file).parent.name for file in table.read().inputFiles()}


def test_keyed_table_keeps_latest_row_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], fan_in=2)
    with pytest.raises(MissingTableError):
        table.read()
    for rows in (
        [("a", 9), (None, 1)],
        [("a", 2), ("b", 3)],
        [],
        [("b", None)],
        [(None, 0)],
    ):
        table.merge(create_df(spark, rows, "k string, v int").coalesce(1))
    assert to_multiset(table.read()) == to_multiset([("a", 2), ("b", None), (None, 0)])
    orphan_dirs = {
        Path(folder).name for folder in find_orphan_folders(spark, str(tmp_path))
    }
    assert len(get_partition_dirs(table)) <= 3
    assert orphan_dirs == {
        folder.name for folder in tmp_path.glob("write=*")
    } - get_partition_dirs(table)


def test_small_merges_do_not_rewrite_large_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], fan_in=2)
    table.merge(spark.range(20_000).selectExpr("id AS k", "xxhash64(id) AS v"))
    initial_dirs = get_partition_dirs(table)
    for i in range(6):
        table.merge(create_df(spark, [(i % 2, i)], "k long, v long"))
    assert (
        initial_dirs < get_partition_dirs(table) and len(get_partition_dirs(table)) <= 4
    )
    assert to_multiset(table.read().filter("k < 2")) == to_multiset([(0, 4), (1, 5)])


def test_keyed_table_ignores_replayed_batch(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["k"], lambda grouped: grouped.agg(F.sum("n").alias("n"))
    )
    for batch_id in ("first", "first", "second", "second"):
        assert (
            table.merge(
                create_df(spark, [("a", 1)], "k string, n long"), batch_id
            ).count()
            == 1
        )
    assert to_multiset(table.read()) == to_multiset([("a", 2)])

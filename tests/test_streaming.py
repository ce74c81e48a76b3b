"""Tests for streaming jobs with late or out-of-order input and replay after a lost commit."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import DAYS
from tests.slow_plans import ReferencePlans
from tests.support import (
    DAY_1,
    DAY_2,
    create_arrow_table,
    to_multiset,
    batch_row,
    run_sql,
)
from threadmill import schemas
from threadmill.feeds import FEEDS, FORUM
from threadmill.jobs.load import LoadOptions
from threadmill.plans import sql, streams
from threadmill.sources.daily import filter_by_days
from threadmill.sources.flat_files import batch_files
from threadmill.sources.inputs import Inputs, union_feeds, read_parquet_stream
from threadmill.streaming.captures import CaptureHealth, ExtractedPages, FetchStatus
from threadmill.streaming.load import start_load
from threadmill.streaming.progress import StreamConfig
from threadmill.streaming.registers import ThreadStates, UrlRegistry


class ReplayHarness:
    """Writes stream input as files and runs a job, replaying the last micro-batch of each run."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        self.streams = {}

    def deliver(self, name, df):
        df.write.mode("append").parquet(f"{self._folder}/{name}")
        self.streams[name] = read_parquet_stream(
            self._spark, f"{self._folder}/{name}", df.schema
        )

    def run(self, start_query):
        config = StreamConfig(f"{self._folder}/checkpoint")
        start_query(config).awaitTermination()
        self._forget_last_commit(Path(config.checkpoint, "commits"))
        replay_query = start_query(config)
        replay_query.awaitTermination()
        assert "addBatch" in replay_query.recentProgress[0]["durationMs"]

    @staticmethod
    def _forget_last_commit(commits_dir):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def rehearsal(spark, tmp_path):
    return ReplayHarness(spark, tmp_path / "rehearsal")


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


def get_expected_rows(inputs, plan_name):
    return to_multiset(run_sql(inputs.folder, sql.load_statements()[plan_name])[1])


def split_captures(captures_df):
    """Split captures in two by ID parity, spreading each day and a page's retries across both."""
    return [captures_df.filter(f"capture_id % 2 = {remainder}") for remainder in (1, 0)]


def test_running_stream_loads_new_flat_batch_files(spark, workspace, tmp_path):
    inserted_rows = []
    query = start_load(
        batch_files(spark, str(tmp_path), FORUM),
        workspace.warehouse(FORUM),
        StreamConfig(str(tmp_path / "checkpoint"), every="100 milliseconds"),
        LoadOptions(create=True),
        lambda df: inserted_rows.extend(df.select("batch_date", "c_content").collect()),
    )
    try:
        for date_str, comments in {"20240301": "aa", "20240302": "ab"}.items():
            batch = create_arrow_table(map(batch_row, comments), schemas.BATCH_SCHEMA)
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(tmp_path / f"{date_str}_community.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert inserted_rows == [(DAY_1, "a"), (DAY_1, "a"), (DAY_2, "b")]


def test_multipart_batch_spanning_triggers_loads_only_when_complete(
    spark, workspace, tmp_path
):
    def run_trigger_and_count_rows():
        source = batch_files(spark, str(tmp_path), FORUM)
        target = workspace.warehouse(FORUM)
        config = StreamConfig(str(tmp_path / "checkpoint"))
        start_load(source, target, config, LoadOptions(create=True)).awaitTermination()
        return target.read().count()

    batch_dir = tmp_path / "20240301_community.parquet"
    batch_dir.mkdir()
    for author in "ab":
        part = create_arrow_table([batch_row(c_author=author)], schemas.BATCH_SCHEMA)
        pq.write_table(part, batch_dir / f"part-{author}.parquet")
        assert run_trigger_and_count_rows() == 0
    batch_dir.with_suffix(".parquet.done").write_text("\n")
    assert run_trigger_and_count_rows() == 2


@pytest.mark.parametrize(
    "monitor", [streams.stream_capture_health, streams.stream_url_capture_match]
)
def test_monitoring_does_not_write_html_or_modify_spark_conf(
    spark, odd_dir, monkeypatch, monitor
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    monkeypatch.setattr(spark.conf, "set", None)
    monitor(spark, odd_dir)
    files = [
        file
        for folder in set(shared_dir.iterdir()) - paths_before
        for file in folder.rglob("*.parquet")
    ]
    assert files and all(
        {"html", "comments_html"}.isdisjoint(pq.read_schema(f).names) for f in files
    )


def test_each_capture_is_extracted_or_rejected_exactly_once(
    spark, inputs, rehearsal, tmp_path
):
    extracted = ExtractedPages(spark, str(tmp_path / "out"))
    for split_index in (0, 1):
        for feed in FEEDS:
            rehearsal.deliver(
                feed.name, split_captures(inputs.pages(feed))[split_index]
            )
        rehearsal.run(
            lambda config: extracted.start(
                {f: rehearsal.streams[f.name] for f in FEEDS}, config
            )
        )

    reference = ReferencePlans(inputs.folder)
    assert to_multiset(extracted.rows()) == to_multiset(reference.accepted_comments())
    accepted = to_multiset(row[:2] for row in reference.accepted_captures())
    rejected = to_multiset(extracted.rejects().select("feed", "capture_id"))
    assert accepted + rejected == to_multiset(
        union_feeds(inputs.pages).select("feed", "capture_id")
    )
    reasons = {row.reason for row in extracted.rejects().collect()}
    assert reasons == {"fetch_failed", "no_title", "no_datetime", "no_content"}


def test_url_registry_does_not_double_count_on_replay(
    spark, inputs, rehearsal, tmp_path
):
    registry = UrlRegistry(spark, str(tmp_path / "out"))
    for listings_df in split_captures(inputs.listings()):
        rehearsal.deliver("listings", listings_df)
        rehearsal.run(
            partial(registry.start, inputs.sources(), rehearsal.streams["listings"])
        )
    assert to_multiset(registry.read()) == to_multiset(
        ReferencePlans(inputs.folder).stream_new_urls()
    )


def test_late_captures_are_counted_in_event_time_window(
    spark, inputs, rehearsal, tmp_path
):
    health = CaptureHealth(spark, str(tmp_path / "out"))
    for captures_df in split_captures(union_feeds(inputs.pages)):
        rehearsal.deliver("captures", captures_df)
        rehearsal.run(partial(health.start, rehearsal.streams["captures"]))
    assert to_multiset(health.read()) == get_expected_rows(
        inputs, "stream_capture_health"
    )


def test_late_batch_backdates_thread_growth(spark, inputs, rehearsal, tmp_path):
    states = ThreadStates(spark, str(tmp_path / "out"))
    for days in (DAYS[3:], DAYS[:3]):
        rehearsal.deliver("batches", filter_by_days(inputs.batches(FORUM), days))
        rehearsal.run(partial(states.start, rehearsal.streams["batches"]))
    assert to_multiset(states.read()) == get_expected_rows(
        inputs, "stream_thread_state"
    )


def test_captures_match_listed_urls_regardless_of_arrival_order(
    spark, inputs, rehearsal, tmp_path
):
    status = FetchStatus(spark, str(tmp_path / "out"))
    sources = rehearsal.streams
    for feed, captures_df in zip(
        FEEDS, split_captures(union_feeds(inputs.pages)), strict=True
    ):
        rehearsal.deliver("urls", inputs.url_lists().filter(f"feed = '{feed.name}'"))
        rehearsal.deliver("captures", captures_df)
        rehearsal.run(
            lambda config: status.start(sources["urls"], sources["captures"], config)
        )
    assert to_multiset(status.read()) == get_expected_rows(
        inputs, "stream_url_capture_match"
    )

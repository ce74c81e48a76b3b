"""Plans that replay the input tables through streaming jobs, restarting each job halfway."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from threadmill.feeds import FEEDS, FORUM, Feed
from threadmill.operators.captures import replace_html_with_size
from threadmill.plans.common import init_run, run_per_feed, create_working_copy
from threadmill.runtime import create_empty_df, spread, union_all
from threadmill.schemas import BATCH_COLUMNS, WAREHOUSE_SCHEMA, prepend_batch_date
from threadmill.sources.daily import collect_distinct_days
from threadmill.sources.inputs import Inputs, union_feeds
from threadmill.streaming.captures import CaptureHealth, ExtractedPages, FetchStatus
from threadmill.streaming.load import start_load
from threadmill.streaming.progress import StreamConfig, create_stream_session
from threadmill.streaming.registers import ThreadStates, UrlRegistry
from threadmill.streaming.replay import split_into_chunks, replay


def _read_fetch_logs(inputs: Inputs) -> dict[str, DataFrame]:
    return {feed.name: replace_html_with_size(inputs.pages(feed)) for feed in FEEDS}


def _union_capture_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    return union_feeds(lambda feed: streams[feed.name])


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each feed's batches as they arrive and return the appended rows."""
    inputs, workspace = init_run(spark, data_dir)

    def load(feed: Feed) -> DataFrame:
        target = create_working_copy(inputs, workspace, feed)
        store = workspace.batches(feed)
        config = StreamConfig(workspace.path(f"progress/{feed.name}"))
        batches = inputs.batches(feed)
        appended = [create_empty_df(spark, prepend_batch_date(WAREHOUSE_SCHEMA))]
        staged = store.stage(batches)
        for days in filter(None, split_into_chunks(collect_distinct_days(batches))):
            store.publish(staged, days)
            start_load(
                store, target, config, on_append=appended.append
            ).awaitTermination()
        return union_all(appended).select("batch_date", "dup_hash", *BATCH_COLUMNS)

    return run_per_feed(spark, load)


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comment rows from incoming captures, quarantining invalid pages."""
    inputs, workspace = init_run(spark, data_dir)
    extracted = ExtractedPages(spark, workspace.path("extracted"))
    replay(
        {feed.name: spread(inputs.pages(feed)) for feed in FEEDS},
        lambda streams, config: extracted.start(
            {f: streams[f.name] for f in FEEDS}, config
        ),
        workspace.path("replay"),
    )
    return extracted.rows()


def stream_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a registry of all post URLs found in incoming listings."""
    inputs, workspace = init_run(spark, data_dir)
    registry = UrlRegistry(spark, workspace.path("url_register"))
    replay(
        {"listings": inputs.listings()},
        lambda streams, config: registry.start(
            inputs.sources(), streams["listings"], config
        ),
        workspace.path("replay"),
    )
    return registry.read()


def stream_capture_health(
    spark: SparkSession, data_dir: str, state_partitions: int = 4
) -> DataFrame:
    """Aggregate fetch attempts, failures and volume per feed in five-minute windows."""
    inputs, workspace = init_run(
        create_stream_session(spark, state_partitions), data_dir
    )
    health = CaptureHealth(spark, workspace.path("capture_health"))
    replay(
        _read_fetch_logs(inputs),
        lambda streams, config: health.start(_union_capture_streams(streams), config),
        workspace.path("replay"),
    )
    return health.read()


def stream_thread_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each forum thread's size and last growth as batches arrive, and return the states."""
    inputs, workspace = init_run(spark, data_dir)
    states = ThreadStates(spark, workspace.path("thread_states"))
    replay(
        {
            "batches": inputs.batches(FORUM).select(
                "url", "c_author", "c_content", "batch_date"
            )
        },
        lambda streams, config: states.start(streams["batches"], config),
        workspace.path("replay"),
    )
    return states.read()


def stream_url_capture_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the listed URL stream against the capture stream and return each URL's fetch status."""
    inputs, workspace = init_run(spark, data_dir)
    status = FetchStatus(spark, workspace.path("fetch_status"))
    replay(
        {"urls": inputs.url_lists(), **_read_fetch_logs(inputs)},
        lambda streams, config: status.start(
            streams["urls"], _union_capture_streams(streams), config
        ),
        workspace.path("replay"),
    )
    return status.read()

"""Tests that Python memory usage stays bounded as a task parses more pages."""

import tracemalloc
from dataclasses import replace

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import col, expr, format_string, lit, rpad, when

from tests.support import DAY_1, DAY_3, render_forum_page, settings
from threadmill.feeds import FORUM
from threadmill.functions.dom import TagCache
from threadmill.functions.markup import Each, Page, Text
from threadmill.jobs.recovery import queue_refetches
from threadmill.operators import threads

N_PAGES = 2000
PAGE_BYTES = 10_000
MAX_BUFFERED_PAGES = (1 << 20) // PAGE_BYTES
MAX_SENT_BYTES = 5 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def pages(spark, monkeypatch):
    """Return distinct pages in a single partition, simulating one input split of a large table."""
    monkeypatch.setattr(threads, "spread", lambda df: df)
    return spark.range(N_PAGES, numPartitions=1).select(
        col("id").alias("capture_id"),
        format_string("f/%d", "id").alias("url"),
        lit(DAY_1).alias("batch_date"),
        rpad(format_string(render_forum_page() + "%d", "id"), PAGE_BYTES, "x").alias(
            "html"
        ),
    )


@pytest.fixture
def n_held():
    """Return a field that reports how many of its values the task currently holds in memory."""

    class TrackedValue(str):
        n_alive = 0

        def __del__(self):
            type(self).n_alive -= 1

    class LiveCountField(Text):
        def read(self, page, element):
            TrackedValue.n_alive += 1
            return TrackedValue(TrackedValue.n_alive)

    return LiveCountField(".")


@pytest.fixture
def sent_bytes(spark, pages, monkeypatch):
    """Record the size of each Arrow batch sent to Python, with the session's byte limit unset."""
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    map_in_arrow = type(pages).mapInArrow

    def record_size(batch):
        batch_sizes.add([batch.nbytes])
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(type(pages), "mapInArrow", map_in_arrow_spy)
    with settings(spark, {ARROW_BATCH_BYTES_KEY: MAX_SENT_BYTES}):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        yield batch_sizes


def test_comment_parsing_uses_bounded_buffer(pages, n_held):
    comments = Each(
        ".", dict.fromkeys(FORUM.comments.fields, n_held), view="comments_html"
    )
    pages = pages.withColumns(
        {"comments_html": col("html"), "html": lit(render_forum_page())}
    )
    visits = threads.build_visits(pages, pages, replace(FORUM, comments=comments))
    rows = threads.build_batch_rows(visits).collect()
    assert sorted(row.url for row in rows) == sorted(f"f/{n}" for n in range(N_PAGES))
    assert (
        max(int(row.c_content) for row in rows)
        <= len(comments.fields) * MAX_BUFFERED_PAGES
    )


def test_post_parsing_uses_bounded_buffer_without_truncating_large_post(pages, n_held):
    body = "long " * 500_000 + "end"
    html = when(expr("capture_id = 700"), render_forum_page(content=body)).otherwise(
        col("html")
    )
    feed = replace(FORUM, post={**FORUM.post, "title": n_held})
    posts = threads.parse_threads(
        pages.withColumn("html", html), feed, comments=False
    ).collect()
    assert [(post.capture_id, post.content) for post in posts] == [
        (n, body if n == 700 else "B") for n in range(N_PAGES)
    ]
    assert max(int(post.title) for post in posts) <= MAX_BUFFERED_PAGES


def test_chunked_parsing_preserves_failure_reasons(pages, n_held):
    html = (
        when(expr("capture_id % 7 = 0"), None)
        .when(expr("capture_id % 7 = 1"), render_forum_page(content=None))
        .otherwise(col("html"))
    )
    feed = replace(FORUM, post={**FORUM.post, "title": n_held})
    visits = threads.build_visits(
        pages, pages.withColumn("html", html), feed, comments=False
    ).collect()
    reasons = {0: "fetch_failed", 1: "no_content"}
    assert {visit.url: visit.reason for visit in visits} == {
        f"f/{n}": reasons.get(n % 7) for n in range(N_PAGES)
    }
    assert max(int(visit.title or 0) for visit in visits) <= MAX_BUFFERED_PAGES


def test_all_posts_are_sent_to_python_in_bounded_arrow_batches(pages, sent_bytes):
    posts = threads.extract_forum_posts(pages).collect()
    assert [post.capture_id for post in posts] == list(range(N_PAGES))
    assert sum(sent_bytes.value) >= N_PAGES * PAGE_BYTES
    assert max(sent_bytes.value) <= MAX_SENT_BYTES


def test_post_exceeding_arrow_batch_limit_is_not_truncated(pages, sent_bytes):
    body = "long " * (MAX_SENT_BYTES // 5) + "end"
    html = when(expr("capture_id = 1"), render_forum_page(content=body)).otherwise(
        col("html")
    )
    posts = threads.extract_forum_posts(
        pages.filter("capture_id < 3").withColumn("html", html)
    ).collect()
    assert [post.content for post in posts] == ["B", body, "B"]
    assert len(sent_bytes.value) > 1


def test_session_arrow_batch_limit_is_not_overridden(spark, pages, sent_bytes):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    assert threads.extract_forum_posts(pages).count() == N_PAGES
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
    assert len(sent_bytes.value) == 1


def test_tag_cache_memory_is_bounded_for_unique_tags():
    tag_cache = TagCache()
    tracemalloc.start()
    try:
        for n in range(10_000):
            page = Page(f'<dt title="post {n}">{n}</dt>', tag_cache)
            assert page.root.find("dt").get("title") == f"post {n}"
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes <= 3 << 20


def test_refetch_queue_is_built_from_bounded_arrow_batches(
    pages, sent_bytes, workspace
):
    html = when(expr("capture_id % 7 = 0"), render_forum_page(content=None)).otherwise(
        col("html")
    )
    fetched_at = expr(
        "CAST(date_add(batch_date, int(capture_id % 7 = 1)) AS timestamp_ntz)"
    )
    captures = pages.withColumns({"html": html, "fetched_at": fetched_at})
    queue_refetches(FORUM, DAY_3, pages, captures, workspace)
    queue = workspace.refetch_queues(FORUM).read().collect()
    reasons = {0: "no_content", 1: "late"}
    assert sorted((row.url, row.reason) for row in queue) == sorted(
        (f"f/{n}", reasons[n % 7]) for n in range(N_PAGES) if n % 7 in reasons
    )
    assert max(sent_bytes.value) <= MAX_SENT_BYTES

"""Tests for the side outputs and idempotency of derived table jobs."""

import json
import math
from collections import defaultdict
from pathlib import Path

from tests.odd_tables import DAYS
from tests.support import to_multiset, run_sql
from threadmill.jobs.activity import DailyActivity
from threadmill.jobs.export import export_threads
from threadmill.jobs.posts import CurrentPosts
from threadmill.plans import sql
from threadmill.plans.upkeep import paged_thread_export
from threadmill.sources.daily import filter_by_days
from threadmill.sources.inputs import Inputs


def get_expected_rows(input_dir, plan_name):
    return run_sql(input_dir, sql.load_statements()[plan_name])[1]


def test_current_posts_upsert_is_order_independent(spark, odd_dir, tmp_path):
    batches_df = Inputs(spark, odd_dir).batches()
    for days in (DAYS[4:], DAYS[:2], DAYS[1:5], DAYS[:2]):
        CurrentPosts(spark, str(tmp_path)).merge(filter_by_days(batches_df, days))
    posts_df = CurrentPosts(spark, str(tmp_path)).read()
    assert to_multiset(posts_df) == to_multiset(
        get_expected_rows(odd_dir, "current_post_upsert")
    )


def test_daily_activity_refresh_is_idempotent(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    single_day_df = inputs.batches().filter("c_datetime = '24.03.04 00:00'")
    for df in (single_day_df, inputs.warehouse(), inputs.batches(), single_day_df):
        DailyActivity(spark, str(tmp_path)).refresh(df)
    activity_df = DailyActivity(spark, str(tmp_path)).read()
    assert to_multiset(activity_df) == to_multiset(
        get_expected_rows(odd_dir, "daily_summary_refresh")
    )


def test_export_writes_json_lines_partitioned_by_feed(spark, odd_dir, tmp_path):
    export_threads(Inputs(spark, odd_dir).warehouse(), str(tmp_path / "out"))
    records = [
        (file.parent.name.removeprefix("feed="), json.loads(line)["url"])
        for file in Path(tmp_path, "out").glob("feed=*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert to_multiset(records) == to_multiset(
        row[:2] for row in get_expected_rows(odd_dir, "nested_thread_export")
    )


def test_paged_export_preserves_all_thread_comments(spark, odd_dir):
    parts = paged_thread_export(spark, odd_dir, part_size=5).collect()
    comments_by_thread = defaultdict(list)
    for part in parts:
        comments_by_thread[part[:6]] += part.comments
    expected = {
        row[:6]: to_multiset(row[6])
        for row in get_expected_rows(odd_dir, "nested_thread_export")
    }

    assert {
        thread: to_multiset(comments) for thread, comments in comments_by_thread.items()
    } == expected
    assert to_multiset(
        (*part[:2], part.part, part.n_parts, len(part.comments)) for part in parts
    ) == to_multiset(
        (
            feed,
            url,
            offset // 5 + 1,
            math.ceil(n_comments / 5),
            min(5, n_comments - offset),
        )
        for feed, url, *_, n_comments in expected
        for offset in range(0, n_comments, 5)
    )

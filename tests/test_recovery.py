"""Tests for the scope, idempotency and failure handling of recovery jobs."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    create_batch_df,
    batch_row,
    make_capture,
    render_forum_page,
    write_tables,
)
from threadmill.feeds import FORUM
from threadmill.jobs.collect import collect_listed
from threadmill.jobs.load import LoadOptions, backfill
from threadmill.jobs.recovery import (
    queue_refetches,
    reprocess_late_arrivals,
    withdraw_batch,
)
from threadmill.sources.daily import DatedTable
from threadmill.sources.inputs import Inputs
from threadmill.sources.manifest import Manifest

CREATE_OPTIONS = LoadOptions(create=True)


@pytest.fixture
def inputs(spark, tmp_path):
    def render_page(text):
        return render_forum_page(comments=[("a", "t", text)])

    tables = {
        "url_lists": [
            ("f/1", "forum", DAY_1),
            ("f/1", "forum", DAY_2),
            ("f/2", "forum", DAY_2),
        ],
        "forum_pages": [
            make_capture(1, "f/1", render_page("first")),
            make_capture(
                2, "unlisted", render_page("never"), fetched_at=datetime(2024, 3, 5)
            ),
            make_capture(3, "f/1", render_page("second"), DAY_2),
            make_capture(
                4, "f/2", render_page("late"), DAY_2, fetched_at=datetime(2024, 3, 2, 9)
            ),
        ],
    }
    return Inputs(spark, write_tables(tmp_path / "inputs", tables))


@pytest.fixture
def landed(spark, workspace):
    """Load three daily batches, each with the same comment text from a different author."""
    rows = [
        batch_row("same", day, c_author=str(day.day))
        for day in (DAY_1, DAY_2, DAY_2, DAY_3)
    ]
    batches = DatedTable(create_batch_df(spark, *rows, batch_row("other", DAY_3)))
    backfill(batches, workspace.warehouse(FORUM), options=CREATE_OPTIONS)
    return batches


def collect_authors(df):
    return sorted(row.c_author for row in df.collect())


def test_reprocess_rewrites_only_days_with_late_arrivals(inputs, workspace):
    url_lists = DatedTable(inputs.url_lists(FORUM))
    target = workspace.warehouse(FORUM)
    job_args = (FORUM, [DAY_1, DAY_2], inputs, workspace)
    collect_listed(*job_args, url_lists=url_lists, on_time_only=True)
    assert backfill(workspace.batches(FORUM), target, options=CREATE_OPTIONS).n_new == 2
    original_path = workspace.batches(FORUM).paths()[DAY_1]

    assert [
        reprocess_late_arrivals(*job_args, url_lists, target).n_new_by_day for _ in "12"
    ] == [{DAY_2: 1}, {DAY_2: 0}]
    assert workspace.batches(FORUM).paths()[DAY_1] == original_path


def test_rerun_overwrites_refetch_queue(inputs, workspace):
    urls_df = inputs.url_lists(FORUM)
    pages_df = inputs.pages(FORUM)
    for captured_df in (pages_df.filter("capture_id < 3"), pages_df):
        queue_refetches(FORUM, DAY_3, urls_df, captured_df, workspace)
    queue_df = workspace.refetch_queues(FORUM).read()
    assert to_multiset(queue_df) == to_multiset(
        [(DAY_3, "f/2", "late", DAY_2, 1, 1, 1)]
    )


def test_withdrawn_batches_are_archived_and_not_reloaded(landed, workspace):
    target = workspace.warehouse(FORUM)
    assert collect_authors(withdraw_batch(landed, target, DAY_1)) == ["1", "2", "2"]
    assert collect_authors(withdraw_batch(landed, target, DAY_3)) == ["a"]
    assert collect_authors(withdraw_batch(landed, target, DAY_2)) == ["2", "2"]
    for day in (DAY_1, DAY_3 + timedelta(days=1)):
        assert withdraw_batch(landed, target, day).isEmpty()

    assert backfill(landed, workspace.warehouse(FORUM)).n_new == 0
    assert target.read().isEmpty() and target.withdrawn_days() == [DAY_1, DAY_2, DAY_3]
    assert collect_authors(target.withdrawn_rows(DAY_1)) == ["1"]


def test_withdrawal_is_atomic_and_retryable(landed, workspace, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Manifest, "save", lambda *_: 1 / 0)
        withdraw_batch(landed, workspace.warehouse(FORUM), DAY_1)
    assert collect_authors(workspace.warehouse(FORUM).read()) == ["1", "a"]
    withdraw_batch(landed, workspace.warehouse(FORUM), DAY_1)
    assert collect_authors(workspace.warehouse(FORUM).read()) == ["2", "2", "a"]

"""Tests for collection and the end-to-end daily pipeline, via the job functions and the CLI."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_capture,
    render_forum_listing,
    render_forum_page,
    create_df,
    render_news_comment_view,
    render_news_listing,
    render_news_page,
    settings,
    write_tables,
)
from threadmill.cli import main
from threadmill.feeds import FEEDS, FORUM
from threadmill.functions.markup import Text
from threadmill.jobs.collect import collect, collect_listed, list_urls
from threadmill.jobs.daily import run_daily
from threadmill.jobs.load import LoadOptions
from threadmill.operators import threads
from threadmill.operators.extract import extract_fields
from threadmill.sources.daily import MissingDayError
from threadmill.sources.inputs import Inputs

FIRST = ("a", "t", "first")
SECOND = ("b", "t", "second")
DELETED = (None, None, "deleted")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    hrefs = [
        "/1",
        "/1",
        ("/featured", "best"),
        "/unvisited",
        "/failed",
        "/bodiless",
        "/quiet",
    ]
    tables = {
        "crawl_sources": [
            ("f/board", "forum", "import", "f"),
            ("n/{day}", "news", "cars", ""),
        ],
        "listing_pages": [
            make_capture(1, "f/board", render_forum_listing("/superseded")),
            make_capture(2, "f/board", render_forum_listing(*hrefs)),
            make_capture(3, "f/board", render_forum_listing("/1"), DAY_2),
            make_capture(4, "n/20240301", render_news_listing("n/1")),
        ],
        "forum_pages": [
            make_capture(
                1, "f/1", render_forum_page(comments=[("a", "t", "superseded")])
            ),
            make_capture(2, "f/1", render_forum_page(comments=[DELETED, FIRST])),
            make_capture(3, "f/1", None),
            make_capture(
                4, "f/featured", render_forum_page(title="featured", comments=[FIRST])
            ),
            make_capture(5, "f/failed", None),
            make_capture(
                6, "f/bodiless", render_forum_page(content=None, comments=[FIRST])
            ),
            make_capture(7, "f/quiet", render_forum_page()),
            make_capture(8, "f/1", render_forum_page(comments=[FIRST, SECOND]), DAY_2),
        ],
        "news_pages": [
            make_capture(
                1,
                "n/1",
                render_news_page(),
                comments_html=render_news_comment_view([FIRST]),
            )
        ],
    }
    return Inputs(spark, write_tables(tmp_path_factory.mktemp("two_days"), tables))


@pytest.fixture
def command(inputs, workspace, capsys):
    def run(command_line):
        main(command_line.format(inputs=inputs.folder, root=workspace.root).split())
        return json.loads(capsys.readouterr().out)

    return run


def test_collect_writes_comments_and_rejected_urls(inputs, workspace):
    collect(FORUM, [DAY_1], inputs, workspace)
    assert to_multiset(workspace.batches(FORUM).read()) == to_multiset(
        [(DAY_1, "T", "f/1", "2024.02.17 09:00", "B", *FIRST)]
    )
    assert dict(
        workspace.rejected_urls(FORUM).read().select("url", "reason").collect()
    ) == {
        "f/unvisited": "not_captured",
        "f/failed": "fetch_failed",
        "f/bodiless": "no_content",
    }
    assert workspace.rejected_urls(FORUM).read().count() == 3


def test_collect_listed_requires_url_list_and_supports_pair_repeats(inputs, workspace):
    with pytest.raises(MissingDayError):
        collect_listed(FORUM, [DAY_1], inputs, workspace)
    list_urls(FORUM, [DAY_1], inputs, workspace)
    collect_listed(FORUM, [DAY_1], inputs, workspace, pair_repeats=True)
    assert workspace.batches(FORUM).read().count() == 4


def test_resume_skips_completed_days(inputs, workspace):
    collect(FORUM, [DAY_1], inputs, workspace)
    paths_before = workspace.batches(FORUM).paths()
    assert collect(FORUM, [DAY_1, DAY_2], inputs, workspace, resume=True) == [DAY_2]
    assert collect(FORUM, [DAY_1, DAY_2], inputs, workspace, resume=True) == []
    assert workspace.batches(FORUM).paths()[DAY_1] == paths_before[DAY_1]


def test_collect_preserves_completed_steps_on_failure(inputs, workspace, monkeypatch):
    monkeypatch.setattr("threadmill.jobs.collect.DAYS_PER_STEP", 1)
    list_urls(FORUM, [DAY_1], inputs, workspace)
    with pytest.raises(MissingDayError):
        collect_listed(FORUM, [DAY_1, DAY_2], inputs, workspace)
    assert workspace.batches(FORUM).days() == [DAY_1]

    list_urls(FORUM, [DAY_2], inputs, workspace)
    assert collect_listed(FORUM, [DAY_1, DAY_2], inputs, workspace, resume=True) == [
        DAY_2
    ]
    assert workspace.batches(FORUM).read().count() == 3


def test_collect_prunes_input_partitions_by_date(spark, inputs, workspace, tmp_path):
    partitioned = Inputs(spark, str(tmp_path / "by_day"))
    inputs.sources().write.parquet(partitioned.path("crawl_sources"))
    inputs.listings().write.partitionBy("batch_date").parquet(
        partitioned.path("listing_pages")
    )
    inputs.pages(FORUM).write.partitionBy("batch_date").parquet(
        partitioned.path("forum_pages")
    )
    for file in tmp_path.glob(f"by_day/*/batch_date={DAY_2}/*.parquet"):
        # Deliberately corrupt the DAY_2 partition so that any read of it fails.
        file.write_bytes(b"not a Parquet file")

    collect(FORUM, [DAY_1], partitioned, workspace)
    assert workspace.batches(FORUM).read().count() == 1
    with pytest.raises(Py4JJavaError):
        collect(FORUM, [DAY_2], partitioned, workspace)


def test_markup_change_requires_only_config_update(inputs, workspace):
    updated_feed = replace(FORUM, post={**FORUM.post, "title": Text(".//dt")})
    collect(updated_feed, [DAY_1], inputs, workspace)
    assert workspace.batches(updated_feed).read().first().title == "shortened"


def test_daily_run_is_incremental_and_idempotent(inputs, workspace):
    def run():
        options = LoadOptions(create=True)
        reports = run_daily(FEEDS, [DAY_1, DAY_2], inputs, workspace, options=options)
        return {
            name: list(report.n_new_by_day.values()) for name, report in reports.items()
        }

    assert run() == {"forum": [1, 1], "news": [0, 1]}
    assert run() == {"forum": [0, 0], "news": [0, 0]}


def test_daily_run_respects_per_feed_run_dates(inputs, workspace):
    run_dates = {feed: feed.run_dates([DAY_1]) for feed in FEEDS}
    run_daily(FEEDS, run_dates, inputs, workspace, options=LoadOptions(create=True))
    assert [workspace.batches(feed).days() for feed in FEEDS] == [[DAY_1], [DAY_1]]


def test_superseded_and_unlisted_captures_are_not_parsed(spark, inputs, monkeypatch):
    parsed_ids = []

    def spy_extract_fields(pages_df, fields):
        parsed_ids.extend(row.capture_id for row in pages_df.collect())
        return extract_fields(pages_df, fields)

    monkeypatch.setattr(threads, "extract_fields", spy_extract_fields)
    urls_df = create_df(
        spark, [("f/1", DAY_1), ("f/failed", DAY_1)], "url string, batch_date date"
    )
    threads.build_visits(urls_df, inputs.pages(FORUM), FORUM)
    assert parsed_ids == [2]


def test_extraction_does_not_depend_on_arrow_settings(spark, inputs):
    expected = to_multiset(
        extract_fields(inputs.pages(FORUM), {"comments": FORUM.comments})
    )
    arrow_conf = {
        "spark.sql.execution.arrow.useLargeVarTypes": True,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    }
    with settings(spark, arrow_conf):
        assert (
            to_multiset(
                extract_fields(inputs.pages(FORUM), {"comments": FORUM.comments})
            )
            == expected
        )


def test_invalid_utf8_does_not_fail_a_task(spark):
    # Synthetic input with an invalid UTF-8 byte.
    raw_df = create_df(spark, [(b"<p>a\xffb",)], "html binary").selectExpr(
        "string(html) AS html"
    )
    assert to_multiset(extract_fields(raw_df, {"text": Text(".//p")})) == to_multiset(
        [("a\ufffdb",)]
    )


def test_cli_runs_pipeline_from_listing_to_warehouse(command):
    args = "--workspace {root} --feed forum --run-date 2024-03-01"
    assert list(command(f"list-urls --inputs {{inputs}} {args}")["forum"]) == [
        "2024-03-01"
    ]
    command(f"collect --from-lists --inputs {{inputs}} {args}")
    assert command(f"load --create {args} --until 2024-03-02") == {
        "forum": {
            "n_new": 1,
            "n_new_by_day": {"2024-03-01": 1},
            "missing_days": ["2024-03-02"],
        }
    }
    assert command(f"run --inputs {{inputs}} {args}")["forum"]["n_new"] == 0
    assert command("compact --workspace {root} --feed forum") == {
        "forum": {"n_removed": 0}
    }

    unused = command("unused --workspace {root}")["unused"]
    tables = [folder.split("/")[-3] for folder in unused]
    assert tables == ["batches", "rejected_urls", "warehouse"]


def test_cli_refetch_repair_and_withdraw(spark, command):
    args = "--workspace {root} --feed forum --run-date 2024-03-01"
    command(f"list-urls --inputs {{inputs}} {args}")
    command(f"run --create --inputs {{inputs}} {args}")
    assert (
        spark.read.parquet(
            command(f"refetch --inputs {{inputs}} {args}")["forum"]
        ).count()
        == 3
    )
    assert command(f"repair --inputs {{inputs}} {args}")["forum"]["n_new_by_day"] == {}
    assert command(f"withdraw {args}") == {"forum": {"removed": 1}}


def test_cli_collects_from_csv_url_list_and_exports_parquet(command, tmp_path):
    (tmp_path / "20240301_car_News_URL.csv").write_text("news_url_list\nn/1\n")
    args = "--workspace {root} --feed news --run-date 2024-03-02"
    command(f"collect --inputs {{inputs}} --list-files {tmp_path} {args}")
    command(f"export --output {tmp_path} {args}")
    assert pq.read_table(tmp_path / "20240301_news.parquet")[
        "c_content"
    ].to_pylist() == ["first"]


def test_cli_plan_writes_result(spark, command):
    output = command("plan extraction_counts --inputs {inputs} --output {root}/counts")[
        "output"
    ]
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [
            ("forum", DAY_1, 5, 3, 2, 1),
            ("forum", DAY_2, 1, 1, 2, 0),
            ("news", DAY_1, 1, 1, 1, 0),
        ]
    )

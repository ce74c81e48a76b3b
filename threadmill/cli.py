"""Collect forum and news comments from captured pages, and load the new ones into a warehouse."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from threadmill.feeds import FEEDS, Feed
from threadmill.functions.times import date_range
from threadmill.jobs.collect import collect, collect_listed, list_urls
from threadmill.jobs.daily import run_daily
from threadmill.jobs.erasure import erase_commenters
from threadmill.jobs.load import LoadOptions, LoadReport, backfill, incremental_load
from threadmill.jobs.maintenance import compact
from threadmill.jobs.recovery import (
    queue_refetches,
    reprocess_late_arrivals,
    withdraw_batch,
)
from threadmill.operators.incremental import TEXT_IDENTITY
from threadmill.plans.catalog import discover_plans
from threadmill.schemas import BATCH_COLUMNS
from threadmill.sources.daily import Daily
from threadmill.sources.flat_files import batch_files, open_url_list_store
from threadmill.sources.inputs import Inputs
from threadmill.sources.jdbc import Database, JdbcWarehouse
from threadmill.sources.manifest import find_orphan_folders
from threadmill.sources.warehouse import Warehouse
from threadmill.sources.workspace import Workspace


class Commands:
    """One method per command. Each returns what is printed as JSON."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self._spark = spark
        self._args = args

    def list_urls(self) -> dict:
        """Write each day's CSV list of post URLs."""
        for feed in self._feeds:
            list_urls(feed, self._run_dates, self._inputs, self._workspace)
        return {
            f.name: self._landed(f, self._workspace.url_lists(f).paths())
            for f in self._feeds
        }

    def collect(self) -> dict:
        """Extract the listed pages and land each day's batch."""
        for feed in self._feeds:
            self._collect(feed)
        return {
            f.name: self._landed(f, self._workspace.batches(f).paths())
            for f in self._feeds
        }

    def load(self) -> dict:
        """Append the unseen rows of landed batches to the warehouse."""
        return {feed.name: _summary(self._load(feed)) for feed in self._feeds}

    def run(self) -> dict:
        """Collect, then load."""
        reports = run_daily(
            self._feeds,
            self._run_dates,
            self._inputs,
            self._workspace,
            self._target,
            self._options,
        )
        return {name: _summary(report) for name, report in reports.items()}

    def export(self) -> dict:
        """Copy landed batches to a folder, each under its dated name."""
        paths = {}
        for feed in self._feeds:
            files = batch_files(self._spark, self._args.output, feed)
            days = feed.batch_dates(self._run_dates)
            files.export(self._workspace.batches(feed), days)
            paths[feed.name] = {str(day): files.path(day) for day in days}
        return paths

    def refetch(self) -> dict:
        """Queue the listed URLs that were missed and that no later visit has made good."""
        today, paths = self._args.run_date, {}
        for feed in self._feeds:
            lists = self._lists(feed)
            urls = lists.read(lists.days())
            pages = self._inputs.pages(feed)
            queue_refetches(feed, today, urls, pages, self._workspace)
            paths[feed.name] = self._workspace.refetch_queues(feed).paths()[today]
        return paths

    def repair(self) -> dict:
        """Collect and load again the days for which pages were fetched too late."""
        reports = {}
        for feed in self._feeds:
            job = (
                feed,
                self._run_dates,
                self._inputs,
                self._workspace,
                self._lists(feed),
            )
            reports[feed.name] = _summary(
                reprocess_late_arrivals(*job, self._target(feed), self._options)
            )
        return reports

    def withdraw(self) -> dict:
        """Take one run's batch back out of the Parquet warehouse."""
        counts = {}
        for feed in self._feeds:
            target = self._workspace.warehouse(feed)
            day = feed.batch_date(self._args.run_date)
            changes = withdraw_batch(self._batches(feed), target, day, self._options)
            counts[feed.name] = dict(changes.groupBy("change_type").count().collect())
        return counts

    def erase(self) -> dict:
        """Erase commenters from a feed's batches and Parquet warehouse, and keep them out."""
        (feed,) = self._feeds
        stores = self._workspace.batches(feed), self._workspace.warehouse(feed)
        return {feed.name: asdict(erase_commenters(self._args.nicknames, *stores))}

    def compact(self) -> dict:
        """Rewrite the Parquet warehouse without exact repeats."""
        return {
            f.name: {"n_removed": compact(self._workspace.warehouse(f))}
            for f in self._feeds
        }

    def unused(self) -> dict:
        """List the folders of replaced and unfinished writes. Nothing is deleted."""
        return {"unused": find_orphan_folders(self._spark, self._args.workspace)}

    def plan(self) -> dict:
        """Run a ready-made plan and write its result as Parquet."""
        result = discover_plans()[self._args.name](self._spark, self._args.inputs)
        result.write.parquet(self._args.output)
        return {"output": self._args.output}

    @property
    def _feeds(self) -> list[Feed]:
        return [feed for feed in FEEDS if self._args.feed in (None, feed.name)]

    @property
    def _run_dates(self) -> list[date]:
        return date_range(self._args.run_date, self._args.until or self._args.run_date)

    @property
    def _inputs(self) -> Inputs:
        return Inputs(self._spark, self._args.inputs)

    @property
    def _workspace(self) -> Workspace:
        return Workspace(self._spark, self._args.workspace)

    @property
    def _options(self) -> LoadOptions:
        return LoadOptions(
            self._args.identity, self._args.once_per_fingerprint, self._args.create
        )

    def _landed(self, feed: Feed, paths: dict[date, str]) -> dict[str, str]:
        return {str(day): paths[day] for day in feed.batch_dates(self._run_dates)}

    def _target(self, feed: Feed) -> Warehouse:
        if self._args.database is None:
            return self._workspace.warehouse(feed)
        settings = json.loads(self._args.database.read_text("utf-8"))
        table = settings.pop("tables", {}).get(feed.name, feed.name)
        return JdbcWarehouse(self._spark, Database(**settings), table)

    def _lists(self, feed: Feed) -> Daily:
        if folder := self._args.list_files:
            return open_url_list_store(self._spark, folder, feed)
        return self._workspace.url_lists(feed)

    def _batches(self, feed: Feed) -> Daily:
        if folder := self._args.batch_files:
            return batch_files(self._spark, folder, feed)
        return self._workspace.batches(feed)

    def _collect(self, feed: Feed) -> None:
        args = self._args
        job = (feed, self._run_dates, self._inputs, self._workspace)
        if args.from_lists or args.list_files:
            collect_listed(*job, url_lists=self._lists(feed), resume=args.resume)
        else:
            collect(*job, resume=args.resume)

    def _load(self, feed: Feed) -> LoadReport:
        args = self._args
        batches = self._batches(feed)
        target = self._target(feed)
        if args.until is None:
            return incremental_load(feed, args.run_date, batches, target, self._options)
        first_day = feed.batch_date(args.run_date)
        last_day = feed.batch_date(args.until)
        return backfill(batches, target, first_day, last_day, self._options)


def _summary(report: LoadReport) -> dict:
    return {
        "n_new": report.n_new,
        "n_new_by_day": {str(day): n_new for day, n_new in report.n_new_by_day.items()},
        "missing_days": [str(day) for day in report.missing_days],
    }


def _build_parser() -> argparse.ArgumentParser:
    inputs, workspace, day, until, target, rules, lists, batches = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    inputs.add_argument("--inputs", required=True, help="the folder of input tables")
    workspace.add_argument(
        "--workspace", required=True, help="the folder that the jobs write to"
    )
    workspace.add_argument(
        "--feed", choices=[feed.name for feed in FEEDS], help="default: all"
    )
    day.add_argument("--run-date", required=True, type=date.fromisoformat)
    until.add_argument(
        "--until", type=date.fromisoformat, help="the last run date of a backfill"
    )
    target.add_argument(
        "--database", type=Path, help="a JSON file of connection settings"
    )
    target.add_argument(
        "--create", action="store_true", help="create a missing warehouse table"
    )
    rules.add_argument(
        "--identity", nargs="+", choices=BATCH_COLUMNS, default=TEXT_IDENTITY
    )
    rules.add_argument("--once-per-fingerprint", action="store_true")
    rules.set_defaults(create=False)
    lists.add_argument("--list-files", help="use the flat CSV lists in this folder")
    batches.add_argument("--batch-files", help="read flat batch files from this folder")

    parser = argparse.ArgumentParser(prog="threadmill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(method, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(name, parents=shared, help=method.__doc__)
        command.set_defaults(method=method)
        return command

    add(Commands.list_urls, inputs, workspace, day, until)
    collecting = add(Commands.collect, inputs, workspace, day, until, lists)
    collecting.add_argument(
        "--from-lists", action="store_true", help="use the lists of list-urls"
    )
    collecting.add_argument(
        "--resume", action="store_true", help="skip days already landed"
    )
    add(Commands.load, workspace, day, until, target, rules, batches)
    add(Commands.run, inputs, workspace, day, until, target, rules)
    add(Commands.export, workspace, day, until).add_argument("--output", required=True)
    add(Commands.refetch, inputs, workspace, day, lists)
    add(Commands.repair, inputs, workspace, day, until, target, rules, lists)
    add(Commands.withdraw, workspace, day, rules, batches)
    erasing = add(Commands.erase)
    erasing.add_argument("--workspace", required=True)
    erasing.add_argument("--feed", required=True, choices=[feed.name for feed in FEEDS])
    erasing.add_argument("nicknames", nargs="+", metavar="NICKNAME")
    add(Commands.compact, workspace)
    add(Commands.unused).add_argument("--workspace", required=True)
    planning = add(Commands.plan, inputs)
    planning.add_argument(
        "name", choices=sorted(discover_plans()), metavar="NAME", help="%(choices)s"
    )
    planning.add_argument("--output", required=True, help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session that `spark-submit` configured."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("threadmill").getOrCreate()
    print(json.dumps(args.method(Commands(spark, args))))

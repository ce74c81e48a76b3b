"""Scheduler entry point for the end-to-end daily pipeline."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from threadmill.feeds import Feed
from threadmill.jobs.collect import collect
from threadmill.jobs.load import DEFAULT_OPTIONS, LoadOptions, LoadReport, load_days
from threadmill.runtime import run_concurrently
from threadmill.sources.inputs import Inputs
from threadmill.sources.warehouse import Warehouse
from threadmill.sources.workspace import Workspace


def run_daily(
    feeds: Sequence[Feed],
    run_dates: Sequence[date] | Mapping[Feed, Sequence[date]],
    inputs: Inputs,
    workspace: Workspace,
    target_factory: Callable[[Feed], Warehouse] | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> dict[str, LoadReport]:
    """Collect and load each feed for the given run dates, returning load reports keyed by feed name.

    Feeds run concurrently. A feed's load starts only after its batches have landed.

    Args:
        run_dates: Run dates shared by all feeds, or a mapping from each feed to its run dates.
        target_factory: Returns a feed's warehouse. Defaults to the Parquet table in the workspace.
    """

    def run_feed(feed: Feed) -> tuple[str, LoadReport]:
        target = (target_factory or workspace.warehouse)(feed)
        feed_run_dates = (
            run_dates[feed] if isinstance(run_dates, Mapping) else run_dates
        )
        days = collect(feed, feed_run_dates, inputs, workspace)
        return feed.name, load_days(workspace.batches(feed), target, days, options)

    return dict(run_concurrently(workspace.spark, run_feed, feeds))

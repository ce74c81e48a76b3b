"""Load batches into a warehouse as they land."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmill.jobs.load import DEFAULT_OPTIONS, LoadOptions, load_days
from threadmill.sources.daily import StreamableDailySource
from threadmill.sources.warehouse import Warehouse
from threadmill.streaming.progress import StreamConfig


def start_load(
    source: StreamableDailySource,
    target: Warehouse,
    config: StreamConfig,
    options: LoadOptions = DEFAULT_OPTIONS,
    on_append: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Start appending new rows from each daily partition written or rewritten in `source`.

    The stream reads partition commit markers rather than data files, which may appear one at a
    time: rows that share a new fingerprint must be loaded together. The target table is the only
    state, so fingerprints never expire, and a micro-batch replayed after a restart appends only
    the rows that are still missing.

    Args:
        on_append: Callback invoked with the rows appended by each micro-batch.
    """
    if options.create:
        target.create()

    def load_batch(markers_df: DataFrame, _: str) -> None:
        marker_names = [marker.name for marker in markers_df.collect()]
        if days := [
            day for name in marker_names for day in source.announced_days(name)
        ]:
            report = load_days(source, target, days, options)
            if on_append:
                on_append(report.appended)

    return config.for_each_delivery(source.announcements(), load_batch)

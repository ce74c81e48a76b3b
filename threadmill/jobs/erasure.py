"""Process commenters' erasure requests and prevent their comments from being re-ingested."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from threadmill.sources.daily import DailyPartitionStore
from threadmill.sources.warehouse import ParquetWarehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Result of an erasure run.

    Attributes:
        n_from_target: Number of rows deleted from the warehouse, including from withdrawn days.
        n_from_batches: Number of rows deleted from the landed batches.
        left_to_remove: Orphaned paths that no table references but that may still contain erased
            rows. This run did not write them, so cleanup is left to their owner.
    """

    n_from_target: int
    n_from_batches: int
    left_to_remove: Sequence[str]


def erase_commenters(
    authors: Collection[str], batch_store: DailyPartitionStore, target: ParquetWarehouse
) -> ErasureReport:
    """Delete rows whose `c_author` exactly matches one of `authors` from `target` and `batch_store`.

    Both stores record the nicknames so that later landings and loads exclude these rows. Erased
    fingerprints do not block identical comments by other authors. Mentions by other users are kept.

    Only writes containing a matching row are rewritten, and old files are deleted only after the new
    ones are published, so an interrupted run loses no data and reruns are idempotent. The erasure
    is complete when the report's `left_to_remove` is empty.
    """
    if isinstance(authors, str):
        raise TypeError("Give a collection of nicknames, not a single string.")
    n_from_target = target.erase(authors)
    n_from_batches = batch_store.erase(target.erased_authors())
    logger.info("Erased %d stored and %d landed rows.", n_from_target, n_from_batches)
    if orphaned_paths := [
        *target.remove_own_unused(),
        *batch_store.remove_own_unused(),
    ]:
        logger.warning(
            "Erased rows may remain until these are removed: %s",
            ", ".join(orphaned_paths),
        )
    return ErasureReport(n_from_target, n_from_batches, orphaned_paths)

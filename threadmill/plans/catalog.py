"""Plan discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import (
    audits,
    collection,
    extraction,
    insights,
    loading,
    recovery,
    steps,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    modules = (
        collection,
        loading,
        recovery,
        extraction,
        upkeep,
        streams,
        audits,
        insights,
        steps,
    )
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }

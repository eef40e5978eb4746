"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    analytics,
    ingest,
    learning,
    marts,
    quality,
    raw_store,
    streams,
    warehouse,
)


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: function
        for module in (
            ingest,
            raw_store,
            warehouse,
            marts,
            quality,
            streams,
            analytics,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

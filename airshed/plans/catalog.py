"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import (
    dashboard,
    ingest,
    legacy,
    maintenance,
    monitoring,
    quality,
    reports,
    steps,
    streams,
    training,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    maintenance,
    dashboard,
    legacy,
    quality,
    monitoring,
    trends,
    reports,
    training,
    streams,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

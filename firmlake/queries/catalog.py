"""The catalog of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmlake.queries import (
    analytics,
    archives,
    feeds,
    gold,
    history,
    landing,
    maintenance,
    network,
    predictions,
    quality,
    silver,
)
from firmlake.queries.common import Source

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = (
    archives,
    landing,
    silver,
    history,
    gold,
    maintenance,
    quality,
    analytics,
    network,
    predictions,
    feeds,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in layer order."""
    return {
        name: function
        for module in _AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_reports() -> dict[str, Query]:
    """Return the queries that accept either a lake or a data folder."""
    return {
        name: query
        for name, query in all_queries().items()
        if Source in inspect.get_annotations(query).values()
    }

"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlink.queries import (
    enrichment,
    matching,
    models,
    names,
    pages,
    reports,
    results,
    streams,
    values,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    enrichment,
    workbooks,
    reports,
    names,
    matching,
    pages,
    results,
    values,
    streams,
    models,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

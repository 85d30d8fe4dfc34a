"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultdesk.queries import (
    alerting,
    assessment,
    dashboard,
    layers,
    modelling,
    operations,
    statistics,
    streams,
)

_QUERY_MODULES = (
    layers,
    dashboard,
    alerting,
    statistics,
    modelling,
    assessment,
    operations,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    cleaning,
    drills,
    exchange,
    fraud,
    history,
    loading,
    modelling,
    quality,
    reporting,
    streams,
    updates,
)

QUERY_MODULES = (
    cleaning,
    quality,
    loading,
    exchange,
    updates,
    history,
    reporting,
    fraud,
    modelling,
    streams,
    drills,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

"""Job that runs a built-in query by name and saves its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedsift.errors import InvalidRequestError
from feedsift.queries import (
    articles,
    content,
    feeds,
    indexing,
    links,
    matching,
    models,
    readers,
    requests,
    streams,
)
from feedsift.sources.store import Store


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`feedsift.queries`, keyed by name."""
    return {
        name: query
        for module in (
            articles,
            content,
            feeds,
            indexing,
            links,
            matching,
            models,
            readers,
            requests,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Run a built-in query and write its result to a table of the same name."""
    queries = get_builtin_queries()
    if name not in queries:
        raise InvalidRequestError(
            f"There is no query '{name}'; choose from {', '.join(sorted(queries))}"
        )
    return Store(spark, output_dir).publish(name, queries[name](spark, input_dir))

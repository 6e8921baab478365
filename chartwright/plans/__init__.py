"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Input tables are never modified. Queries that load, delete or export data run against a scratch copy
of the store and read the result back, providing a dry run of the job.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from chartwright.plans import (
    artists,
    history,
    models,
    pages,
    requests,
    songs,
    store,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping of query names to functions for the CLI."""
    return {
        name: function
        for module in (requests, pages, store, streams, history, songs, artists, models)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

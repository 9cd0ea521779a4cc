"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory is a store or contains plain Parquet tables such as ``daily_bars.parquet``. It is
never modified: jobs that write run in a sandbox, using a temporary store overlaid on the directory.

Each module has a matching ``<module>_sql`` with reference DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from closebell.queries import (
    listings,
    maintenance,
    market,
    models,
    prices,
    screening,
    streams,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in (
            screening,
            market,
            listings,
            prices,
            maintenance,
            streams,
            models,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

"""Preconfigured queries that run the jobs against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a temporary
warehouse, so they are safe to rerun. To maintain a persistent warehouse or use different parameters,
call the underlying job in `blotter.plans` or `blotter.streaming` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.queries import (
    analyses,
    histories,
    ingestion,
    loads,
    quality,
    reports,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            star,
            loads,
            histories,
            quality,
            reports,
            analyses,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

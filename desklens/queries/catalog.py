"""Registry of built-in queries: every public function of the modules in :data:`AREAS`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from desklens.queries import (
    analysis,
    changes,
    customers,
    dashboard,
    estimates,
    etl,
    intake,
    links,
    models,
    performance,
    sla,
    streams,
    volume,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    etl,
    analysis,
    dashboard,
    intake,
    changes,
    sla,
    performance,
    volume,
    customers,
    links,
    estimates,
    models,
    streams,
)


def available_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        query.__name__: query for module in AREAS for query in _discover_queries(module)
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _discover_queries(module: ModuleType) -> list[Query]:
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]

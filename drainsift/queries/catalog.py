"""Registry of the predefined queries and their reference SQL, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from drainsift.queries import (
    apps,
    drain,
    labels,
    mining,
    models,
    rates,
    rule_checks,
    streams,
    text,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


QUERIES = discover_queries(
    rates, text, labels, mining, rule_checks, apps, drain, streams, models
)


def get_sql_definition(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if the query has no exact expected result."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)

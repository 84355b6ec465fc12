"""Catalog of named queries over a data directory and the DuckDB reference SQL used to test them."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from cabstand.schema import TRIP_COLUMNS

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "cabstand.plans.reports",
    "cabstand.plans.extracts",
    "cabstand.plans.loading",
    "cabstand.plans.profiling",
    "cabstand.plans.quality",
    "cabstand.plans.traffic",
    "cabstand.plans.network",
    "cabstand.plans.estimates",
    "cabstand.plans.models",
    "cabstand.streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Load a query's DuckDB reference SQL from ``sql/<name>.sql``, or return None if missing.

    ``$trip_columns`` expands to the 19 trip columns, and any other ``$name`` placeholder expands
    to the SQL file of that name as a subquery. Shared subqueries are in ``plans/sql``.
    """
    for package in ("cabstand.plans", *_PACKAGES):
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            return template.substitute(
                {key: _expand_placeholder(key) for key in template.get_identifiers()}
            )
    return None


def _expand_placeholder(placeholder: str) -> str:
    if placeholder == "trip_columns":
        return ", ".join(TRIP_COLUMNS)
    subquery = get_reference_sql(placeholder)
    if subquery is None:
        raise KeyError(f"No SQL file is called {placeholder}")
    return f"(\n{subquery})"

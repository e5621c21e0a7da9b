"""Lookup of predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from kithstar.plans import (
    estimates,
    files,
    friends,
    graph,
    learning,
    quality,
    ratings,
    reviewers,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    files,
    friends,
    ratings,
    reviewers,
    quality,
    updates,
    streams,
    graph,
    estimates,
    learning,
]
_SQL_DIR = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Return the query's reference SQL as one DuckDB statement over views of the dataset tables."""
    return with_definitions((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_definitions(statement: str) -> str:
    """Prepend the shared SQL definitions to a DuckDB statement."""
    definitions = (_SQL_DIR / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement})"

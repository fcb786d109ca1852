"""Registry of built-in queries for the CLI, keyed by name.

Each query takes a SparkSession and a data directory and returns a DataFrame. Queries are discovered
from the public functions in each package's ``queries`` module.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "quality",
    "cleaning",
    "reports",
    "plans",
    "streaming",
    "identity",
    "baskets",
    "estimates",
    "models",
)


def discover_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's queries by name, in definition order."""
    module = import_module(f"tillroll.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


QUERIES = {
    name: query for area in AREAS for name, query in discover_queries(area).items()
}

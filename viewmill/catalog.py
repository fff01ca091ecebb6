"""Catalog of built-in queries, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "features",
    "reports",
    "serving",
    "evaluation",
    "sketches",
    "models",
    "streaming",
    "steps",
)

Query = Callable[..., DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    module = import_module(f"viewmill.{package}.queries")
    return {
        name: query
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }

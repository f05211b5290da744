"""Query discovery by name. A query is a public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "report",
    "incremental",
    "streaming",
    "analytics",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    modules = (import_module(f"foliomart.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }

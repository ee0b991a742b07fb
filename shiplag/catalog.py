"""Registry of named queries. Each takes a session and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "load",
    "audits",
    "reports",
    "forecast",
    "classifier",
    "plans",
    "streaming",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"shiplag.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Catalog of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "documents",
    "warehouse",
    "marts",
    "plans",
    "quality",
    "analytics",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each ``queries`` module whose first parameters are ``spark`` and ``data_dir``."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

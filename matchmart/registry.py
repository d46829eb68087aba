"""Query registry. A query is a public function taking `(spark, data_dir)` in a package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "marts",
    "sources",
    "quality",
    "identity",
    "analysis",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"matchmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

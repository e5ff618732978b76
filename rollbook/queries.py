"""Discovery of the built-in queries."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from rollbook import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public ``query(spark, data_dir) -> DataFrame`` functions in the job packages, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

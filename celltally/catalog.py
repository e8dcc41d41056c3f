"""Discover the functions that run a job or a report over a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "streaming", "reports", "graph", "models", "extracts")


def discover_queries() -> dict[str, QueryFunction]:
    """Return the functions whose required parameters are exactly `spark` and `data_dir`, keyed by name."""
    queries = {}
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"celltally.{package_name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for _, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required_params = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if function.__module__ == module.name and required_params == [
                    "spark",
                    "data_dir",
                ]:
                    queries[function.__name__] = function
    return queries

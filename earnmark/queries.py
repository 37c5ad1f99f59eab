"""Built-in query discovery: public functions that take `(spark, data_dir, ...)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "audits", "history", "analytics", "streaming", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query functions keyed by name, in package order. New queries need no registration."""
    queries = {}
    for package in (importlib.import_module(f"earnmark.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query(function):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

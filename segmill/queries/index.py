"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from segmill import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, folder)`` in the query modules, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name == "extract":
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Registry of the built-in queries, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wallchart import queries

_MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def sql_of(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)

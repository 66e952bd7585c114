"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from carelake import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(
            queries.__path__, f"{queries.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

"""Registry of the named queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from timepoint import plans


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each topic's ``queries`` module, keyed by name."""
    topics = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{topic}.queries") for topic in topics
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

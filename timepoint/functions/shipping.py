"""Pickle-by-value support, so executors can run this package's Python functions without installing it."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module so its functions are serialized with each task instead of imported on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Register this module too: a task may reference an entire registered module, whose globals include this function.
register_module_by_value(__name__)

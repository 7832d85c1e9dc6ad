"""Predefined jobs. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Most also accept `output`, a dataset directory. They read its stored layers instead of recomputing them from the
history, and write their own tables there. Without `output`, writes go to scratch space. When passing `output`, also
pass the dataset's build settings, available from `panelmill.plans.stored.load_build_settings`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

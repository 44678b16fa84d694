"""Discovery of the available queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from redtag import queries


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    packages = (
        import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }

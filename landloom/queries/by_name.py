"""Look up and run predefined queries by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landloom import queries
from landloom.sources.releases import Release, publish


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name not in (__name__, f"{queries.__name__}.inputs"):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if getattr(
                    member, "__module__", None
                ) == module_info.name and not name.startswith("_"):
                    registry[name] = member
    return registry


def run_query(name: str, data_dir: str, output: str) -> Release:
    """Run the named query on a directory of input tables and publish its result."""
    registry = all_queries()
    if name not in registry:
        raise ValueError(
            f"no query is called {name!r}; choose from {', '.join(sorted(registry))}"
        )
    return publish(output, {name: registry[name](SparkSession.active(), data_dir)})

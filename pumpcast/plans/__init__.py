"""Named queries over the standard tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write data take an ``output`` directory,
which defaults to a new one under ``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with an
independent reference implementation in DuckDB SQL; the tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in (
            importlib.import_module(name)
            for name in module_names
            if not name.endswith("_sql")
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

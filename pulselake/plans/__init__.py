"""Ready-to-run queries and jobs. Each takes ``(spark, data_dir)``, reads from ``data_dir``, and returns a DataFrame.

Plans that write output take an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Plans that can be expressed in plain SQL have an accompanying ``*_SQL`` constant with the
equivalent DuckDB query for the default parameters; the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

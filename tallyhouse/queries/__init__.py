"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains the input tables as ``<name>.parquet``. A snapshot is a data directory that
also contains materialized marts, which reports read instead of recomputing.

Jobs that write output also accept an output path, ``out``. It defaults to a new
path in the session's shared directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
        if not m.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

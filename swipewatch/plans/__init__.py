"""Predefined plans that run on a directory of input tables (see ``sources.datasets``).

Every plan is a function of ``(spark, data_dir)`` that runs one job with its default settings and returns the result.
Intermediate output is written to a new directory under ``spark.checkpoint.dir``. For custom settings or persistent
output, call the underlying DataFrame functions and jobs directly, or use the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, ordered by the package that defines them."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, packages)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

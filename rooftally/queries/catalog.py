"""Look up predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftally import queries
from rooftally.queries import inputs, sql


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    helper_modules = {__name__, inputs.__name__, sql.__name__}
    modules = pkgutil.walk_packages(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        if module.name not in helper_modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function) and function.__module__ == module.name
        if not name.startswith("_")
    }

"""Entry points that run the jobs and analyses on a directory of registry tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write data use scratch
storage. Where the result can be expressed in SQL, the adjacent ``<FUNCTION>_SQL`` constant holds an equivalent
DuckDB query over views named after the tables, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover all plans in this package, keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }

"""Predefined pipelines that run over a directory of stored feeds.

Every public function in these modules takes ``(spark, data_dir)``, runs a job over the complete
feeds in that directory and returns the job's output. Each module has a companion ``*_sql.py`` with
equivalent DuckDB queries, which the tests use as reference results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all plan functions in this package and return them keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and _parameters(member) == [
                "spark",
                "data_dir",
            ]:
                plans[name] = member
    return plans


def _parameters(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)

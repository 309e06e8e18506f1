"""Discovery of queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder import analytics, audits, jobs, streaming, warehouse

type Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries by name. They are discovered by signature and need no registration."""
    queries = {}
    for package in (jobs, streaming, warehouse, audits, analytics):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries.update({name: func for name, func in functions if _is_query(func)})
    return dict(sorted(queries.items()))


def _is_query(func: Callable[..., object]) -> bool:
    signature = inspect.signature(func)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

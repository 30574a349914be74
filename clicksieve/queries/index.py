"""Discover the built-in queries and run them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        member.__module__.startswith(__package__)
        and has_query_params
        and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect this package's public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    package = importlib.import_module(__package__)
    module_names = (
        module.name
        for module in pkgutil.iter_modules(package.__path__, f"{__package__}.")
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def run_query(
    name: str, spark: SparkSession, data_dir: str, **settings: object
) -> DataFrame:
    """Run the named query, passing only the ``settings`` that its signature accepts."""
    query = all_queries()[name]
    parameters = inspect.signature(query).parameters
    return query(
        spark,
        data_dir,
        **{
            setting: value
            for setting, value in settings.items()
            if setting in parameters
        },
    )

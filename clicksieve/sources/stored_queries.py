"""Run queries stored in SQL files."""

from collections.abc import Mapping
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def run_query_file(
    spark: SparkSession,
    path: str | Traversable,
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a Spark SQL query from a file.

    ``:name`` is a named parameter marker. Spark binds its value after parsing, which prevents SQL injection.
    ``{name}`` references a DataFrame in ``tables``; catalog tables are referenced directly by name.
    """
    query_file = Path(path) if isinstance(path, str) else path
    return spark.sql(
        query_file.read_text(encoding="utf-8"),
        args=dict(parameters or {}),
        **(tables or {})
    )

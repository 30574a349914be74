"""Generic column helpers shared by other expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in column_names)


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def as_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def complex_literal(value: object, data_type: str) -> Column:
    """Build an array, map or struct literal from one JSON string, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` and its lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]

"""Helpers for detecting physical plans that would not scale."""

import re

from pyspark.sql import DataFrame

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def plan_that_ran(rows: DataFrame) -> str:
    """Execute the query and return its final adaptive plan, in which a reused shuffle appears only once."""
    rows.collect()
    return plan_of(rows).partition("== Initial Plan ==")[0]

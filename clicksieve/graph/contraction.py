"""Shared helpers for algorithms that contract a graph by merging nodes.

Edges have the numeric columns ``source`` and ``target``. A merge step is a table mapping ``node`` to ``parent``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize

_STEPS_PER_JOB = 10


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("source", "target").columns
    )


def map_to_parents(df: DataFrame, column: str, step: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent. Nodes missing from ``step`` are left unchanged."""
    parents = step.select(F.col("node").alias(column), F.col("parent").alias("_parent"))
    return (
        join_lookup(df, parents, [column])
        .withColumn(column, F.coalesce("_parent", column))
        .drop("_parent")
    )


def contract_edges(edges: DataFrame, step: DataFrame) -> DataFrame:
    """Map both endpoints to their parents, with the smaller as ``source``. Self-loops and parallel edges are kept."""
    parent_edges = map_to_parents(map_to_parents(edges, "source", step), "target", step)
    return parent_edges.withColumns(
        {
            "source": F.least("source", "target"),
            "target": F.greatest("source", "target"),
        }
    )


def map_to_roots(df: DataFrame, column: str, steps: Sequence[DataFrame]) -> DataFrame:
    """Replace each node in ``column`` with its root by applying all merge steps in order."""
    for step_number, step in enumerate(steps, start=1):
        df = map_to_parents(df, column, step)
        if step_number % _STEPS_PER_JOB == 0:
            df = materialize(df)
    return df

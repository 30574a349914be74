"""Key-based upserts for Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize
from clicksieve.sources.warehouse import Warehouse


class DuplicateKeyError(ValueError):
    """Raised when the updates contain multiple rows for the same key, making the upsert ambiguous."""


def merge_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the updates with the existing rows that have no matching key, using null-safe equality."""
    return join_lookup(
        existing, updates.select(*keys), keys, "left_anti", match_nulls=True
    ).unionByName(updates)


def get_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return [
        value
        for (value,) in df.select(partition_expr.cast("string")).distinct().collect()
    ]


def _validate_keys_and_get_partitions(
    updates: DataFrame, keys: Sequence[str], partition_expr: Column
) -> list[str]:
    duplicate_key_expr = F.first(
        F.when(F.col("count") > 1, F.to_json(F.struct(*keys))), ignorenulls=True
    )
    key_counts = updates.groupBy(*keys).count()
    affected_partitions, duplicate_key = key_counts.agg(
        F.collect_set(partition_expr.cast("string")), duplicate_key_expr
    ).first()
    if duplicate_key:
        raise DuplicateKeyError(f"more than one row for {duplicate_key}")
    return affected_partitions


def upsert(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    label: str | None = None,
    keys_are_unique: bool = False,
) -> None:
    """Upsert ``updates`` by key, leaving other rows unchanged and creating the table if needed.

    ``partition_expr`` must depend only on the key columns. Only partitions containing an updated key are read
    and rewritten, so the cost scales with the update rather than the table's history. Set ``keys_are_unique``
    when uniqueness is guaranteed, e.g. after a ``groupBy`` on the keys, to write a new table in a single pass.
    """
    if keys_are_unique and not warehouse.exists(table):
        warehouse.replace_partitions(table, updates, partition_expr, label=label)
        return
    updates = materialize(updates)
    affected_partitions = _validate_keys_and_get_partitions(
        updates, keys, partition_expr
    )
    warehouse.create_table(table, updates.schema)
    if affected_partitions:
        merged = merge_rows(warehouse.read(table, affected_partitions), updates, keys)
        warehouse.replace_partitions(
            table, merged, partition_expr, affected_partitions, label
        )

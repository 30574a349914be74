"""Global running totals, row numbers and quantiles that avoid single-partition windows."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import complex_literal
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], counts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running total for each non-null integer count, and also return the grand totals.

    Rows are range-partitioned by ``order_by``, which must be unique per row. Each partition computes a local running
    total, offset by the sum of the preceding partitions. Only one row of sums per shuffle partition is collected.
    The partitions are materialized first, because recomputing them could produce different range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    sums = {row["_range"]: row for row in sums_df.collect()}
    partition_ids = range(max(sums, default=0) + 1)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals, totals = {}, {}
    for name, count in counts.items():
        *offsets, totals[name] = accumulate(
            (sums[pid][name] if pid in sums else 0 for pid in partition_ids), initial=0
        )
        running_totals[name] = complex_literal(offsets, "array<long>")[
            F.col("_range")
        ] + F.sum(count).over(window)
    return partitioned_df.withColumns(running_totals).drop("_range"), totals


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based index, and also return the row count. ``order_by`` must be unique per row."""
    indexed_df, totals = compute_running_totals(df, order_by, {index_col: F.lit(1)})
    return indexed_df.withColumn(index_col, F.col(index_col) - 1), totals[index_col]


def exact_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return the linearly interpolated quantile of a column's non-null values, or None if there are none.

    Spark's ``percentile`` gives the same result, but holds every distinct value in a single task's memory.
    """
    frequencies = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    ranked_df, totals = compute_running_totals(
        frequencies, [column], {"values_so_far": F.col("count")}
    )
    if not totals["values_so_far"]:
        return None
    position = Fraction(str(quantile)) * (totals["values_so_far"] - 1)
    lower, upper = ranked_df.agg(
        F.min(F.when(F.col("values_so_far") > math.floor(position), F.col(column))),
        F.min(F.when(F.col("values_so_far") > math.ceil(position), F.col(column))),
    ).first()
    return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1))


def exact_medians(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the interpolated ``median`` of non-null values per key, without holding a key's values in one task."""
    frequencies = df.filter(F.col(column).isNotNull()).groupBy(key, column).count()
    ranked_df, _ = compute_running_totals(
        frequencies, [key, column], {"so_far": F.col("count")}
    )
    median_rank = F.min(F.col("so_far") - F.col("count")) + (F.sum("count") - 1) / 2
    joined_df = join_lookup(
        ranked_df,
        ranked_df.groupBy(key).agg(median_rank.alias("middle")),
        [key],
        match_nulls=True,
    )
    lower, upper = (
        F.min(F.when(F.col("so_far") > fn("middle"), F.col(column)))
        for fn in (F.floor, F.ceil)
    )
    return joined_df.groupBy(key).agg(((lower + upper) / 2).alias("median"))


def get_top_rows(
    df: DataFrame, column: str, k: int, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``column``, breaking ties by ``tiebreakers`` ascending. Nulls sort last."""
    return df.orderBy(
        F.col(column).desc_nulls_last(),
        *(F.col(name).asc_nulls_last() for name in tiebreakers)
    ).limit(k)


def get_latest_rows(df: DataFrame, time_column: str, key: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most recent rows with a non-null ``time_column``."""
    return get_top_rows(
        df.filter(F.col(time_column).isNotNull()), time_column, k, [key]
    )

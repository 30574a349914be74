"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import all_of, all_not_null


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has one row per join key.

    Spark broadcasts the lookup table if it is under the broadcast threshold. Otherwise, adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain join to a ``groupBy`` on the same key does not qualify, and
    leaves the hot key in one task. A null-safe join does qualify, because it shuffles on its own key expressions.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*join_keys))
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def attach_ad_attributes(
    df: DataFrame, ads: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the given ad columns on ``ad_id``. Unmatched rows get nulls, or are dropped by an inner join."""
    return join_lookup(df, ads.select("ad_id", *columns), ["ad_id"], how)


def union_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def combine_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into a single wide row. Empty DataFrames contribute nulls."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned_df.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned_df.columns)
    )

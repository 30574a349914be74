"""Exact-size random samples and splits, determined only by the row keys and the seed.

Each row's key is hashed to a 64-bit value, and a sample consists of the rows with the lowest hashes. As in Meng (2013),
the cutoff is found without a global sort: it lies in a narrow band around its expected value, so rows below the band
are only counted, and just the O(sqrt(n)) rows inside it are ranked. Sampling is then a simple filter. Keys must be
unique.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.identifiers import deterministic_random

# Half-width of the search band, in standard deviations. A band this wide almost always contains the cutoff.
BAND_DEVIATIONS = 6.0
MAX_CLASSES = 100

TRAIN = "train"
TEST = "test"


class _SplitPoint(NamedTuple):
    """The split boundary after the first ``rows_before`` rows of a class, in hash order."""

    class_value: object
    class_size: int
    lowest_draw: int
    highest_draw: int
    rows_before: int

    def band(self, num_stddevs: float) -> list[int]:
        """Return the hash bounds expected to contain the first row after the split point.

        Bounds are interpolated within the class's observed hash range, since an earlier split narrows that range.
        """
        margin = math.ceil(
            num_stddevs
            * (
                math.sqrt(self.rows_before * (1 - self.rows_before / self.class_size))
                + 1
            )
        )
        ranks = max(self.rows_before - margin, 0), min(
            self.rows_before + margin, self.class_size
        )
        return [
            self.lowest_draw
            + (self.highest_draw - self.lowest_draw) * rank // self.class_size
            for rank in ranks
        ]


def _find_cutoffs(
    hashes: DataFrame, split_points: Sequence[_SplitPoint], num_stddevs: float
) -> list[int]:
    """Find the hash of the first row after each split point, retrying with wider bands if any is missed."""
    if not split_points:
        return []
    bands = (
        F.struct(
            F.lit(index).alias("cut"),
            F.col("class").eqNullSafe(point.class_value).alias("applies"),
            F.lit(point.rows_before).alias("rows_before"),
            *(
                F.lit(bound).alias(name)
                for name, bound in zip(("lowest", "highest"), point.band(num_stddevs))
            ),
        )
        for index, point in enumerate(split_points)
    )
    key_hash = F.col("draw")
    cutoff_by_index = dict(
        hashes.select(key_hash, F.inline(F.array(*bands)))
        .filter(F.col("applies") & (key_hash <= F.col("highest")))
        .groupBy(
            "cut",
            "rows_before",
            F.when(key_hash >= F.col("lowest"), key_hash).alias("draw"),
        )
        .count()
        .withColumn(
            "rows_so_far",
            F.sum("count").over(
                Window.partitionBy("cut").orderBy(key_hash.asc_nulls_first())
            ),
        )
        .filter(F.col("rows_so_far") > F.col("rows_before"))
        .groupBy("cut")
        .agg(F.min_by(key_hash, "rows_so_far"))
        .collect()
    )
    cutoffs = [cutoff_by_index.get(index) for index in range(len(split_points))]
    return (
        _find_cutoffs(hashes, split_points, 4 * num_stddevs)
        if None in cutoffs
        else cutoffs
    )


def _build_split_index(
    rows: DataFrame,
    keys: Sequence[str],
    class_col: Column,
    split_sizes: Callable[[int], Sequence[int]],
    seed: int,
    max_classes: int,
) -> Column:
    """Build an expression for each row's split index, dividing each class in hash order at ``split_sizes``."""
    key_hash = deterministic_random(seed, *keys)
    hashes = rows.select(class_col.alias("class"), key_hash.alias("draw"))
    strata = (
        hashes.groupBy("class")
        .agg(F.count("*").alias("size"), F.min("draw"), F.max("draw"))
        .head(max_classes + 1)
    )
    if len(strata) > max_classes:
        raise ValueError(f"cannot stratify by more than {max_classes} classes")
    split_points = [
        _SplitPoint(*stratum, n)
        for stratum in strata
        for n in split_sizes(stratum.size)
        if n < stratum.size
    ]
    cutoff_conditions = (
        class_col.eqNullSafe(point.class_value) & (key_hash >= cutoff)
        for point, cutoff in zip(
            split_points, _find_cutoffs(hashes, split_points, BAND_DEVIATIONS)
        )
    )
    return sum((condition.cast("int") for condition in cutoff_conditions), F.lit(0))


def _split_sizes_from_fractions(
    *fractions: float | Fraction,
) -> Callable[[int], list[int]]:
    """Return a function that computes these fractions of a class size, rounded half up using exact arithmetic."""
    for share in fractions:
        if not 0 <= share <= 1:
            raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return lambda size: [
        math.floor(Fraction(str(share)) * size + Fraction(1, 2)) for share in fractions
    ]


def sample_rows(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    size: int | None = None,
    share: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample exactly ``size`` rows (all, if there are fewer) or the fraction ``share``, without replacement."""
    if (size is None) == (share is None):
        raise ValueError("give either size or share")
    if size is not None and size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    split_sizes = (
        _split_sizes_from_fractions(share) if size is None else lambda _: [size]
    )
    return rows.filter(
        _build_split_index(rows, keys, F.lit("all"), split_sizes, seed, max_classes=1)
        == 0
    )


def stratified_sample(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_class: int,
    label: str = "label",
    seed: int = 42,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Sample exactly ``rows_per_class`` rows from each class. Smaller classes are kept in full."""
    return rows.filter(
        _build_split_index(
            rows, keys, F.col(label), lambda _: [rows_per_class], seed, max_classes
        )
        == 0
    )


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    test_fraction: float = 0.25,
    seed: int = 42,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add a ``split`` column: "test" for exactly ``test_fraction`` of each class, rounded half up, else "train"."""
    index = _build_split_index(
        rows,
        keys,
        F.col(label),
        _split_sizes_from_fractions(test_fraction),
        seed,
        max_classes,
    )
    return rows.withColumn("split", F.when(index == 0, TEST).otherwise(TRAIN))


def stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    num_folds: int = 3,
    seed: int = 42,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add a zero-based ``fold`` column. Each class's row count differs by at most 1 between folds."""
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")
    split_sizes = _split_sizes_from_fractions(
        *(Fraction(fold, num_folds) for fold in range(1, num_folds))
    )
    return rows.withColumn(
        "fold",
        _build_split_index(rows, keys, F.col(label), split_sizes, seed, max_classes),
    )

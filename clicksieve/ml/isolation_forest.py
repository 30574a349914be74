"""Unsupervised anomaly detection with the isolation forest algorithm (Liu, Ting and Zhou, 2008).

Anomalies take fewer random splits to isolate than normal rows. Each tree is built in one task from a few hundred rows,
so the model has a fixed size (under 2 MB by default) and can be serialized with the scoring tasks.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.identifiers import deterministic_random
from clicksieve.operators.ordering import exact_quantile
from clicksieve.operators.sampling import sample_rows
from clicksieve.sources.scratch import materialize

# Pickle this module by value so that executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREE_ARRAY_TYPES = {
    "feature": "int",
    "threshold": "double",
    "path_length": "double",
    "lowest": "double",
    "highest": "double",
}
_TREE_SCHEMA = ", ".join(
    [
        "tree int",
        *(
            f"{name} array<{element_type}>"
            for name, element_type in _TREE_ARRAY_TYPES.items()
        ),
    ]
)


def _expected_depth(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build a full binary tree in heap order. Unsplit nodes route all rows left to a single leaf."""
    num_internal_nodes = 2**max_depth - 1
    feature = np.zeros(num_internal_nodes, np.int32)
    threshold = np.full(num_internal_nodes, np.inf)
    path_length = np.zeros(2**max_depth)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        mins = rows.min(axis=0, initial=np.inf)
        maxs = rows.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            path_length[(node + 1) * 2 ** (max_depth - depth) - 2**max_depth] = (
                depth + _expected_depth(len(rows))
            )
            continue
        split_feature = feature[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        threshold[node] = rng.uniform(mins[split_feature], maxs[split_feature])
        right_mask = rows[:, split_feature] > threshold[node]
        stack += [
            (2 * node + 1, depth + 1, rows[~right_mask]),
            (2 * node + 2, depth + 1, rows[right_mask]),
        ]
    return dict(
        zip(
            _TREE_ARRAY_TYPES,
            (feature, threshold, path_length, sample.min(axis=0), sample.max(axis=0)),
        )
    )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest, stored as arrays with one row per tree."""

    features: Sequence[str]
    sample_size: int
    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def score(self, for_new_rows: bool = False) -> Column:
        """Return an expression for the isolation score, from 0 to 1. Higher scores are more anomalous.

        Splits lie within a tree's sample range, so a value far outside it scores like the most extreme one seen.
        With ``for_new_rows``, a row outside that range by more than the range's width gets a path length of 1.
        """
        feature_range = self.highest - self.lowest
        trees = (
            self.feature,
            self.threshold,
            self.path_length,
            self.lowest - feature_range,
            self.highest + feature_range,
        )

        @F.pandas_udf("double")
        def isolation_score(batch: pd.DataFrame) -> pd.Series:
            values = np.ascontiguousarray(batch.to_numpy(float))
            row_offsets = np.arange(len(batch)) * values.shape[1]
            total_path_length = np.zeros(len(batch))
            for feature, threshold, path_length, lower_bound, upper_bound in zip(
                *trees
            ):
                node = np.zeros(len(batch), np.int64)
                for _ in range(len(feature).bit_length()):
                    node = (
                        2 * node
                        + 1
                        + (values.take(row_offsets + feature[node]) > threshold[node])
                    )
                is_out_of_bounds = for_new_rows and (
                    (values < lower_bound) | (values > upper_bound)
                ).any(axis=1)
                total_path_length += np.where(
                    is_out_of_bounds, 1.0, path_length[node - len(feature)]
                )
            return pd.Series(
                2
                ** (
                    -total_path_length
                    / len(self.feature)
                    / max(_expected_depth(self.sample_size), 1.0)
                )
            )

        return isolation_score(F.struct(*self.features))


def fit_isolation_forest(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    trees: int = 200,
    sample_size: int = 256,
    seed: int = 42,
) -> IsolationForest:
    """Fit an isolation forest, building each tree on its own random sample of at most ``sample_size`` rows."""
    pool = materialize(sample_rows(df, keys, size=trees * sample_size, seed=seed))
    pool_size = pool.count()
    max_depth = math.ceil(math.log2(max(min(sample_size, pool_size), 2)))

    # Each tree samples the pool rows with its lowest random draws. Pre-filter so that only candidates are shuffled.
    candidate_fraction = (2 * sample_size + 100) / max(pool_size, 1)
    samples = (
        pool.repartition(*keys)
        .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees))))
        .withColumn("draw", deterministic_random(seed, "tree", *keys) / 2.0**64 + 0.5)
        .where(F.col("draw") <= candidate_fraction)
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "tree")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("tree").orderBy("draw"))
        )
        .where(F.col("rank") <= sample_size)
        .select("tree", *features)
    )

    def fit_tree(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        tree = _grow_tree(
            sample[list(features)].to_numpy(float),
            max_depth,
            np.random.default_rng([seed, key[0]]),
        )
        return pd.DataFrame([{"tree": key[0], **tree}])

    fitted_trees = sorted(
        samples.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
    )
    arrays = (
        np.array([tree[name] for tree in fitted_trees]) for name in _TREE_ARRAY_TYPES
    )
    return IsolationForest(features, min(sample_size, pool_size), *arrays)


def with_anomaly_scores(
    df: DataFrame,
    forest: IsolationForest,
    contamination: float = 0.02,
    usual: DataFrame | None = None,
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_outlier``, which is true for positive scores.

    Scores are offset so that the top ``contamination`` fraction of the baseline (``usual``, or else ``df``) is positive.
    """
    score = forest.score(for_new_rows=usual is not None)
    scored = materialize(df.withColumn("anomaly_score", score))
    baseline_scores = (
        scored
        if usual is None
        else materialize(usual.select(score.alias("anomaly_score")))
    )
    threshold = exact_quantile(baseline_scores, "anomaly_score", 1 - contamination)
    shifted = scored.withColumn(
        "anomaly_score", F.col("anomaly_score") - F.lit(threshold)
    )
    return shifted.withColumn("is_outlier", F.col("anomaly_score") > 0)

"""Global feature importance and per-row feature attributions for forest classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import as_indicator
from clicksieve.functions.identifiers import deterministic_random
from clicksieve.ml.classifiers import Classifier
from clicksieve.ml.metrics import DEFAULT_THRESHOLD
from clicksieve.ml.training_data import FEATURES
from clicksieve.operators.ordering import add_row_index
from clicksieve.sources.scratch import materialize


def permutation_importance(
    forest: Classifier,
    test_df: DataFrame,
    keys: Sequence[str],
    repeats: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return the mean and standard deviation of the accuracy drop when each feature is permuted across all test rows.

    Each repeat indexes the rows in a new random order, and a join on that index pairs every row with a random row. The
    row is then scored once per feature, with that feature's value taken from the paired row.
    """

    def is_correct(prediction: Column) -> Column:
        return as_indicator(as_indicator(prediction) == F.col("label"))

    baseline_correct = is_correct(
        forest.leaves.probability("values") >= DEFAULT_THRESHOLD
    ).alias("was_correct")
    baseline = materialize(
        forest.with_values(test_df, "values").select(
            *keys, "values", "label", baseline_correct
        )
    )
    indexed, row_count = add_row_index(baseline, keys, "position")

    replicated = baseline.select(
        *keys,
        "values",
        F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"),
    )
    with_sort_key = replicated.withColumn(
        "draw", deterministic_random(seed, "repeat", *keys)
    )
    permuted, _ = add_row_index(with_sort_key, ["repeat", "draw", *keys], "position")
    position = F.try_mod("position", F.lit(row_count)).alias("position")
    sorted_by_repeat = F.sort_array(F.collect_list(F.struct("repeat", "values")))
    replacements = permuted.groupBy(position).agg(
        sorted_by_repeat["values"].alias("donors")
    )

    predictions = F.posexplode(
        forest.leaves.swapped_verdicts("values", "donors", DEFAULT_THRESHOLD)
    )
    return (
        indexed.join(replacements, "position")
        .select("label", "was_correct", predictions.alias("variant", "verdict"))
        .groupBy("variant")
        .agg(F.avg(F.col("was_correct") - is_correct(F.col("verdict"))).alias("loss"))
        .withColumn("feature", F.lit(list(FEATURES))[F.col("variant") % len(FEATURES)])
        .groupBy("feature")
        .agg(
            F.avg("loss").alias("importance_mean"),
            F.stddev_pop("loss").alias("importance_std"),
        )
        .orderBy(F.col("importance_mean").desc(), "feature")
    )


def prediction_attributions(
    forest: Classifier, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with the feature's contribution to the predicted fraud probability.

    Each split on the decision path changes the expected fraud rate, and that change is attributed to the split
    feature. ``base_value`` plus a row's contributions therefore equals its ``pred_proba``.
    """
    base_value = forest.leaves.base_value
    probability = sum(
        (F.col("contributions")[index] for index in range(len(FEATURES))),
        F.lit(base_value),
    )
    attributions = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("string").alias("feature_value"),
            F.col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(FEATURES)
    )
    with_contributions = forest.with_values(df, "_values").withColumn(
        "contributions", forest.leaves.contributions("_values")
    )
    return with_contributions.select(
        *keys,
        F.inline(F.array(*attributions)),
        F.lit(base_value).alias("base_value"),
        F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)).alias("pred_proba"),
    )

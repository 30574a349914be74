"""Mix corpus sources to target weights using systematic sampling (Madow, 1949).

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy counts, all shifted
by one random offset. A document is emitted once for each integer in its interval. Documents are ordered by size so that
a source's word count, and not only its document count, is close to the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import complex_literal, fill_null
from clicksieve.llm.frames import materialize_step
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ordering import add_row_index

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Prefix sums are hierarchical: source, size class, bucket group (``shelf``), bucket, document. This avoids skew, as
# each task processes only a small part of a source, even if all its documents have the same size.
SIZE_CLASSES_PER_DOUBLING = 32
BUCKETS_PER_CLASS = 4096
BUCKETS_PER_GROUP = 64

# Sum expected copies as decimals so that the sample does not depend on summation order.
_COPIES_TYPE = "decimal(24,12)"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return fill_null(F.regexp_count(text, F.lit(WORD_PATTERN)), 0).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = materialize_step(docs.select("source").distinct())
    ranked, _ = add_row_index(sources, [F.col("source").asc_nulls_last()], "rank")
    return ranked.select(
        "source",
        complex_literal(list(weights), "array<double>")[
            F.col("rank") % len(weights)
        ].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    The budget, ``budget_share`` times the total word count, is split among sources by ``weights``: a mapping or a
    DataFrame of ``source`` and ``weight``. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed by weight. A document's copy count is its source's target-to-size ratio, rounded up or down. The
    plan is deterministic for the same rows and seed.

    Null is a valid source, and sources without a weight are not sampled. Null and empty texts have size 0 and get no
    copies; long texts are not truncated. Ties in size are broken by a hash of id and text. Ids may be null or
    duplicated, as each row is sampled separately. Empty input returns an empty result.
    """
    if budget_share < 0 or max_repeats <= 0:
        raise ValueError(
            "the budget cannot be negative, and max_repeats must be positive"
        )
    if not isinstance(weights, DataFrame):
        weight_rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights = docs.sparkSession.range(1).select(
            F.inline(
                complex_literal(
                    weight_rows, "array<struct<source: string, weight: double>>"
                )
            )
        )

    size, doc_hash = F.col("size"), F.col("draw")
    bucket_key = F.struct(
        "source",
        F.floor(F.log2(size + 1) * SIZE_CLASSES_PER_DOUBLING).alias("size_class"),
        F.pmod(doc_hash, F.lit(BUCKETS_PER_CLASS)).alias("bucket"),
    )
    result_cols = ["size", "source_size", "target", "copies"]
    # Alias passthrough columns by position to avoid name collisions while still allowing column pruning.
    passthrough_cols = {
        i: name
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    }
    bucketed_docs = docs.select(
        *(
            F.col(f"`{name.replace('`', '``')}`").alias(f"_{i}")
            for i, name in passthrough_cols.items()
        ),
        "source",
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("place", bucket_key)
    buckets = materialize_step(
        bucketed_docs.groupBy("place").agg(
            F.count_if(size > 0).alias("documents"), F.sum(size).alias("words")
        )
    )

    source_sizes = buckets.groupBy("place.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = compute_source_targets(source_sizes, weights, budget_share, max_repeats)
    expected_copies = F.when(size > 0, F.col("rate")).otherwise(0)
    start = F.col("start") + _exclusive_prefix_sum(
        expected_copies, ["place"], [size, doc_hash]
    )
    return (
        bucketed_docs.join(_compute_bucket_offsets(buckets, targets, seed), "place")
        .withColumn("start", start)
        .withColumn(
            "copies",
            (F.floor(F.col("start") + expected_copies) - F.floor("start")).cast("long"),
        )
        .select(
            *(F.col(f"_{i}").alias(name) for i, name in passthrough_cols.items()),
            *result_cols,
        )
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each plan row ``copies`` times, with a one-based ``copy`` index."""
    return plan.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, returning ``source``, ``source_size`` and ``target``."""
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize_step(
        join_lookup(source_sizes, weights, ["source"], match_nulls=True).fillna(
            {"weight": 0.0}
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _compute_bucket_offsets(
    buckets: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each bucket's ``start``: its source's random offset plus the expected copies of preceding buckets."""
    rate = fill_null(F.try_divide("target", "source_size"), 0).cast(_COPIES_TYPE)
    with_rates = join_lookup(
        buckets.select("*", "place.*"),
        targets.withColumn("rate", rate),
        ["source"],
        match_nulls=True,
    )
    expected_copies = (F.col("rate") * F.col("documents").cast("decimal(12,0)")).cast(
        _COPIES_TYPE
    )
    with_groups = with_rates.withColumns(
        {
            "expected": expected_copies,
            "shelf": F.floor(F.col("bucket") / BUCKETS_PER_GROUP),
        }
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    with_offsets = _with_start_offset(
        with_groups, ["source", "size_class", "shelf", "bucket"], offset
    )
    return with_offsets.select("place", "source_size", "target", "rate", "start")


def _with_start_offset(
    df: DataFrame, hierarchy: Sequence[str], offset: Column
) -> DataFrame:
    """Add each row's ``start``: its parent's start in ``hierarchy`` plus the ``expected`` of its preceding siblings."""
    *parent_keys, child_key = hierarchy
    prefix_sum = _exclusive_prefix_sum(F.col("expected"), parent_keys, [child_key])
    if len(parent_keys) == 1:
        return df.withColumn("start", offset + prefix_sum)
    parent_totals = df.groupBy(*parent_keys).agg(
        F.sum("expected").cast(_COPIES_TYPE).alias("expected")
    )
    parent_starts = _with_start_offset(parent_totals, parent_keys, offset).select(
        *parent_keys, "start"
    )
    return join_lookup(df, parent_starts, parent_keys, match_nulls=True).withColumn(
        "start", F.col("start") + prefix_sum
    )


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return fill_null(F.sum(value).over(preceding_rows), 0).cast(_COPIES_TYPE)

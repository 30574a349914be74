"""Correct misspelled ad categories with fuzzy matching."""

from collections.abc import Mapping, Sequence
from difflib import get_close_matches
from types import MappingProxyType

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import all_not_null
from clicksieve.functions.text import null_if_empty, strip
from clicksieve.operators.joins import join_lookup

# Canonical ad categories and corrections for known typos.
CANONICAL_CATEGORIES = ("retail", "tech", "finance", "travel")
KNOWN_TYPOS = MappingProxyType({"moblie": "mobile", "retal": "retail"})


def normalize_categories_fuzzy(
    ads: DataFrame,
    canonical: Sequence[str] = CANONICAL_CATEGORIES,
    min_similarity: float = 0.7,
    known_typos: Mapping[str, str] = KNOWN_TYPOS,
) -> DataFrame:
    """Add ``category_norm``: the closest canonical category, falling back to the lowercased original.

    Similarity is the Ratcliff-Obershelp ratio, which tolerates transposed letters better than edit distance.
    Spark has no built-in for it, so a pandas UDF computes it once per distinct non-canonical value.
    """

    @F.pandas_udf("string")
    def find_closest_category(categories: pd.Series) -> pd.Series:
        return categories.map(
            lambda text: next(
                iter(get_close_matches(text, canonical, 1, min_similarity)), None
            )
        )

    normalized_ads = ads.withColumn(
        "category_norm", F.lower(null_if_empty(strip(F.col("category"))))
    )
    corrections = (
        normalized_ads.where(
            all_not_null("category_norm")
            & ~F.col("category_norm").isin(list(canonical))
        )
        .select("category_norm")
        .distinct()
        .withColumn("correction", find_closest_category("category_norm"))
    )
    return (
        join_lookup(normalized_ads, corrections, ["category_norm"])
        .withColumn("category_norm", F.coalesce("correction", "category_norm"))
        .drop("correction")
        .replace(dict(known_typos), subset=["category_norm"])
    )

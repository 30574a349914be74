"""Detect hot keys with too many clicks for one task, so that only those incur the cost of skew handling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate click count at which a key is worth splitting across tasks.
HOT_KEY_CLICK_THRESHOLD = 20_000

_NUM_BUCKETS = 4096


class KeySkewProfile(NamedTuple):
    """The total click count, whether any hot keys exist, and a predicate matching all clicks with a hot key."""

    clicks: int
    has_floods: bool
    is_flooded: Column


def find_floods(
    clicks: DataFrame, keys: Sequence[str], flood_clicks: int = HOT_KEY_CLICK_THRESHOLD
) -> KeySkewProfile:
    """Detect hot keys from hash bucket counts to minimize shuffling. All keys in an oversized bucket count as hot."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(clicks.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * total // _NUM_BUCKETS + flood_clicks
    ]
    return KeySkewProfile(total, bool(hot_buckets), bucket.isin(hot_buckets))

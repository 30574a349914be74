"""Exact pairwise comparison within buckets of any size, using bounded tasks and without emitting all pairs.

A large bucket is split into blocks, and each pair of blocks is compared in one tile. A tile emits only a spanning
forest of its matches, so it outputs fewer edges than it has members.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LINKS_SCHEMA = "source long, target long"


def block_tile_ids(block: Column, num_blocks: Column) -> Column:
    """Return the ids of the tiles that pair ``block`` with each of the first ``num_blocks`` blocks except itself."""

    def get_tile_id(other_block: Column) -> Column:
        max_block = F.greatest(block, other_block)
        return F.shiftright(max_block * (max_block - 1), 1) + F.least(
            block, other_block
        )

    return F.transform(
        F.array_remove(F.sequence(F.lit(0).cast("long"), num_blocks - 1), block),
        get_tile_id,
    )


def spanning_links(
    nodes: np.ndarray, pair_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Build a spanning forest with union-find. ``pair_batches`` holds the input edges as indices into ``nodes``."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    for left, right in pair_batches:
        left = roots[inverse[left]]
        right = roots[inverse[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(ancestors := roots[roots], roots):
                roots = ancestors
            left, right = roots[left], roots[right]
    has_parent = node_ids[roots] != node_ids
    return pa.record_batch(
        {"source": node_ids[has_parent], "target": node_ids[roots[has_parent]]}
    )

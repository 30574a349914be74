"""Near-duplicate paragraph clustering: MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

Paragraphs that match in a band share a bucket. Each is first compared with the bucket's pivot, the member with the most
copies, which resolves large groups of near-duplicates in linear time. Large groups that only share a passage are also
pruned in linear time, by counting the shingles unique to each member. Members still in different clusters are then
compared pairwise in tiles, so no link between colliding paragraphs is missed, regardless of bucket size.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.graph.components import connected_components
from clicksieve.graph.contraction import map_to_parents
from clicksieve.llm.frames import materialize_step
from clicksieve.llm.tiles import LINKS_SCHEMA, spanning_links, block_tile_ids
from clicksieve.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    map_texts,
    mix64,
    shingle_hashes,
    build_struct_lists,
)
from clicksieve.operators.joins import join_lookup

# Each paragraph counts as at least this many bytes of a block, which bounds the number of paragraphs per tile.
_MIN_BYTES = 512
_SHINGLES_PER_PRODUCT = 1024
# Up to this bucket size, pairwise comparison is cheaper than counting shingles.
_SMALL_BUCKET_SIZE = 128


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for paragraphs whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The bands are tuned so that a pair exactly at the threshold collides with probability ``recall``; more similar pairs
    are more likely to collide. A tile compares two blocks of about ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 32
    block_bytes: int = 1 << 19
    seed: int = 42

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)``, maximizing rows per band within ``max_hashes`` to minimize false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold lies above 0 and at most at 1, and the recall between 0 and 1"
            )
        for rows in range(self.max_hashes, 0, -1):
            band_match_prob = self.threshold**rows
            bands = (
                1
                if band_match_prob == 1
                else math.ceil(math.log1p(-self.recall) / math.log1p(-band_match_prob))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def buckets(self, paragraph: Column | str) -> Column:
        """Return one bucket hash per band. The paragraph must contain at least one complete shingle."""
        width = self.shingle_words
        permutations = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.banding(), dtype=np.uint64
            )
            | 1
        )

        def compute_band_hashes(texts: list[bytes]) -> pa.Array:
            words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
            shingles = shingle_hashes(words.hashes(), width)[words.room() >= width]
            shingle_offsets = words.offsets[:-1] - (width - 1) * np.arange(len(texts))
            buckets = np.zeros((len(permutations), len(texts)), np.uint64)
            for (band, _), multiplier in np.ndenumerate(permutations):
                buckets[band] = mix64(
                    buckets[band]
                    ^ np.minimum.reduceat(shingles * multiplier, shingle_offsets)
                )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(buckets),
                buckets.T.ravel().view(np.int64),
            )

        return map_texts(compute_band_hashes, paragraph, "array<long>")

    def shingle_sets(self, texts: list[bytes]) -> pa.Array:
        """Return each paragraph's distinct shingles as structs of ``shingle`` hash and the paragraph's ``set_size``."""
        shingle_bytes = (map(b" ".join, self._shingles(text)) for text in texts)
        sets = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text_shingles), np.uint64)
            for text_shingles in shingle_bytes
        ]
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int32)
        shingles = np.concatenate(sets).view(np.int64)
        return build_struct_lists(
            np.r_[0, np.cumsum(sizes)],
            shingle=shingles,
            set_size=np.repeat(sizes, sizes),
        )

    def jaccard(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Compute the exact Jaccard similarity of each pair of paragraphs."""
        pairs = zip(
            map(self._shingles, left.to_pylist()),
            map(self._shingles, right.to_pylist()),
        )
        return pa.array([len(a & b) / len(a | b) for a, b in pairs], pa.float64())

    def similar_pairs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Find all similar pairs, computing exact overlaps as the binary shingle matrix times its transpose."""
        shingle_ids = defaultdict(count().__next__)
        sets = [
            np.fromiter(map(shingle_ids.__getitem__, self._shingles(text)), np.int64)
            for text in texts
        ]
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int32)
        shingles = np.concatenate(sets)
        is_shared = np.bincount(shingles)[shingles] > 1
        rows = np.repeat(np.arange(len(texts)), sizes)[is_shared]
        shared_shingles, columns = np.unique(shingles[is_shared], return_inverse=True)

        overlaps = np.zeros((len(texts), len(texts)), np.int32)
        for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
            matrix = np.zeros(
                (len(texts), min(_SHINGLES_PER_PRODUCT, len(shared_shingles) - start)),
                np.float32,
            )
            in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
            overlaps += (matrix @ matrix.T).astype(np.int32)
        return np.nonzero(
            np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold, 1)
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(self.shingle_words))))


def cluster_paragraphs(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign a ``cluster`` to each ``id`` in ``texts``, which must contain the ``paragraph`` of every bucket member.

    ``members`` has the columns ``bucket``, ``id`` and ``copies`` (the paragraph's occurrence count).
    """
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("copies", "id"))["id"].alias("pivot")
    )
    non_pivots = materialize_step(
        join_lookup(members, pivots, ["bucket"]).filter(F.col("id") != F.col("pivot"))
    )
    clustered = materialize_step(
        _merge_clusters(
            texts.withColumn("cluster", F.col("id")),
            _find_pivot_links(non_pivots, texts, minhash),
        )
    )
    return _merge_clusters(
        clustered.select("id", "cluster"),
        _find_cross_cluster_links(non_pivots, clustered, minhash),
    )


def _merge_clusters(df: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links).select(
        "node", F.col("component").alias("parent")
    )
    return map_to_parents(df, "cluster", components)


def _find_pivot_links(
    non_pivots: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = non_pivots.select("id", "pivot").distinct().join(texts, "id")
    pairs = join_lookup(
        pairs,
        texts.select("id", "paragraph").toDF("pivot", "pivot_paragraph"),
        ["pivot"],
        "inner",
    )
    similarity = F.arrow_udf(minhash.jaccard, "double")("paragraph", "pivot_paragraph")
    return (
        pairs.filter(similarity >= minhash.threshold)
        .select("id", "pivot")
        .toDF("source", "target")
    )


def prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of large buckets that have too many unique shingles to reach the similarity threshold.

    The fraction of a paragraph's shingles shared with others is an upper bound on its similarity, so no link is lost.
    A hash collision can only make a unique shingle appear shared.
    """
    needs_pruning = (F.count("*") > _SMALL_BUCKET_SIZE) & (
        F.min("cluster") != F.max("cluster")
    )
    large_buckets = materialize_step(
        members.groupBy("bucket")
        .agg(needs_pruning.alias("in_crowd"))
        .filter("in_crowd")
    )
    candidate_ids = (
        join_lookup(members, large_buckets, ["bucket"], "left_semi")
        .select("id")
        .distinct()
    )
    shingles = map_texts(
        minhash.shingle_sets, "paragraph", "array<struct<shingle: long, set_size: int>>"
    )
    unmatchable = materialize_step(
        texts.join(candidate_ids, "id")
        .select("id", F.inline(shingles))
        .groupBy("shingle")
        .agg(
            F.min("id").alias("id"),
            F.min("set_size").alias("set_size"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("id", "set_size")
        .count()
        .filter(
            (F.col("set_size") - F.col("count")) / F.col("set_size") < minhash.threshold
        )
        .select("id", F.lit(True).alias("in_crowd"))
    )
    return (
        join_lookup(members, large_buckets, ["bucket"])
        .join(unmatchable, ["id", "in_crowd"], "left_anti")
        .select(*members.columns)
    )


def _find_cross_cluster_links(
    non_pivots: DataFrame, clustered: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find links between clusters that share a bucket, skipping block pairs within the bucket's largest cluster."""
    paragraph_sizes = clustered.select(
        "id",
        "cluster",
        F.greatest(F.length("paragraph"), F.lit(_MIN_BYTES)).alias("size"),
    )
    members = materialize_step(
        prune_unmatchable_members(
            materialize_step(
                non_pivots.select("bucket", "id").join(paragraph_sizes, "id")
            ),
            clustered,
            minhash,
        )
    )
    multi_cluster_buckets = (
        members.groupBy("bucket", "cluster")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "cluster"))["cluster"].alias("largest"),
            F.ceil(F.max("size") / minhash.block_bytes).alias("settled_blocks"),
            F.ceil((F.sum("size") - F.max("size")) / minhash.block_bytes).alias(
                "stray_blocks"
            ),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    id_hash = F.xxhash64("id")
    other_blocks = F.col("stray_blocks")
    largest_cluster_blocks = F.col("settled_blocks")
    tiles = F.when(
        F.col("cluster") == F.col("largest"),
        block_tile_ids(
            other_blocks + F.pmod(id_hash, largest_cluster_blocks), other_blocks
        ),
    )
    tiles = tiles.otherwise(
        block_tile_ids(
            F.pmod(id_hash, other_blocks), other_blocks + largest_cluster_blocks
        )
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        pairs = minhash.similar_pairs(tile["paragraph"].to_pylist())
        return pa.table(spanning_links(tile["cluster"].to_numpy(), [pairs]))

    return (
        join_lookup(members, multi_cluster_buckets, ["bucket"], "inner")
        .join(clustered.drop("cluster"), "id")
        .select("bucket", F.explode(tiles).alias("tile"), "cluster", "paragraph")
        .groupBy("bucket", "tile")
        .applyInArrow(find_tile_links, LINKS_SCHEMA)
        .distinct()
    )

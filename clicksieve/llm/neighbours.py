"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per bounded-size shard.

The index is a table with one row per vector. Each query block is replicated to every shard, and the per-shard results
are merged. A task holds one shard and one block in memory, regardless of table size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.llm.frames import materialize_step
from clicksieve.llm.hnsw import INSERT_BATCH_SIZE, Graph
from clicksieve.llm.words import concat_ranges

_INDEX_SCHEMA = "dimensions int, shard long, vec_id long, node int, vector array<double>, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class NeighbourIndex:
    """Sharded HNSW index. ``nodes`` can be saved and reloaded like any table; search needs ``shards`` and ``links``.

    Identical vectors in a shard share a ``node``, whose first row stores the ``vector`` and the flat ``neighbours``
    array: ``2 * links`` slots for the base layer, then ``links`` slots for each higher layer containing the node.
    """

    nodes: DataFrame
    shards: int
    links: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 128,
        block_size: int = 8192,
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

        Queries have ``vec_id`` and ``embedding`` columns and never match their own id. The score is the exact distance
        in double precision, with ties broken by the smaller id. A larger ``beam_width`` improves recall but is slower.
        Queries are validated as in ``build_index``; a query with no comparable vectors returns no rows.
        """
        width = max(beam_width, k + 1)
        return self._nearest(
            queries, k, block_size, lambda graph, batch: graph.search(batch, width)
        )

    def search_exactly(
        self, queries: DataFrame, k: int = 10, block_size: int = 8192
    ) -> DataFrame:
        """Like ``search``, but find the exact nearest neighbours by brute force."""
        return self._nearest(
            queries,
            k,
            block_size,
            lambda graph, batch: [np.arange(len(graph.vectors))] * len(batch),
        )

    def recall(
        self, queries: DataFrame, k: int = 10, beam_width: int = 128
    ) -> float | None:
        """Return the recall@k of ``search`` against exact search, or None if there are no true neighbours."""
        approx_results = self.search(queries, k, beam_width).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        comparison = self.search_exactly(queries, k).join(
            approx_results, ["query_id", "vec_id"], "left"
        )
        return comparison.agg(F.avg(fill_null("found", 0))).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, block_size: int, find_candidates: Callable
    ) -> DataFrame:
        if k < 1:
            raise ValueError(f"cannot find {k} neighbours")
        queries = materialize_step(_filter_valid_embeddings(queries).distinct())
        links = self.links
        num_blocks = max(math.ceil(queries.count() / block_size), 1)
        query_blocks = queries.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
        )
        query_blocks = query_blocks.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.shards - 1))),
        )
        nodes = self.nodes.withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
        )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            batches = (
                _search_shard_top_k(block, shard, links, k, find_candidates)
                if len(block) and len(shard)
                else []
            )
            return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()

        group_keys = "dimensions", "shard", "block"
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            query_blocks.groupBy(*group_keys)
            .cogroup(nodes.groupBy(*group_keys))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def build_index(
    embeddings: DataFrame,
    shard_size: int = 8192,
    links: int = 16,
    beam_width: int = 80,
    seed: int = 42,
) -> NeighbourIndex:
    """Index all valid ``vec_id`` and ``embedding`` rows in shards of about ``shard_size`` rows.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null or non-finite value.
    Only vectors of the same dimension are compared. Duplicate rows count once, and an id with several vectors is
    scored by the nearest one. Other columns are ignored. Empty input produces an index that returns no results.
    """
    if not 2 <= links <= beam_width:
        raise ValueError(
            "a node needs at least two links, and the beam must be at least as wide"
        )
    valid_embeddings = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(valid_embeddings.count() / shard_size), 1)
    sharded = valid_embeddings.distinct().withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "vec_id", "vector"), F.lit(num_shards))
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        return _index_shard(shard, links, beam_width, seed)

    return NeighbourIndex(
        materialize_step(
            sharded.groupBy("dimensions", "shard").applyInArrow(
                build_shard, _INDEX_SCHEMA
            )
        ),
        num_shards,
        links,
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .withColumn("dimensions", F.size(vector))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, table["dimensions"][0].as_py())
    )


def _index_shard(shard: pa.Table, links: int, beam_width: int, seed: int) -> pa.Table:
    unique_vectors, inverse_indices = np.unique(
        _to_matrix(shard), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(seed).permutation(len(unique_vectors))
    graph = Graph.build(unique_vectors[permutation], links, beam_width)
    flat_neighbours = [
        np.hstack([layer[node] for layer in graph.layers if node < len(layer)])
        for node in range(len(unique_vectors))
    ]

    nodes = np.argsort(permutation).astype(np.int32)[inverse_indices]
    is_duplicate = np.ones(len(nodes), bool)
    is_duplicate[np.unique(nodes, return_index=True)[1]] = False
    masked_nodes = pa.array(nodes, mask=is_duplicate)
    return pa.table(
        {
            **{name: shard[name] for name in ("dimensions", "shard", "vec_id")},
            "node": nodes,
            "vector": pa.array(list(graph.vectors)).take(masked_nodes),
            "neighbours": pa.array(flat_neighbours).take(masked_nodes),
        }
    )


def _load_shard_graph(shard: pa.Table, links: int) -> Graph:
    """Reconstruct the graph from a shard's rows, which must be sorted by node."""
    neighbours = shard["neighbours"].combine_chunks().drop_null()
    slots = neighbours.flatten().to_numpy()
    lengths = neighbours.value_lengths().to_numpy()
    offsets = (np.cumsum(lengths) - lengths)[:, None]
    layers = [slots[offsets + np.arange(2 * links)]]
    for start in range(2 * links, lengths[0], links):
        layers.append(slots[offsets[lengths > start] + np.arange(start, start + links)])
    return Graph(_to_matrix(shard), layers)


def _search_shard_top_k(
    block: pa.Table, shard: pa.Table, links: int, k: int, find_candidates: Callable
) -> Iterator[pa.RecordBatch]:
    """Rerank each query's candidate nodes by exact distance and yield the ``k`` nearest ids."""
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    graph = _load_shard_graph(shard, links)
    vec_ids = shard["vec_id"].to_numpy()
    _, first_rows, row_counts = np.unique(
        shard["node"].to_numpy(), return_index=True, return_counts=True
    )
    queries = _to_matrix(block)
    query_ids = block["vec_id"].to_numpy()
    for start in range(0, len(queries), INSERT_BATCH_SIZE):
        batch = queries[start : start + INSERT_BATCH_SIZE]
        for query_id, query, nodes in zip(
            query_ids[start:], batch, find_candidates(graph, batch)
        ):
            nodes = nodes[nodes >= 0]
            counts = np.minimum(row_counts[nodes], k + 1)
            candidate_ids = vec_ids[
                np.repeat(first_rows[nodes], counts) + concat_ranges(counts)
            ]
            scores = np.repeat(
                np.linalg.norm(graph.vectors[nodes] - query, axis=1), counts
            )
            order = np.lexsort((candidate_ids, scores))
            order = order[
                np.sort(np.unique(candidate_ids[order], return_index=True)[1])
            ]
            top_k = order[candidate_ids[order] != query_id][:k]
            yield pa.record_batch(
                [np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k]],
                schema=_RESULT_SCHEMA,
            )

"""Tests for the sharded small-world nearest-neighbour index against a brute-force reference."""

import math

import numpy as np
import pytest

from clicksieve.llm.neighbours import NeighbourIndex, build_index
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, query_stride: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        candidates = sorted(
            (math.dist(vectors[query_id], vector), i)
            for i, vector in enumerate(vectors)
            if i != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:10], start=1)
        ]
    return rows


def test_recall_with_clusters_and_many_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 32))
    vectors[1::3] = (
        5 * rng.normal(size=(6, 32))[rng.integers(6, size=1500)] + 0.01 * vectors[1::3]
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    built_index = build_index(embeddings_df, shard_size=1600)
    built_index.nodes.write.parquet(str(tmp_path / "index"))
    index = NeighbourIndex(
        spark.read.parquet(str(tmp_path / "index")),
        built_index.shards,
        built_index.links,
    )
    assert (index.shards, index.nodes.count()) == (3, 4500)

    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    expected = brute_force_neighbours(vectors.tolist(), 50)
    assert_rows_equal(index.search_exactly(queries_df, block_size=40), expected)
    actual = collect_rows(index.search(queries_df, block_size=40))
    assert all(
        distance == pytest.approx(math.dist(vectors[query_id], vectors[neighbour_id]))
        for query_id, _, neighbour_id, distance in actual
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert len(actual) == len(expected) and recall >= 0.97
    assert index.recall(queries_df) == pytest.approx(recall)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [9.0, 0.0]),
        (4, [4.0, 4.0]),
    ]
    rows += [
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "shard"
    )
    result_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 5.0)])
    assert (
        build_index(make_df(spark, EMBEDDINGS_SCHEMA, []))
        .search(embeddings_df)
        .isEmpty()
    )

"""Tests for per-source mixing targets and the systematic sampling used to meet them."""

import math
import random
from collections import Counter

import pytest

from clicksieve.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    explode_copies,
    compute_source_targets,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    collect_checked_rows,
    sort_rows,
    uses_python_workers,
    add_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        "source string",
        [(source,) for source in ["b", None, "😀", "a", "\uffff", "B", "a"]],
    )
    expected = [
        ("B", 5.0),
        ("a", 2.0),
        ("b", 1.0),
        ("\uffff", 5.0),
        ("😀", 2.0),
        (None, 1.0),
    ]
    assert_rows_equal(assign_round_robin_weights(docs_df, (5, 2, 1)), expected)


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (0.16, [100, 40, 20]),
        (0.5, [200, 200, 100]),
        (1.5, [200, 600, 700]),
        (3, [200, 600, 1200]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, share, expected):
    sizes_df = make_df(
        spark,
        "source string, source_size long",
        [("a", 100), ("b", 300), (None, 600), ("d", 0)],
    )
    weights_df = make_df(
        spark, "source string, weight int", [("a", 5), ("b", 2), (None, 1), ("d", 5)]
    )
    targets = dict(
        collect_rows(
            compute_source_targets(sizes_df, weights_df, share, 2).drop("source_size")
        )
    )
    assert targets == pytest.approx(dict(zip(["a", "b", None, "d"], [*expected, 0])))


def test_document_and_word_counts_approximate_targets(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "warm", "cold", "unlisted"], [6, 2, 1, 1], k=3000)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (doc_id, "w " * int(rng.lognormvariate(3, 1) + 1), name)
            for doc_id, name in enumerate(sources)
        ],
    )
    weights = {"hot": 2, "warm": 3, "cold": 4}
    plan_df = plan_mix(docs_df, weights, budget_share=0.9, max_repeats=3)
    rows = plan_df.collect()
    for source in {*sources}:
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    assert not uses_python_workers(plan_df)

    repartitioned_mix_df = explode_copies(
        plan_mix(docs_df.repartition(7), weights, budget_share=0.9, max_repeats=3)
    )
    assert Counter(collect_rows(repartitioned_mix_df.select("doc_id"))) == Counter(
        {(row.doc_id,): row.copies for row in rows}
    )


def test_source_with_identical_texts_meets_target_exactly(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'the same words' AS text", "'hot' AS source"
    )
    assert_rows_equal(
        plan_mix(docs_df, {"hot": 1}, budget_share=1.3).groupBy("copies").count(),
        [(1, 14_000), (2, 6_000)],
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "b"),
        *[(None, "x\xa0y\x0bz", None)] * 4,
        (3, "w " * 100_000, "c"),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "size", "COPIES"
    )
    plan_df = plan_mix(docs_df, {"a": 1, "b": 1, None: 1}, budget_share=6 / 100_008)
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 2, 8, 0),
        *[(None, 2, 8, 1)] * 3,
        (3, 100_000, 100_000, 0),
    ]
    assert collect_checked_rows(
        plan_df, "doc_id", "size", "source_size", "copies"
    ) == sort_rows(expected)
    empty_df = make_df(spark, DOCS_SCHEMA, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df, [1])).isEmpty()

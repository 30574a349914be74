"""Tests for benchmark contamination detection against brute-force and SQL references."""

import math
import re

import duckdb
import pytest

from clicksieve.llm import queries
from clicksieve.llm.decontamination import find_contamination
from clicksieve.sources.tables import get_table_path
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    TextGenerator,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text: str) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())


def brute_force_contamination(text: str, items: list[str], containment: float) -> tuple:
    words = words_of(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        window_size = min(len(item_words), 10)
        ngram_size = min(window_size, 3)
        for item_window in (
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
            if window_size
        ):
            for start in range(len(words) - window_size + 1):
                doc_window = words[start : start + window_size]
                ngram_matches = [
                    doc_window[i : i + ngram_size] == item_window[i : i + ngram_size]
                    for i in range(window_size - ngram_size + 1)
                ]
                if sum(ngram_matches) >= math.ceil(containment * len(ngram_matches)):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_item_ids)),
        bool(hit_positions),
    )


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_hits_match_brute_force(spark, containment):
    generator = TextGenerator()
    items = [
        *(generator.words(count) for count in (1, 2, 3, 9, 10, 11, 25)),
        "la " * 12,
        "É_é 42",
        "?!",
    ]
    items.append(f"{items[6][:90]} {generator.words(6)}")
    texts = ["la " * 9, "la," * 15, "É é-42", "é é 42", *items]
    for i in range(60):
        words = generator.edited(
            generator.random.choice(items[3:7]), i % 3 == 0
        ).split()
        excerpt = generator.random.choice([" ", ",\n"]).join(
            words[i % 2 :][: 8 + i % 9]
        )
        texts.append(
            f"{generator.words(i % 13)} {excerpt.upper()}. {generator.words(i % 4)}"
        )

    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, containment=containment
    ).drop("text")
    assert_rows_equal(
        result_df,
        [
            (doc_id, *brute_force_contamination(text, items, containment))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_edge_case_rows(spark):
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c")],
    )
    cases = [
        (1, None, 0, [], []),
        (2, "", 0, [], []),
        (None, "x c", 2, [1], []),
        *[(3, "A, b", 2, [0, 1], [3])] * 2,
    ]
    cases.append((3, "x " * 400_000 + "a b", 400_002, [400_000, 400_001], [3]))
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]), "n_words"
    )
    result_df = find_contamination(
        docs_df, add_conflicting_columns(benchmark_df, "window")
    )
    assert collect_checked_rows(
        result_df, "doc_id", "text", "n_words", "hit_words", "item_ids"
    ) == sort_rows(cases)


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows_equal(result_df, [(0, "a b", 2, (), (), False)])
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(get_table_path(medium_dir, table)).create_view(
                table
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.find_benchmark_overlap(spark, medium_dir), expected)

"""Tests for deduplication of repeated line sequences against a brute-force reference."""

import pytest
from pyspark.sql import functions as F

from clicksieve.llm import line_dedup
from clicksieve.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    uses_python_workers,
    add_conflicting_columns,
)


def make_corpus_with_shared_sections() -> list[str]:
    generator = TextGenerator()
    sections = [generator.lines(count) for count in (2, 9, 30)]
    doc_lines = (
        [
            *generator.lines(i % 5),
            *generator.random.choice(sections),
            *generator.lines(i % 3),
        ]
        for i in range(40)
    )
    return ["\n".join(lines) for lines in (*doc_lines, sections[2] * 3)]


def brute_force_line_dedup(texts: list[str], min_lines: int = 2) -> list[str]:
    """Remove every run of at least ``min_lines`` lines that also starts at an earlier position in the corpus."""
    seen, deduped_texts = set(), []
    for lines in (text.split("\n") for text in texts):
        duplicate_positions = set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                if (run := tuple(lines[start:end])) in seen:
                    duplicate_positions.update(range(start, end))
                seen.add(run)
        deduped_texts.append(
            "\n".join(
                line
                for position, line in enumerate(lines)
                if position not in duplicate_positions
            )
        )
    return deduped_texts


@pytest.mark.parametrize("min_lines", [2, 4])
def test_removes_entire_repeated_run_at_any_offset(spark, min_lines):
    generator = TextGenerator()
    shared_lines = generator.lines(300)
    prefixes = [generator.lines(offset) for offset in range(5)]
    texts = ["\n".join(prefix + shared_lines) for prefix in prefixes]
    deduped_df = remove_repeated_lines(documents(spark, texts), min_lines)
    assert collect_by_doc_id(deduped_df, "text") == [
        texts[0],
        *map("\n".join, prefixes[1:]),
    ]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_short_runs_between_differing_lines_match_brute_force(spark, min_lines):
    generator = TextGenerator()
    runs = [generator.lines(count) for count in range(1, 7)]
    texts = [
        "\n".join(generator.lines(1 + i % 3) + run + generator.lines(1 + i % 2))
        for run in runs
        for i in range(6)
    ]
    rows = sorted(remove_repeated_lines(documents(spark, texts), min_lines).collect())
    assert [row.text for row in rows] == brute_force_line_dedup(texts, min_lines)
    expected_removed_lines = [
        len(run) if i and len(run) >= min_lines else 0 for run in runs for i in range(6)
    ]
    assert [row.removed_lines for row in rows] == expected_removed_lines


def test_removes_blank_lines_only_as_part_of_repeated_run(spark):
    run, unrelated = "a\n\n \n\n\nb", "e\n\n \n\n\nf"
    padded = f"\n\n\n{run}\n\n\n"
    deduped_df = remove_repeated_lines(
        documents(spark, [padded, padded, f"c\n{run}\nd", unrelated])
    )
    assert collect_by_doc_id(deduped_df, "text") == [padded, "", "c\nd", unrelated]


def test_keeps_only_first_occurrence_of_duplicate_chunks(spark):
    texts = make_corpus_with_shared_sections()
    deduped_df = remove_repeated_lines(documents(spark, texts))
    expected = brute_force_line_dedup(texts)
    assert collect_by_doc_id(deduped_df, "text") == expected
    assert sum(map(len, expected)) < 0.6 * sum(map(len, texts))
    assert not uses_python_workers(deduped_df)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_hash_unless_blank", lambda chunk: F.length(chunk) % 2
    )
    texts = make_corpus_with_shared_sections()
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "text"
    ) == brute_force_line_dedup(texts)


def test_removes_all_lines_of_long_duplicate_document(spark):
    text = "\n".join(TextGenerator().lines(20_000, words=3))
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, [text, text])), "removed_lines"
    ) == [0, 20_000]


def test_edge_case_rows(spark):
    unchanged = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "\n\n"),
        (6, "\n\n"),
        (7, "a\nb"),
        (7, "a\nb"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [*unchanged, (None, "a\nb"), (8, "a\nb"), (8, "a\nB")]
        ),
        "removed_lines",
    )
    expected = [
        *((*row, 0, 0) for row in unchanged),
        (None, "", 1, 2),
        (8, "", 1, 2),
        (8, "a\nB", 0, 0),
    ]
    actual = collect_checked_rows(
        remove_repeated_lines(docs_df),
        "doc_id",
        "text",
        "removed_chunks",
        "removed_lines",
    )
    assert actual == sort_rows(expected)
    assert remove_repeated_lines(documents(spark, [])).isEmpty()

"""Tests for paragraph and passage deduplication against brute-force references."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clicksieve.llm.frames import deduplicate_texts
from clicksieve.llm.minhash import MinHash
from clicksieve.llm.passages import mark_passages, remove_repeated_passages
from clicksieve.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    connected_components,
    add_conflicting_columns,
)
from tests.plan_checks import plan_of


def shingles(paragraph: str) -> set[tuple[str, ...]]:
    words = paragraph.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall(threshold):
    bands, rows_per_band = MinHash(threshold=threshold).banding()
    assert (
        bands * rows_per_band <= 32
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.999
    )


def test_paragraph_removals_match_brute_force_connected_components(spark):
    generator = TextGenerator()
    edit_chain = [generator.words(70)]
    original = generator.words(100)
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    variants = [generator.edited(original, 1 + i % 4) for i in range(90)]
    distant_variants = [generator.edited(paragraph, 1) for paragraph in variants[3::4]]
    paragraphs = [
        *edit_chain,
        *variants,
        *distant_variants,
        *variants[:5],
        edit_chain[0].upper(),
        *generator.lines(40, 30),
        *["a short line"] * 5,
    ]
    generator.random.shuffle(paragraphs)
    shingles_by_position = {
        divmod(i, 5): shingles(text)
        for i, text in enumerate(paragraphs)
        if text != "a short line"
    }
    pairs = combinations(shingles_by_position.items(), 2)
    similar_pairs = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in pairs
        if 5 * len(shingles_a & shingles_b) >= 4 * len(shingles_a | shingles_b)
    ]
    expected = {
        position: first_position
        for position, first_position in connected_components(
            shingles_by_position, similar_pairs
        ).items()
        if position != first_position
    }

    docs_df = documents(
        spark,
        [
            "\n".join(paragraphs[start : start + 5])
            for start in range(0, len(paragraphs), 5)
        ],
    )
    deduped_rows = remove_repeated_substrings(
        docs_df, passage_words=1000, minhash=MinHash(block_bytes=5000)
    ).collect()
    assert {
        (row.doc_id, line): (first_doc_id, first_line)
        for row in deduped_rows
        for line, first_doc_id, first_line in row.removals
    } == expected
    expected_paragraphs = [
        text for i, text in enumerate(paragraphs) if divmod(i, 5) not in expected
    ]
    assert [
        line for row in sorted(deduped_rows) for line in row.text.splitlines()
    ] == expected_paragraphs
    assert 60 < len(expected) < 130


@pytest.mark.parametrize("size", [1, 9, 50])
def test_passages_match_brute_force(spark, size):
    generator = TextGenerator()
    source_words = generator.words(4 * size).split()
    texts = [" ".join(["la"] * 3 * size), None, ""]
    for i in range(30):
        start = generator.random.randrange(3 * size)
        passage = (" ", "\n")[i % 2].join(
            source_words[start : start + size - 1 + i % 4]
        )
        texts.append(f"{generator.words(i % 7)} {passage} {generator.words(5)}")

    seen, expected = set(), []
    for words in ((text or "").split() for text in texts):
        duplicate_positions = set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen:
                duplicate_positions.update(range(start, start + size))
            seen.add(window)
        expected.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )

    marked_df = mark_passages(deduplicate_texts(documents(spark, texts)), size)
    deduped_df = marked_df.select(
        "doc.id", remove_repeated_passages(F.struct(*marked_df.columns), size)[0]
    ).toDF("doc_id", "text")
    assert [
        (text or "").split() for text in collect_by_doc_id(deduped_df, "text")
    ] == expected


def test_removes_short_lines_and_partial_paragraphs_of_repeated_passage(spark):
    generator = TextGenerator()
    lines = [generator.words(count) for count in (4, 30, 7, 100, 3, 25, 5)]
    original = "\n".join(lines) + "\n"
    prefix = generator.words(30)
    suffix = generator.words(30)
    passage = "\n".join(
        [lines[1].split(" ", 20)[-1], *lines[2:5], lines[5].rsplit(" ", 15)[0]]
    )
    near_duplicate = f"{lines[3]} {generator.words(2)}"
    cases = [
        (original, original, 0),
        (original, "", 174),
        (f"{prefix} {passage} {suffix}", f"{prefix} {suffix}", 130),
        (
            f"start\n{lines[2]}\n{near_duplicate}\nmiddle\n{lines[5]}\nend",
            "start\nmiddle\nend",
            134,
        ),
    ]
    deduped_df = remove_repeated_substrings(
        documents(spark, [case[0] for case in cases])
    )
    assert [(row.text, row.removed_words) for row in sorted(deduped_df.collect())] == [
        case[1:] for case in cases
    ]


def test_edge_case_rows_and_embedded_duplicate_passages(spark):
    generator = TextGenerator()
    paragraph, passage, prefix, suffix = (
        generator.words(count) for count in (20, 50, 50_000, 90)
    )
    cases = [
        (1, None, None, 0, False),
        (2, "", "", 0, False),
        (3, paragraph, paragraph, 0, True),
        (3, paragraph, paragraph, 0, True),
        (None, paragraph, "", 20, True),
        (4, f"é\n{paragraph}\n\nend", "é\n\nend", 20, True),
        (4, "another text", "another text", 0, False),
        (5, f"{passage} {suffix}", f"{passage} {suffix}", 0, True),
        (6, f"{prefix} {passage.upper()}\n😀 end", f"{prefix}\n😀 end", 50, True),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]), "removals"
    )
    actual = collect_checked_rows(
        remove_repeated_substrings(docs_df),
        "doc_id",
        "text",
        "removed_words",
        "shares_text",
    )
    assert actual == sort_rows((doc_id, *expected) for doc_id, _, *expected in cases)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_windows_are_shuffled_without_document_key_after_materializing_minima(spark):
    marked_df = mark_passages(
        deduplicate_texts(documents(spark, ["x a b c d", "a b c y a b c", "z"])), 3
    )
    plan = plan_of(marked_df)
    assert "minimum" not in plan and "min(struct(doc" not in plan
    text_col, _, _ = remove_repeated_passages(F.struct(*marked_df.columns), 3)
    assert sorted(
        deduped_text for (deduped_text,) in marked_df.select(text_col).collect()
    ) == ["x a b c d", "y", "z"]

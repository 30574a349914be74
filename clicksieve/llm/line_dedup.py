"""Corpus-wide deduplication of repeated line sequences, such as menus, footers and copied sections.

Each text is split into overlapping chunks by a sliding window of lines. A duplicated sequence is therefore covered by
matching chunks from its first line to its last, even if it is only one chunk long and regardless of its context.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import bind_once, fill_null
from clicksieve.llm.frames import (
    join_results,
    find_duplicate_key_rows,
    with_pushdown_barrier,
    deduplicate_texts,
    select_keyed_texts,
    materialize_step,
)

_LINE_END = "\n"


class _ChunkExpressions(NamedTuple):
    """Column expressions for the chunks of one text. Chunk numbers are zero-based."""

    lines: Column
    spans: Column

    def numbers(self) -> Column:
        return F.sequence(F.lit(0), F.size(self.spans) - 1)

    def line_numbers(self, number: Column) -> Column:
        return F.sequence(self.spans[number]["first"], self.spans[number]["last"])

    def text(self, number: Column) -> Column:
        return self.joined(self.line_numbers(number))

    def joined(self, line_numbers: Column) -> Column:
        # Avoid ``slice``, which would copy all lines of the text for every chunk.
        return F.array_join(
            F.transform(line_numbers, lambda i: self.lines[i]), _LINE_END
        )


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add the counts ``removed_chunks`` and ``removed_lines``.

    A chunk is any ``min_lines`` consecutive lines. Its lines are removed if a byte-identical chunk starts earlier,
    ordered by ``doc_id`` and position. Every repeated sequence of at least that length is thus removed in full, and
    the first occurrence of a line is always kept. ``removed_lines`` counts each line once, even if it belongs to
    several ``removed_chunks``. Hashes only select candidates for exact comparison, so the texts are shuffled once and
    the candidate chunks a second time.

    Null texts, empty texts, texts with fewer than ``min_lines`` lines and whitespace-only chunks are unchanged. A text
    whose chunks are all removed becomes empty. Long texts are not truncated. A null ``doc_id`` sorts last, and
    different texts with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result. Empty input returns an empty result.
    """
    if min_lines < 2:
        raise ValueError("a chunk needs at least two lines")

    def apply_to_chunks(func: Callable[[_ChunkExpressions], Column]) -> Column:
        def bind_spans(lines: Column) -> Column:
            return bind_once(
                _chunk_spans(lines, min_lines),
                lambda spans: func(_ChunkExpressions(lines, spans)),
            )

        return bind_once(F.split("text", _LINE_END), bind_spans)

    def hash_chunks(chunks: _ChunkExpressions) -> Column:
        hashes = F.transform(
            chunks.numbers(),
            lambda number: bind_once(chunks.text(number), _hash_unless_blank),
        )
        return F.when(F.size(chunks.lines) >= min_lines, hashes)

    def extract_candidate_chunks(chunks: _ChunkExpressions) -> Column:
        def build_chunk_struct(number: Column) -> Column:
            return F.struct(
                number.alias("number"),
                chunks.text(number).cast("binary").alias("chunk"),
            )

        return F.transform("nominated", build_chunk_struct)

    def drop_duplicate_chunks(chunks: _ChunkExpressions) -> Column:
        def build_result(kept_lines: Column) -> Column:
            return F.struct(
                chunks.joined(kept_lines).alias("text"),
                (F.size(chunks.lines) - F.size(kept_lines)).alias("lost"),
            )

        removed_lines = F.flatten(F.transform("removed", chunks.line_numbers))
        return bind_once(
            F.array_except(
                F.sequence(F.lit(0), F.size(chunks.lines) - 1), removed_lines
            ),
            build_result,
        )

    chunk_hashes = select_keyed_texts(docs).select(
        "doc", F.posexplode(apply_to_chunks(hash_chunks)).alias("number", "hash")
    )
    candidates = find_duplicate_key_rows(
        materialize_step(chunk_hashes.filter(F.col("hash").isNotNull())), "hash"
    )
    candidates_by_doc = materialize_step(
        candidates.groupBy("doc").agg(F.collect_set("number").alias("nominated"))
    )

    texts = deduplicate_texts(docs)
    first_occurrences = (
        texts.join(candidates_by_doc, "doc")
        .select("doc", F.inline(apply_to_chunks(extract_candidate_chunks)))
        .groupBy("chunk")
        .agg(F.min(F.struct("doc", "number")).alias("first"))
        .groupBy("first.doc")
        .agg(F.collect_list("first.number").alias("originals"))
    )
    duplicate_chunks = F.array_except("nominated", F.coalesce("originals", F.array()))
    removals = candidates_by_doc.join(first_occurrences, "doc", "left").select(
        "doc", duplicate_chunks.alias("removed")
    )
    results = (
        texts.join(removals, "doc", "left")
        .withColumn(
            "remainder",
            with_pushdown_barrier(
                F.when(
                    F.col("removed").isNotNull(), apply_to_chunks(drop_duplicate_chunks)
                )
            ),
        )
        .select(
            "doc",
            F.coalesce("remainder.text", "text").alias("text"),
            fill_null(F.array_size("removed"), 0).alias("removed_chunks"),
            fill_null("remainder.lost", 0).alias("removed_lines"),
        )
    )
    return join_results(docs, results)


def _chunk_spans(lines: Column, min_lines: int) -> Column:
    """Return the ``first`` and ``last`` line number of each chunk. The text must have at least ``min_lines`` lines.

    Whitespace-only chunks never count as duplicates. To remove a gap of ``min_lines`` or more blank lines along with
    the sequence containing it, the whole gap also forms one chunk with the preceding line and one with the next line.
    """
    num_lines = F.size(lines)

    def clamp_span(first: Column, last: Column) -> Column:
        return F.struct(
            F.greatest(first, F.lit(0)).alias("first"),
            F.least(last, num_lines - 1).alias("last"),
        )

    def build_gap_spans(boundaries: Column) -> Column:
        def build_span_pair(gap: Column) -> Column:
            return F.array(
                clamp_span(boundaries[gap], boundaries[gap + 1] - 1),
                clamp_span(boundaries[gap] + 1, boundaries[gap + 1]),
            )

        gaps = F.sequence(F.lit(0), F.size(boundaries) - 2)
        long_gaps = F.filter(
            gaps, lambda gap: boundaries[gap + 1] - boundaries[gap] > min_lines
        )
        return F.flatten(F.transform(long_gaps, build_span_pair))

    sliding_spans = F.transform(
        F.sequence(F.lit(0), num_lines - min_lines),
        lambda i: clamp_span(i, i + min_lines - 1),
    )
    boundaries = F.filter(
        F.sequence(F.lit(-1), num_lines),
        lambda i: fill_null(F.get(lines, i).rlike(r"\S"), True),
    )
    return F.concat(sliding_spans, bind_once(boundaries, build_gap_spans))


def _hash_unless_blank(chunk: Column) -> Column:
    return F.when(chunk.rlike(r"\S"), F.xxhash64(chunk))

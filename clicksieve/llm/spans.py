"""Spark column expressions for finding, comparing and masking text spans.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
No operation is quadratic in the number of spans, so a text with a million addresses needs no special handling.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.columns import bind_once, fill_null

_SCAN_BLOCK = 128


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array, where element ``i`` combines 0 with the first ``i`` values.

    The result is one element longer than the input. Values are scanned in blocks because appending copies the array.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        def slice_block(start: Column) -> Column:
            indices = F.sequence(start, F.least(start + _SCAN_BLOCK, F.size(items)) - 1)
            return F.transform(indices, lambda index: items[index])

        return F.transform(
            F.sequence(F.lit(0), F.size(items) - 1, F.lit(_SCAN_BLOCK)), slice_block
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        return bind_once(
            scan(totals, F.lit(0)),
            lambda prefixes: F.flatten(
                F.transform(
                    blocks,
                    lambda block, index: F.slice(
                        scan(block, prefixes[index]), 2, _SCAN_BLOCK
                    ),
                )
            ),
        )

    return bind_once(
        bind_once(F.array_prepend(values, 0), split_into_blocks), scan_blocks
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` in ``text``.

    Each match has ``start``, ``end`` and ``value``, plus the text ``before`` and ``after`` it up to the adjacent match.
    The text must not be null, and the pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column, ends: Column) -> Column:
            return F.struct(
                (ends[index + 1] - F.length(value)).alias("start"),
                ends[index + 1].alias("end"),
                value.alias("value"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return bind_once(
            prefix_scan(lengths, operator.add),
            lambda ends: F.transform(
                values, lambda value, index: build_match(value, index, ends)
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def as_span(kind: Column, match: Column) -> Column:
    """Build a span from any struct with ``start`` and ``end`` fields."""
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def find_spans(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches whose value passes ``is_valid``. Rejected matches are not searched for submatches."""
    valid_matches = F.filter(
        find_matches(fill_null(text, ""), pattern),
        lambda match: is_valid(match["value"]),
    )
    return F.transform(valid_matches, lambda match: as_span(F.lit(kind), match))


def _with_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func(indices, max_ends)`` with the span indices sorted by start, longest first.

    ``max_ends[i]`` is the maximum end offset of the first ``i`` spans in that order.
    """
    sort_keys = F.transform(
        spans,
        lambda span, index: F.struct(
            span["start"], -span["end"], index.alias("number")
        ),
    )

    def with_max_ends(indices: Column) -> Column:
        ends = F.transform(indices, lambda index: spans[index]["end"])
        return bind_once(
            prefix_scan(ends, F.greatest), lambda max_ends: func(indices, max_ends)
        )

    return bind_once(F.sort_array(sort_keys)["number"], with_max_ends)


def filter_uncovered_spans(candidates: Column, known_spans: Column) -> Column:
    """Return the ``candidates`` not fully contained in any of ``known_spans``. Candidates must be disjoint."""

    def find_uncovered(bound_candidates: Column, spans: Column) -> Column:
        num_known = F.size(spans) - F.size(bound_candidates)

        def select_candidates(indices: Column, max_ends: Column) -> Column:
            uncovered = F.filter(
                indices,
                lambda index, rank: (index >= num_known)
                & (spans[index]["end"] > max_ends[rank]),
            )
            return F.transform(
                uncovered, lambda index: bound_candidates[index - num_known]
            )

        return _with_sorted_spans(spans, select_candidates)

    def to_intervals(spans: Column) -> Column:
        return F.transform(spans, lambda span: as_span(F.lit(""), span))

    return bind_once(
        candidates,
        lambda bound: bind_once(
            F.concat(to_intervals(known_spans), to_intervals(bound)),
            lambda spans: find_uncovered(bound, spans),
        ),
    )


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``<kind>``. Overlapping spans share one mask, and null text stays null."""
    text, spans = (
        F.col(column) if isinstance(column, str) else column for column in (text, spans)
    )
    masked = bind_once(
        F.split(text, ""),
        lambda characters: bind_once(
            spans, lambda bound: _apply_masks(characters, bound)
        ),
    )
    return F.when(text.isNotNull() & (F.size(spans) > 0), masked).otherwise(text)


def _apply_masks(characters: Column, spans: Column) -> Column:
    def build_masked_text(indices: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced = F.transform(
                F.sequence(start, end - 1), lambda offset: characters[offset]
            )
            return F.when(start < end, F.array_join(sliced, "")).otherwise("")

        def build_segment(index: Column, rank: Column) -> Column:
            start = spans[index]["start"]
            mask = F.format_string("<%s>", spans[index]["kind"])
            return F.when(
                start >= max_ends[rank],
                F.concat(slice_text(max_ends[rank], start), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(indices, build_segment), ""), suffix)

    return _with_sorted_spans(spans, build_masked_text)


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

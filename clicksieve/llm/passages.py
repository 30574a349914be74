"""Second stage of substring deduplication: exact duplicate passages that start or end inside a paragraph.

Paragraph-level matching misses passages embedded in longer paragraphs. Every sliding window of ``passage_words`` words
therefore gets its own MinHash signature with one band of one row: its minimum shingle hash. Identical windows always
collide. Adjacent windows usually share a minimum, so only about one row per eighteen words is shuffled (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Windows around a colliding minimum are then compared by a 128-bit digest of their
words.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.llm.frames import find_duplicate_key_rows, materialize_step
from clicksieve.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    map_texts,
    shingle_hashes,
    build_struct_lists,
)
from clicksieve.operators.ordering import compute_running_totals
from clicksieve.sources.scratch import materialize_job


def mark_passages(texts: DataFrame, passage_words: int) -> DataFrame:
    """Annotate ``doc`` and ``text`` rows with the duplicate metadata that ``remove_repeated_passages`` needs."""
    windows = _Windows(passage_words)
    candidates_by_doc = materialize_job(
        texts.sparkSession, lambda: _find_candidate_windows(texts, windows)
    )

    digests_udf = F.arrow_udf(
        windows.digests, "array<struct<start: long, digest: binary>>"
    )
    first_occurrences = (
        texts.join(candidates_by_doc, "doc")
        .select(
            "offset", F.inline(digests_udf(F.col("text").cast("binary"), "nominated"))
        )
        .groupBy("digest")
        .agg(
            F.min("offset"),
            F.min(F.col("offset") + F.col("start")) - F.min("offset"),
            F.count("*") > 1,
        )
        .toDF("digest", "offset", "start", "is_shared")
        .groupBy("offset")
        .agg(
            F.collect_list("start").alias("originals"),
            F.bool_or("is_shared").alias("is_shared"),
        )
    )
    return texts.join(
        candidates_by_doc.join(first_occurrences, "offset", "left").drop("offset"),
        "doc",
        "left",
    )


def _find_candidate_windows(texts: DataFrame, windows: "_Windows") -> DataFrame:
    """Return each ``doc`` with colliding fingerprints, their positions (``nominated``) and a global ``offset``.

    ``offset + position`` orders windows the same way as ``(doc, position)``, but is cheaper to shuffle, and its minimum
    can be aggregated without a sort.
    """
    fingerprints = map_texts(
        windows.minima, "text", "array<struct<position: long, minimum: long>>"
    )
    candidates = find_duplicate_key_rows(
        materialize_step(texts.select("doc", F.inline(fingerprints))), "minimum"
    )
    candidates_by_doc = materialize_step(
        candidates.groupBy("doc").agg(F.collect_list("position").alias("nominated"))
    )
    span_length = F.array_max("nominated") + 1
    return compute_running_totals(candidates_by_doc, ["doc"], {"offset": span_length})[
        0
    ].withColumn("offset", F.col("offset") - span_length)


def remove_repeated_passages(
    marked_row: Column, passage_words: int, removed_lines: Column | None = None
) -> tuple[Column, Column, Column]:
    """Remove windows that occur earlier, by ``doc`` and position, from a ``mark_passages`` row passed as a struct.

    Also drops the zero-based ``removed_lines``. Returns the cleaned text, the number of words removed (each counted
    once), and whether the text had any words removed or contains a duplicated window, even as its first occurrence.
    """
    removed_lines = (
        F.lit(None).cast("array<int>") if removed_lines is None else removed_lines
    )
    removal_udf = F.arrow_udf(
        _Windows(passage_words).cut, "struct<text: binary, words: long>"
    )
    affected_text = F.when(
        marked_row["nominated"].isNotNull() | (F.array_size(removed_lines) > 0),
        marked_row["text"].cast("binary"),
    )
    result = removal_udf(
        affected_text, marked_row["nominated"], marked_row["originals"], removed_lines
    )
    has_duplicates = fill_null(marked_row["is_shared"], False) | (result["words"] > 0)
    return (
        F.coalesce(result["text"].cast("string"), marked_row["text"]),
        result["words"],
        has_duplicates,
    )


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over windows of ``width`` values."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true in ``[start, start + width)`` for each start."""
    is_start = np.zeros(length + width - 1, bool)
    is_start[starts + width - 1] = True
    return _sliding_reduce(np.maximum, is_start, width)


@dataclass(frozen=True)
class _Windows:
    """Executor-side operations on sliding windows of ``size`` words, using shingles about a third as long."""

    size: int

    @property
    def shingles(self) -> int:
        return self.size - self.size // 3

    def minima(self, texts: list[bytes]) -> pa.Array:
        """Return the winnowing fingerprints: the shingles with the minimum hash in at least one window."""
        words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
        padding = self.shingles - 1
        hashes = shingle_hashes(words.hashes(), self.size - padding) | 1
        window_minima = _sliding_reduce(
            np.minimum, np.pad(hashes, (0, padding)), self.shingles
        ) * (words.room() >= self.size)
        selected = np.flatnonzero(
            hashes
            == _sliding_reduce(
                np.maximum, np.pad(window_minima, (padding, 0)), self.shingles
            )
        )
        offsets = np.searchsorted(selected, words.offsets)
        return build_struct_lists(
            offsets,
            position=words.positions()[selected],
            minimum=hashes[selected].view(np.int64),
        )

    def _starts(self, candidates: list[int], word_count: int) -> np.ndarray:
        """Return the start positions of windows that contain a candidate shingle."""
        is_start = _coverage_mask(
            np.array(candidates) - self.shingles + 1, self.shingles, word_count
        )
        return np.flatnonzero(is_start[: word_count - self.size + 1])

    def digests(self, texts: pa.Array, candidates: pa.Array) -> pa.Array:
        """Return the start position and digest of each window that contains a candidate shingle."""
        results = []
        for text, positions in zip(texts, candidates):
            words = text.as_py().lower().split()
            normalized, word_offsets = b" ".join(words), np.cumsum(
                [0, *(len(word) + 1 for word in words)]
            )
            starts = self._starts(positions.as_py(), len(words))
            spans = zip(
                word_offsets[starts].tolist(),
                (word_offsets[starts + self.size] - 1).tolist(),
            )
            digests = pa.array(
                [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in spans],
                pa.binary(),
            )
            results.append(
                build_struct_lists(
                    np.array([0, len(starts)]), start=starts, digest=digests
                )
            )
        return pa.concat_arrays(results)

    def cut(
        self,
        texts: pa.Array,
        candidates: pa.Array,
        first_occurrences: pa.Array,
        removed_lines: pa.Array,
    ) -> pa.Array:
        """Drop ``removed_lines`` and candidate windows except first occurrences; return texts and removed word counts."""
        rows = zip(texts, candidates, first_occurrences, removed_lines)
        results = [self._cut_one(*(value.as_py() for value in row)) for row in rows]
        return pa.array(results, pa.struct({"text": pa.binary(), "words": pa.int64()}))

    def _cut_one(
        self,
        text: bytes | None,
        candidates: list[int] | None,
        first_occurrences: list[int] | None,
        removed_lines: list[int] | None,
    ) -> tuple[bytes | None, int]:
        if text is None:
            return None, 0
        all_lines = text.split(b"\n")
        keep_line = np.ones(len(all_lines), bool)
        keep_line[removed_lines or []] = False
        in_kept_line = np.repeat(keep_line, [len(line.split()) for line in all_lines])
        is_removed = ~in_kept_line
        word_count = len(in_kept_line)
        if candidates:
            is_removed |= _coverage_mask(
                np.setdiff1d(
                    self._starts(candidates, word_count), first_occurrences or []
                ),
                self.size,
                word_count,
            )
        if is_removed.all():
            return b"", word_count
        return _remove_words(
            b"\n".join(compress(all_lines, keep_line)), is_removed[in_kept_line]
        ), int(is_removed.sum())


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    words = Words.of([text], WHITESPACE_SPLIT_TABLE)
    boundaries = [0]
    for run_start, run_end in np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2):
        # Remove a passage's trailing whitespace with it, unless that whitespace ends the line.
        if run_end < len(is_removed) and (
            run_start == 0
            or b"\n" not in text[words.ends[run_end - 1] : words.starts[run_end]]
        ):
            boundaries += words.starts[run_start], words.starts[run_end]
        else:
            boundaries += words.ends[run_start - 1] if run_start else 0, words.ends[
                run_end - 1
            ]
    kept_spans = list(pairwise([*boundaries, len(text)]))[::2]
    return b"".join(text[start:end] for start, end in kept_spans)

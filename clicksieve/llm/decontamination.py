"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

A *window* is ``window_words`` consecutive words of a benchmark item, represented as a set of positional shingles. A
document span that contains enough of that set must contain one of the window's few rarest shingles, called its
*prefix*; for full containment the prefix is just the rarest shingle. Only prefix shingles are therefore joined.
Candidates are pruned by length and position filters, and the rest are verified by comparing their words.

A broadcast Bloom filter of bounded size excludes nearly all of the corpus before the join. The benchmark itself is
never collected to the driver, so it can be of any size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.llm.frames import join_results, document_key, materialize_step
from clicksieve.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    map_texts,
    batch_texts,
    shingle_hashes,
    build_struct_lists,
)
from clicksieve.operators.joins import join_lookup

# The Bloom filter has one 64-bit block per token, within these bounds (0.5 to 32 MB). Each token sets three bits in
# one block. Each bit index is the six bits of the token that start at one of these shifts.
_MIN_BLOCKS, _MAX_BLOCKS = 1 << 16, 1 << 22
_BIT_SHIFTS = (40, 46, 52)

_PROBES_SCHEMA = "struct<n_words: long, probes: array<struct<token: long, position: long, context: binary>>>"


class _Screen(NamedTuple):
    """A Bloom filter of tokens (shingle hashes), together with the widths of those shingles in words."""

    blocks: Broadcast
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Screen":
        shingle_count, widths = shingles.agg(
            F.count("*"), F.collect_set("width")
        ).first()
        blocks = np.zeros(
            min(max(1 << shingle_count.bit_length(), _MIN_BLOCKS), _MAX_BLOCKS),
            np.int64,
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        block_masks = (
            shingles.groupBy(F.col("token").bitwiseAND(len(blocks) - 1))
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
        )
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(shingles.sparkSession.sparkContext.broadcast(blocks), widths)

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices and tokens of the shingles that may be in the filter, sorted by index."""
        blocks = self.blocks.value
        hashes = words.hashes()
        remaining_words = words.room()
        matches = np.empty((2, 0), np.int64)
        for width in self.widths:
            tokens = shingle_hashes(hashes, width).view(np.int64)
            token_blocks = blocks[tokens & len(blocks) - 1]
            indices = np.flatnonzero((token_blocks != 0) & (remaining_words >= width))
            for shift in _BIT_SHIFTS:
                indices = indices[
                    token_blocks[indices] >> (tokens[indices] >> shift & 63) & 1 == 1
                ]
            matches = np.hstack([matches, [indices, tokens[indices]]])
        indices, tokens = matches[:, np.argsort(matches[0])]
        return indices, tokens


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted 0-based positions), sorted ``item_ids`` and ``contaminated`` to ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Text is split into words on non-alphanumeric ASCII characters, and A-Z
    is lower-cased. An item shorter than ``window_words`` forms one window. A window matches a span of the same length
    if at least the fraction ``containment`` of its shingles match by position. Every word in that span is a hit.

    Null and empty texts have no words and never match; long texts are not truncated. An item with a null id adds to
    ``hit_words`` but not to ``item_ids``. Duplicate items count once. Document ids may be null or duplicated, and
    duplicate rows get the same result. Ties in shingle frequency are broken by position, which does not affect the
    result. An empty benchmark marks nothing as contaminated, and empty ``docs`` give an empty result.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles need at least one word, and containment lies above 0 and at most at 1"
        )
    windows = materialize_step(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize_step(_shingles(windows, shingle_words, containment))
    prefixes = materialize_step(
        _select_prefix_shingles(
            shingles, _count_corpus_tokens(docs, _Screen.of(shingles))
        )
    )

    reach = (windows.agg(F.max(F.size("window"))).first()[0] or 1) - 1
    extract_probes = partial(_extract_probes, screen=_Screen.of(prefixes), reach=reach)
    doc_probes = docs.select(
        document_key(), map_texts(extract_probes, "text", _PROBES_SCHEMA).alias("found")
    )
    doc_probes = materialize_step(
        doc_probes.dropDuplicates(["doc"]).select("doc", "found.*")
    )
    occurrences = materialize_step(_find_occurrences(doc_probes, prefixes, reach))

    hit_positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    hits = (
        occurrences.select("doc", F.explode(hit_positions).alias("position"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("position")).alias("hit_words"))
    )
    matched_items = (
        occurrences.select("doc", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    results = doc_probes.join(hits, "doc", "left").join(matched_items, "doc", "left")
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return join_results(
        docs,
        results.select(
            "doc",
            "n_words",
            *array_cols,
            F.col("hit_words").isNotNull().alias("contaminated"),
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and ``window``, where ``window`` is an array of words."""

    def extract_windows(texts: list[bytes]) -> pa.Array:
        word_lists = (text.translate(PUNCTUATION_SPLIT_TABLE).split() for text in texts)
        windows = [
            list(
                zip(*(words[shift:] for shift in range(min(window_words, len(words)))))
            )
            for words in word_lists
        ]
        return pa.array(windows, pa.list_(pa.list_(pa.binary())))

    windows = map_texts(extract_windows, "text", "array<array<binary>>").cast(
        "array<array<string>>"
    )
    return benchmark.select("item_id", F.explode(windows).alias("window")).distinct()


def _shingles(windows: DataFrame, shingle_words: int, containment: float) -> DataFrame:
    """Explode distinct windows into shingles: ``place`` (offset), ``width``, ``token``, ``missing`` (mismatch limit)."""

    def hash_shingles(texts: list[bytes]) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        start_offsets = words.offsets[:-1]
        hashes_by_width = np.array(
            [shingle_hashes(hashes, width) for width in range(1, shingle_words + 1)]
        )
        return pa.array(
            hashes_by_width[np.diff(words.offsets) - 1, start_offsets].view(np.int64)
        )

    width = F.least(F.size("window"), F.lit(shingle_words))
    shingle_count = F.size("window") - width + 1
    max_missing = shingle_count - F.ceil(
        shingle_count * F.lit(containment).cast("decimal(10,9)")
    )
    offsets = F.explode(F.sequence(F.lit(0), shingle_count - 1))
    shingle = F.array_join(F.slice("window", F.col("place") + 1, "width"), " ")
    return (
        windows.select("window")
        .distinct()
        .select(
            "window",
            width.alias("width"),
            max_missing.alias("missing"),
            offsets.alias("place"),
        )
        .withColumn("token", map_texts(hash_shingles, shingle, "long"))
    )


def _count_corpus_tokens(docs: DataFrame, screen: _Screen) -> DataFrame:
    """Count the corpus-wide ``frequency`` of each ``token`` that passes the Bloom filter."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched_tokens = [
                screen.passing(Words.of(texts, PUNCTUATION_SPLIT_TABLE))[1]
                for texts in batch_texts(batch["text"])
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(matched_tokens), return_counts=True)),
                ["token", "frequency"],
            )

    partial_counts = docs.select("text").mapInArrow(
        count_tokens, "token long, frequency long"
    )
    return partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Select the ``missing + 1`` rarest shingles of each window."""
    rarest_first = Window.partitionBy("window").orderBy(
        fill_null("frequency", 0), "place"
    )
    ranked = join_lookup(shingles, token_counts, ["token"]).withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    return ranked.filter(F.col("rank") <= F.col("missing") + 1).select(
        *shingles.columns
    )


def _extract_probes(texts: list[bytes], screen: _Screen, reach: int) -> pa.Array:
    """Return each text's word count and its Bloom filter matches, with ``reach`` words of context on either side."""
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    word_indices, tokens = screen.passing(words)
    text_indices = np.searchsorted(words.offsets, word_indices, side="right") - 1
    starts = words.starts[np.maximum(word_indices - reach, words.offsets[text_indices])]
    ends = words.ends[
        np.minimum(word_indices + reach, words.offsets[text_indices + 1] - 1)
    ]
    contexts = pa.array(
        [
            b" ".join(words.folded[start:end].split())
            for start, end in zip(starts, ends)
        ],
        pa.binary(),
    )
    probes = build_struct_lists(
        np.searchsorted(word_indices, words.offsets),
        token=tokens,
        position=word_indices - words.offsets[text_indices],
        context=contexts,
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), probes], ["n_words", "probes"]
    )


def _find_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, reach: int
) -> DataFrame:
    """Return ``doc``, ``start`` and ``window`` for every verified match. The result may contain duplicates."""
    length = F.size("window")
    start = F.col("position") - F.col("place")
    is_long_enough = F.col("n_words") >= length
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))

    start_in_context = (F.least("position", F.lit(reach)) - F.col("place")).cast("int")

    def is_mismatch(position: Column) -> Column:
        return F.slice("words", start_in_context + position, "width") != F.slice(
            "window", position, "width"
        )

    mismatch_count = F.size(
        F.filter(F.sequence(F.lit(1), length - F.col("width") + 1), is_mismatch)
    )
    return (
        doc_probes.select("doc", "n_words", F.inline("probes"))
        .withColumn("words", F.split(F.col("context").cast("string"), " "))
        .join(prefixes, "token")
        .filter(
            F.when(is_long_enough & is_in_bounds, mismatch_count <= F.col("missing"))
        )
        .select("doc", start.alias("start"), "window")
    )

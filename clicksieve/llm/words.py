"""Vectorised tokenisation and word hashing for batches of texts within Spark tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text a task processes at a time, regardless of Spark's batch size. Longer texts are not split.
TEXT_BATCH_BYTES = 1 << 19

# Spark's default 64 MB batch is held off-heap in several copies, by the executor and by each Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        b" " if is_separator(character) else character.lower()
        for character in characters
    )


# Byte translation tables that lower-case A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    lambda character: character.isascii() and not character.isalnum()
)


def batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield size-bounded batches of UTF-8 encoded texts. Nulls are treated as empty texts."""
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.binary()):
        if batch_bytes > TEXT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1])
    yield batch


def map_texts(
    function: Callable[[list[bytes]], pa.Array], text: Column | str, data_type: str
) -> Column:
    """Apply ``function`` to batches of texts as an Arrow UDF. It must return one value per text.

    Also sets a small Arrow batch size on the active session, unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(batch) for batch in batch_texts(texts)])

    return F.arrow_udf(apply, data_type)(text)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build lists of structs, where list ``i`` holds the rows in the slice ``offsets[i]:offsets[i + 1]``."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a fixed pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` start at index ``offsets[i]``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], split_table: bytes) -> "Words":
        """Tokenise on the separators in ``split_table``. Words in the first text keep their original byte offsets."""
        normalised = b" ".join([*texts, b" " * 8]).translate(split_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalised, np.uint8) != _SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            normalised,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
        )

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(np.diff(self.offsets))

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(chunk_counts) << 3
        remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=1)
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(mix64(chunks + remaining.view(np.uint64) * _GOLDEN))[
            np.cumsum(chunk_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word. Hashes are invalid where a shingle overruns its text."""
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes *= _GOLDEN
        hashes[:-shift] += word_hashes[shift:]
    return mix64(hashes)

"""Detect near-duplicate documents with SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments, and two segments that differ in at most two bits share a Golay key. If
two fingerprints differ in at most four bits, then by the pigeonhole principle

- either no segment differs in more than two bits, and all three share a key;
- or one differs in more, which leaves one that is equal and another that shares a key.

This gives join keys of 33 to 36 bits. Spark shuffles on the key prefix, the *cell*, and each task joins locally on the
last 12 bits, which reduces shuffle volume by 80%.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.graph.components import connected_components
from clicksieve.llm.frames import (
    join_results,
    document_key,
    select_documents,
    materialize_step,
)
from clicksieve.llm.golay import (
    CHECK_BITS,
    INDEX_BITS,
    KEY_RADIUS,
    find_nearby_codewords,
)
from clicksieve.llm.tiles import LINKS_SCHEMA, spanning_links, block_tile_ids
from clicksieve.llm.words import map_texts
from clicksieve.operators.joins import join_lookup

LARGEST_DISTANCE = 4
HASH_SEED = 42

_SEGMENT_STARTS = np.array([0, 22, 43])
_SEGMENT_BITS = np.array([22, 21, 21])
# A cell's high bits encode its case. Case 0 holds the keys of segments 0 and 1; the others hold one exact-match segment.
_EQUAL_SEGMENT, _KEYED_SEGMENT = np.array(list(permutations(range(3), 2))).T
_LAST_SEGMENT = np.array([2, *_KEYED_SEGMENT])
_CASE_SHIFT = 2 * INDEX_BITS
_CELL_BITS = _CASE_SHIFT + 3
# Common shingles slightly bias the bits, so unrelated texts can collide in a cell more often than uniform hashes would.
_COLLISION_MARGIN = 1.5


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``docs`` with ``fingerprint``, ``component_id`` and ``is_representative``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is its representative. A
    skewed cell, with over ``block_size`` more distinct fingerprints than expected by chance, is split across tasks.

    Null and empty texts have fingerprint 0 and are linked normally; long texts are not truncated. A null ``doc_id``
    sorts last, so ``component_id`` is null only if no member has an id. Different texts with the same id are ordered by
    their hash. Duplicate rows all get the same result, and empty input returns an empty result.
    """
    return join_results(
        docs,
        _group_near_duplicates(
            docs, shingle_size, max_distance, block_size
        ).dropDuplicates(["doc"]),
    )


def keep_representatives(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    block_size: int = 2048,
) -> DataFrame:
    """Return one representative row per ``find_near_duplicates`` group, even if that row is duplicated in the input."""
    return select_documents(
        docs,
        _group_near_duplicates(docs, shingle_size, max_distance, block_size).filter(
            "is_representative"
        ),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_size: int, max_distance: int, block_size: int
) -> DataFrame:
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(
            f"three Golay segments cover distances from 0 to {LARGEST_DISTANCE}, not {max_distance}"
        )
    doc_fingerprints = materialize_step(
        docs.select(document_key(), simhash("text", shingle_size).alias("fingerprint"))
    )
    distinct_fingerprints = materialize_step(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = connected_components(
        find_fingerprint_links(distinct_fingerprints, max_distance, block_size)
    )

    members = materialize_step(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct_fingerprints, "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = join_lookup(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    groups = distinct_fingerprints.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
    return join_lookup(doc_fingerprints, groups, ["fingerprint"]).select(
        "doc",
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        (F.col("doc") == F.col("leader")).alias("is_representative"),
    )


def simhash(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_size`` words is one shingle.
    """
    if shingle_size < 1:
        raise ValueError(f"a shingle cannot have {shingle_size} words")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.lower().split(), shingle_size)
                for text in texts
            ],
            pa.int64(),
        )

    return map_texts(compute_fingerprints, text, "long")


def _compute_fingerprint(words: list[bytes], shingle_size: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_fingerprint_links(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``fingerprint`` edges that yield the same connected components as all pairs within ``max_distance``.

    Chance collisions are excluded from skew detection, since unrelated fingerprints differ in their last key and are
    cheap to process. Otherwise most cells would count as skewed at a billion texts, and tiling them would make shuffle
    volume quadratic in the corpus size.
    """
    entries = distinct_fingerprints.select(
        "fingerprint",
        F.explode(F.arrow_udf(_assign_cells, "array<long>")("fingerprint")).alias(
            "cell"
        ),
    )
    excess_count = F.count("*") - F.floor(
        cell_probability(F.col("cell"))
        * (_COLLISION_MARGIN * distinct_fingerprints.count())
    )
    block_counts = entries.groupBy("cell").agg(
        F.ceil(excess_count / block_size).alias("blocks")
    )
    skewed_cells = materialize_step(block_counts.filter(F.col("blocks") > 1))

    num_blocks = F.col("blocks")
    tiles = F.when(
        num_blocks.isNotNull(),
        block_tile_ids(F.pmod(F.xxhash64("fingerprint"), num_blocks), num_blocks),
    )
    return (
        join_lookup(entries, skewed_cells, ["cell"])
        .withColumn("number", F.explode(tiles.otherwise(F.array(F.lit(0)))))
        .select(
            (F.shiftleft("number", _CELL_BITS) + F.col("cell")).alias("tile"),
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, max_distance=max_distance), LINKS_SCHEMA)
        .distinct()
    )


def cell_probability(cell: Column) -> Column:
    """Return the probability that a uniformly random fingerprint is assigned to ``cell``."""

    def key_probability(key: Column, bits: int) -> Column:
        # Segments are zero-padded, so each codeword bit set in the padding reduces the remaining Hamming radius by one.
        ball_sizes = [
            sum(
                math.comb(bits, errors)
                for errors in range(KEY_RADIUS + 1 - padding_errors)
            )
            for padding_errors in range(3)
        ]
        return (
            F.lit(ball_sizes)[F.bit_count(F.shiftright(key, bits - CHECK_BITS))]
            / 2**bits
        )

    keys = F.shiftright(cell, INDEX_BITS), cell % (1 << INDEX_BITS)
    first_prob, second_prob = map(key_probability, keys, _SEGMENT_BITS.tolist())
    case = F.shiftright(cell, _CASE_SHIFT)
    exact_match_probs = F.lit((0.5 ** _SEGMENT_BITS[_EQUAL_SEGMENT]).tolist())
    return F.when(case == 0, first_prob * second_prob).otherwise(
        exact_match_probs[case - 1]
    )


def _extract_segment(fingerprints: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    return fingerprints >> _SEGMENT_STARTS[index] & (1 << _SEGMENT_BITS[index]) - 1


def _assign_cells(values: pa.Array) -> pa.Array:
    """Assign each fingerprint to about 34 cells. A missing key is -1, which gives a negative cell that is dropped."""
    fingerprints = values.to_numpy()
    first_keys, second_keys = (
        find_nearby_codewords(_extract_segment(fingerprints, index)) for index in (0, 1)
    )
    fuzzy_cells = [key[:, None] << INDEX_BITS | second_keys for key in first_keys.T]
    exact_cells = np.arange(1, len(_LAST_SEGMENT)) << _CASE_SHIFT | _extract_segment(
        fingerprints[:, None], _EQUAL_SEGMENT
    )
    cells = np.hstack([*fuzzy_cells, exact_cells])
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum((cells >= 0).sum(axis=1))], cells[cells >= 0]
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each tile. Input is sorted by tile, so only the last tile of a batch can be incomplete."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        tail_start = np.searchsorted(tiles, tiles[-1])
        yield spanning_links(
            fingerprints[:tail_start],
            _find_close_pairs(
                tiles[:tail_start], fingerprints[:tail_start], max_distance
            ),
        )
        tiles = tiles[tail_start:]
        fingerprints = fingerprints[tail_start:]
    yield spanning_links(
        fingerprints, _find_close_pairs(tiles, fingerprints, max_distance)
    )


def _find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort-merge join each tile's rows on the keys of their last segment, and verify each pair's Hamming distance."""
    cases = (tiles & (1 << _CELL_BITS) - 1) >> _CASE_SHIFT
    codewords = find_nearby_codewords(
        _extract_segment(fingerprints, _LAST_SEGMENT[cases])
    )
    rows, _ = np.nonzero(codewords >= 0)
    keys = np.searchsorted(tiles, tiles)[rows] << INDEX_BITS | codewords[codewords >= 0]
    order = np.argsort(keys)
    rows = rows[order]
    keys = np.append(keys[order], -1)
    values = fingerprints[rows]

    left, offset = np.arange(len(rows)), 1
    while len(left := left[keys[left] == keys[left + offset]]):
        matched = left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= max_distance
        ]
        yield rows[matched], rows[matched + offset]
        offset += 1

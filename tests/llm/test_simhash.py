"""Tests for SimHash near-duplicate grouping and Golay keys against brute-force references."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from clicksieve.llm.golay import find_nearby_codewords, compute_syndromes
from clicksieve.llm.simhash import (
    cell_probability,
    find_fingerprint_links,
    keep_representatives,
    find_near_duplicates,
)
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    TextGenerator,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    connected_components,
    add_conflicting_columns,
)


def reference_simhash(text: str, shingle_size: int = 4) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_keys_match_codewords_within_hamming_distance_four():
    messages = np.arange(4096) << 11
    codewords = messages | compute_syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(1 << 23, size=300)
    for word, keys in zip(words, find_nearby_codewords(words)):
        assert (
            sorted(keys[keys >= 0])
            == np.flatnonzero(np.bitwise_count(codewords ^ word) <= 4).tolist()
        )


def test_cell_probability_matches_exhaustive_segment_count(spark):
    keys = (
        find_nearby_codewords(np.arange(1 << bits, dtype=np.int32)) for bits in (22, 21)
    )
    first_key_probs, second_key_probs = (
        np.bincount(segment_keys[segment_keys >= 0]) / len(segment_keys)
        for segment_keys in keys
    )
    sampled_cells = random.Random(0).sample(range(1 << 24), 200)
    expected = {
        cell: first_key_probs[cell >> 12] * second_key_probs[cell & 4095]
        for cell in sampled_cells
    }
    expected |= {
        case << 24 | 12345: 0.5**bits
        for case, bits in enumerate([22, 22, 21, 21, 21, 21], start=1)
    }
    cells_df = make_df(spark, "cell long", [(cell,) for cell in expected])
    assert dict(
        collect_rows(cells_df.withColumn("share", cell_probability(cells_df["cell"])))
    ) == pytest.approx(expected)


@pytest.mark.parametrize(("max_distance", "block_size"), [(4, 2048), (4, 7), (2, 2048)])
def test_links_produce_same_components_as_all_pairs_comparison(
    spark, max_distance, block_size
):
    rng, fingerprints = random.Random(1), set()
    segments = range(22), range(22, 43), range(43, 64)
    for flip_counts in [
        flip_counts
        for flip_counts in product(range(6), repeat=3)
        if sum(flip_counts) <= 5
    ] * 8:
        flip_mask = sum(
            1 << bit
            for bits, count in zip(segments, flip_counts)
            for bit in rng.sample(bits, count)
        )
        fingerprints |= {(value := rng.getrandbits(64)), value ^ flip_mask}
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), 4)) for _ in range(120)
    }
    fingerprints = [value - 2**63 for value in fingerprints]

    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    links = collect_rows(
        find_fingerprint_links(fingerprints_df, max_distance, block_size)
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert connected_components(fingerprints, links) == connected_components(
        fingerprints, similar_pairs
    )


def test_near_duplicate_groups_match_brute_force(spark):
    generator = TextGenerator()
    texts = [
        "One\tTWO\x0bthree",
        "one two  three ",
        "É é\xa0x",
        "a b c d e",
        generator.words(20_000),
    ]
    for _ in range(12):
        texts.append(generator.words(400))
        texts += [
            generator.edited(texts[-1], num_edits) for num_edits in (0, 1, 2, 4, 8)
        ]
    fingerprints = [reference_simhash(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = connected_components(range(len(texts)), similar_pairs)

    actual = sorted(
        collect_rows(find_near_duplicates(documents(spark, texts)).drop("text"))
    )
    assert [value % 2**64 for _, value, _, _ in actual] == fingerprints
    assert [row[2:] for row in actual] == [
        (component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]
    assert 17 < len(set(components.values())) < 60


def test_edge_case_rows(spark):
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (None, "c d"),
        (7, "e f"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    expected = [
        (*row, component_id)
        for row, component_id in zip(rows, [3, 3, 3, 7, 7, 7, None, 7])
    ]
    assert collect_checked_rows(
        find_near_duplicates(docs_df), "doc_id", "text", "component_id"
    ) == sort_rows(expected)
    expected_representatives = [
        (3, "", "mine"),
        (7, "a b", "mine"),
        (None, "c d", "mine"),
        (7, "e f", "mine"),
    ]
    assert collect_checked_rows(
        keep_representatives(docs_df), "doc_id", "text", "fingerprint"
    ) == sort_rows(expected_representatives)


def test_empty_table_and_unsupported_max_distance(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicates(documents(spark, []), max_distance=5)

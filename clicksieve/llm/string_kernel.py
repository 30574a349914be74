"""The string subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystroem approximation.

Two words are similar if they share character subsequences, which need not be contiguous: each skipped character
applies a constant decay factor. This makes the kernel robust to character insertions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np

from clicksieve.llm.words import concat_ranges, mix64

# Subsequences are hashed to this many bits.
SLOT_BITS = 22

_GAP_BITS = 4
_WORD_BATCH_SIZE = 512
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of ``length`` characters with at most ``max_gap`` skips, each weighted by ``decay``.

    Word boundaries count as characters. The kernel is normalised, so a word's similarity to itself is 1.
    """

    length: int = 4
    max_gap: int = 3
    decay: float = 0.8

    def __post_init__(self) -> None:
        if (
            self.length < 2
            or not 0 <= self.max_gap < 1 << _GAP_BITS
            or not 0 < self.decay <= 1
        ):
            raise ValueError(
                "length must be at least 2, max_gap between 0 and 15, and decay above 0 and at most 1"
            )

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (word index, hash slot, value) arrays. Their dot products give the kernel."""
        lengths = np.fromiter(map(len, words), np.int64) + 2
        codes = np.frombuffer(
            "".join(f"\2{word}\3" for word in words).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        word_ids = np.repeat(np.arange(len(words)), lengths)
        remaining = np.repeat(lengths, lengths) - concat_ranges(lengths)
        hashes = [
            mix64(codes + (position << 32)) >> 64 - SLOT_BITS << _GAP_BITS
            for position in range(self.length)
        ]

        keys = []
        for gap in range(self.max_gap + 1):
            last_offset = self.length - 1 + gap
            starts = np.flatnonzero(remaining > last_offset)
            base_keys = hashes[0][starts] ^ hashes[-1][starts + last_offset] | gap
            base_keys |= word_ids[starts].view(np.uint64) << SLOT_BITS + _GAP_BITS
            for inner_offsets in combinations(range(1, last_offset), self.length - 2):
                keys.append(base_keys.copy())
                for position, offset in enumerate(inner_offsets, start=1):
                    keys[-1] ^= hashes[position][starts + offset]
        keys = np.sort(np.concatenate(keys)).view(np.int64)

        is_first = np.diff(keys >> _GAP_BITS, prepend=-1) != 0
        decays = self.decay ** np.arange(self.max_gap + 1)
        values = np.bincount(
            np.cumsum(is_first) - 1, decays[keys & (1 << _GAP_BITS) - 1]
        )
        unique_keys = keys[is_first] >> _GAP_BITS
        word_ids = unique_keys >> SLOT_BITS
        slots = unique_keys & (1 << SLOT_BITS) - 1
        return (
            word_ids,
            slots,
            values / np.sqrt(np.bincount(word_ids, values**2))[word_ids],
        )

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        features = self.features(landmarks)
        columns, landmark_slots, weights = (
            array[np.argsort(features[1], kind="stable")] for array in features
        )
        blocks = []
        for batch in batched(words, _WORD_BATCH_SIZE):
            rows, slots, values = self.features(batch)
            starts = np.searchsorted(landmark_slots, slots)
            counts = np.searchsorted(landmark_slots, slots, side="right") - starts
            matches = np.repeat(starts, counts) + concat_ranges(counts)
            cells = np.repeat(rows, counts) * len(landmarks) + columns[matches]
            products = np.bincount(
                cells,
                np.repeat(values, counts) * weights[matches],
                len(batch) * len(landmarks),
            )
            blocks.append(products.reshape(len(batch), -1).astype(np.float32))
        return np.vstack(blocks)

    def fold(
        self, landmarks: Sequence[str], coefficients: Sequence[float]
    ) -> np.ndarray:
        """Precompute the weighted sum of landmark vectors, so ``project`` costs the same for any landmark count."""
        landmark_ids, slots, values = self.features(landmarks)
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        np.add.at(weights, slots, values * np.asarray(coefficients)[landmark_ids])
        return weights

    def project(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of kernel values with the landmarks, using ``weights`` from ``fold``."""
        sums = [np.empty(0)]
        for batch in batched(words, _WORD_BATCH_SIZE):
            word_ids, slots, values = self.features(batch)
            sums.append(np.bincount(word_ids, values * weights[slots], len(batch)))
        return np.concatenate(sums)


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss weighted by ``costs``, and return the landmark coefficients and the bias.

    The Nystroem map (Williams and Seeger, 2001) gives a linear SVM, solved by Newton's method (Chapelle, 2007).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    features[:, :-1] = kernel.matrix(words, landmarks) @ whitening.astype(np.float32)

    penalty = np.diag([*np.ones(whitening.shape[1]), 1e-6])
    is_support = np.ones(len(words), bool)
    for _ in range(_NEWTON_STEPS):
        scale = np.sqrt(costs[is_support])
        support = features[is_support] * scale[:, None]
        weights = np.linalg.solve(
            penalty + support.T @ support, support.T @ (labels[is_support] * scale)
        )
        is_support, was_support = (
            labels * (features @ weights.astype(np.float32)) < 1,
            is_support,
        )
        if np.array_equal(is_support, was_support) or not is_support.any():
            break
    return whitening @ weights[:-1], float(weights[-1])

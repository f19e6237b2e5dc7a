"""Executor-side computation of shingle sets, MinHash band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each element of a MinHash sample. Shared elements
cancel in the XOR of two sketches, so its population count measures only the symmetric difference. This makes it most
accurate for highly similar sets. The sample here is a set's `SAMPLE_SIZE` smallest hashes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fangrid.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64, hash_words

SAMPLE_SIZE = 1024
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64

# Hamming distance margin in standard deviations. A pair exactly at the threshold exceeds it once in 50 million times.
TOLERANCE = 5.5

SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A text with at least one word but fewer than `shingle_words` forms a single shingle.
    """
    word_hashes, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_words - 1), 0)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(
        word_offsets[:-1] + np.arange(len(texts)) * (shingle_words - 1), counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        shingles = shingles * SHINGLE_MULTIPLIER + padded[i:][starts]
    shingles = splitmix64(shingles)
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH key per set and band. Sets with Jaccard similarity J collide with probability J ** rows_per_band."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    elements = (shingles >> 12).astype(np.uint32) | 1
    seeds = np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64).reshape(
        rows_per_band, num_bands
    )
    permutations = splitmix64(seeds).astype(np.uint32) | 1
    keys = np.tile(np.arange(num_bands, dtype=np.uint64) << 32, (len(offsets) - 1, 1))
    for multipliers in permutations:
        minhashes = np.stack(
            [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        keys[non_empty] = splitmix64(keys[non_empty] + minhashes)
    return keys.view(np.int64)


def odd_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's odd sketch as a row of `SKETCH_WORDS` integers."""
    sample_sizes = np.minimum(np.diff(offsets), SAMPLE_SIZE)
    bit_indices = shingles[concat_ranges(offsets[:-1], sample_sizes)] % SKETCH_BITS
    sketches = np.zeros(len(sample_sizes) * SKETCH_WORDS, np.uint64)
    word_indices = np.repeat(
        np.arange(len(sample_sizes)) * SKETCH_WORDS, sample_sizes
    ) + (bit_indices // 64).astype(np.intp)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << bit_indices % 64)
    return sketches.reshape(-1, SKETCH_WORDS)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)


def may_be_similar(
    distances: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether sketch Hamming distances are consistent with a Jaccard similarity of at least `threshold_pct`.

    Sets of up to `SAMPLE_SIZE` elements are sampled in full. Each differing element flips at most one bit, so two such
    sets never give a false negative. Larger sets get a margin for sampling noise and bit collisions.
    """
    min_overlap = -(-threshold_pct * (size_a + size_b) // (100 + threshold_pct))
    sample_rate = np.minimum(1, SAMPLE_SIZE / np.maximum(size_a, size_b))
    symmetric_diff = np.maximum(
        0,
        np.minimum(size_a, SAMPLE_SIZE)
        + np.minimum(size_b, SAMPLE_SIZE)
        - 2 * min_overlap * sample_rate,
    )
    slope = np.exp(-2 * symmetric_diff / SKETCH_BITS)
    collision_variance = np.maximum(
        0, SKETCH_BITS / 4 - slope**2 * (SKETCH_BITS / 4 + symmetric_diff)
    )
    stddev = np.sqrt(
        collision_variance + slope**2 * 2 * symmetric_diff * (1 - sample_rate)
    )
    expected_distance = SKETCH_BITS / 2 * (1 - slope) + slope * np.sqrt(symmetric_diff)
    max_distance = np.where(
        sample_rate < 1, expected_distance + TOLERANCE * stddev, symmetric_diff
    )
    return (distances <= max_distance) & (min_overlap <= np.minimum(size_a, size_b))


def is_similar(a: np.ndarray, b: np.ndarray, threshold_pct: int) -> bool:
    """Check whether the exact Jaccard similarity of two full sets is at least `threshold_pct`."""
    overlap = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def split_sets(shingles: np.ndarray, offsets: np.ndarray) -> Sequence[np.ndarray]:
    return [
        shingles[start:end]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]

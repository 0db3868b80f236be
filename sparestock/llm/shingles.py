"""Word shingle sets stored as sorted 64-bit hashes, with MinHash and intersection helpers."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from sparestock.llm import ragged
from sparestock.llm.words import GOLDEN_GAMMA, Words, mix64

COLUMN_BATCH_SIZE = 2048

ShingleSets = tuple[np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and an empty text has none.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_indices, positions = ragged.element_indices(shingle_counts)
    starts = words.offsets[text_indices] + positions
    text_lengths = word_counts[text_indices]
    values = hashes[starts]
    for step in range(1, width):
        values *= GOLDEN_GAMMA
        values += hashes.take(starts + step, mode="clip") * (step < text_lengths)
    values = mix64(values)
    offsets = ragged.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_indices = np.flatnonzero((values != np.roll(values, 1)) | (positions == 0))
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_fingerprints(sets: ShingleSets) -> np.ndarray:
    """Fingerprint each set as two 64-bit sums. Equal sets have equal fingerprints."""
    values, offsets = sets
    return np.column_stack(
        [ragged.sums(values, offsets), ragged.sums(mix64(values), offsets)]
    )


def minhash_labels(sets: ShingleSets, num_perm: int) -> np.ndarray:
    """Return each set's MinHash signature as ``num_perm`` 16-bit values. Empty sets get zeros."""
    values, offsets = sets
    values = values.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, num_perm), np.uint16)
    multipliers = (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for column, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right sets."""
    shared = np.intersect1d(left[0], right[0])
    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    for lhs, rhs in zip(
        _iter_membership_blocks(left, shared), _iter_membership_blocks(right, shared)
    ):
        sizes += (lhs @ rhs.T).astype(np.int64)
    return sizes


def _iter_membership_blocks(sets: ShingleSets, shared: np.ndarray):
    """Yield the membership matrix (sets by shared shingles) in column batches."""
    values, offsets = sets
    match_indices = np.flatnonzero(np.isin(values, shared))
    match_indices = match_indices[np.argsort(values[match_indices])]
    rows = np.searchsorted(offsets, match_indices, "right") - 1
    columns = np.searchsorted(shared, values[match_indices])
    for start in range(0, len(shared), COLUMN_BATCH_SIZE):
        width = min(COLUMN_BATCH_SIZE, len(shared) - start)
        batch_slice = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(offsets) - 1, width), np.float32)
        matrix[rows[batch_slice], columns[batch_slice] - start] = 1
        yield matrix

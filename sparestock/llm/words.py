"""ASCII whitespace tokenisation and word utilities for Spark columns and NumPy arrays."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, split, translate

from sparestock.llm import ragged

WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bitmasks selecting the first 0 to 8 bytes of a little-endian 64-bit block.
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_words(text: Column) -> Column:
    """Split text into words, preserving order. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split text into lines. Null text returns a single empty line."""
    return split(coalesce(text, lit("")), "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 hash with full avalanche."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


class Words(NamedTuple):
    """Words from a batch of texts, as byte ranges in ``data``. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split texts into words, lowercasing ASCII by default. Null text is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        # Padding terminates each text's last word and keeps 8-byte block reads in bounds.
        padded = pc.binary_join_element_wise(texts, " " * 8, "")
        data, text_starts = ragged.from_binary(
            pc.ascii_lower(padded) if lower else padded
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    def blocks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        num_windows = max(len(self.data) - 7, 0)
        sliding_windows = np.ndarray(num_windows, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        first_blocks = self.blocks(self.starts, self.lengths)
        hashes = mix64(first_blocks + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_words] - 1) // 8
        parent_indices, positions = ragged.element_indices(extra_block_counts)
        indices = long_words[parent_indices]
        offsets = 8 * positions + 8
        blocks = self.blocks(
            self.starts[indices] + offsets, self.lengths[indices] - offsets
        )
        blocks = mix64(mix64(blocks + offsets.view(np.uint64) * GOLDEN_GAMMA))
        hashes[long_words] += ragged.sums(
            blocks, ragged.lengths_to_offsets(extra_block_counts)
        )
        return hashes

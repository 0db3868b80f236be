"""Random-indexing word vectors, built in one pass over the corpus and stored as a table.

Each word has a fixed, sparse random index vector. Its context vector is the sum of its neighbours'
index vectors, so words in similar contexts get similar vectors. Words are indexed by both spelling
and word shape, so rare words also get useful vectors. Each spelling with at least
``MIN_WORD_COUNT`` occurrences has a dedicated row, and rarer ones are hashed into shared rows.
The table grows with the vocabulary, so it is aggregated by block and never collected in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sparestock.llm import ragged
from sparestock.llm.frames import stored
from sparestock.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    chunks,
    map_batches,
    memory_released,
)
from sparestock.llm.words import Words, mix64
from sparestock.parallel import get_shuffle_partitions

RARE_ROWS, SHAPE_ROWS = 1 << 15, 1 << 12
SHARED_ROWS = RARE_ROWS + SHAPE_ROWS
DIMENSIONS = 32

# A vector built from fewer occurrences than it has dimensions is mostly noise.
MIN_WORD_COUNT = DIMENSIONS

# Cell indices within a block must fit in 16 bits.
BLOCK_ROWS = 256
BLOCK_CELLS = BLOCK_ROWS * DIMENSIONS


@dataclass(frozen=True)
class WordIndex:
    """Frequent word hashes in row order, and the sorted indices of the common (broadcast) rows."""

    frequent: pd.Index
    common_rows: np.ndarray

    @property
    def height(self) -> int:
        """The total number of rows in the vector table."""
        return SHARED_ROWS + len(self.frequent)

    @cached_property
    def slots(self) -> np.ndarray:
        """Each row's position in ``common_rows``, or -1 if it is not broadcast."""
        slots = np.full(self.height, -1, np.int32)
        slots[self.common_rows] = np.arange(len(self.common_rows))
        return slots

    def rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's row indices by spelling and by shape.

        The shape combines the word's length with the classes of its first, middle and last bytes.
        """
        shape = np.minimum(words.lengths, 8).view(np.uint64) // 2
        for position in (0, words.lengths // 2, words.lengths - 1):
            shape = (
                shape << 8 | _build_byte_classes()[words.data[words.starts + position]]
            )
        shape_rows = RARE_ROWS + mix64(shape) % SHAPE_ROWS
        hashes = words.hashes()
        indices = self.frequent.get_indexer(hashes)
        rare_rows = (hashes % RARE_ROWS).view(np.int64)
        return np.where(
            indices >= 0, SHARED_ROWS + indices, rare_rows
        ), shape_rows.view(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """In-memory vectors for the common rows, plus a table (block, rows, vectors) for any others.

    ``shared`` holds the index and common vectors, broadcast once and reused.
    """

    index: WordIndex
    common: np.ndarray
    others: DataFrame | None
    shared: Broadcast


@memory_released()
def build_word_vectors(docs: DataFrame, broadcast_words: int) -> WordVectors:
    """Build context vectors for all words in the ``text`` column. Null text is treated as empty.

    The common rows are the shared rows plus those of the ``broadcast_words`` most frequent words.
    """
    texts_df = docs.select("text")
    index = _build_word_index(texts_df, broadcast_words)
    vectors_df = stored(_build_vector_table(texts_df, index))
    common = _collect_common_vectors(vectors_df)
    others_df = (
        vectors_df.where("not common").drop("common")
        if len(common) < index.height
        else None
    )
    vectors_bc = docs.sparkSession.sparkContext.broadcast((index, common))
    return WordVectors(index, common, others_df, vectors_bc)


def _collect_common_vectors(vectors_df: DataFrame) -> np.ndarray:
    """Collect the common vectors in row order, copying them from the Arrow batches only once."""
    blocks = vectors_df.where("common").select("block", "vectors").toArrow()
    order = np.argsort(blocks["block"].to_numpy())
    vectors = blocks["vectors"]
    packed = b"".join(vectors[i].as_buffer() for i in order)
    return np.frombuffer(packed, "f4").reshape(-1, DIMENSIONS)


@cache
def _build_byte_classes() -> np.ndarray:
    """Build a byte class lookup table grouping uppercase, lowercase or non-ASCII, and digits."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last, byte_class in (b"AZA", b"aza", b"\x80\xffa", b"090"):
        byte_classes[first : last + 1] = byte_class
    return byte_classes


def _build_word_index(texts_df: DataFrame, broadcast_words: int) -> WordIndex:
    counts_df = map_batches(texts_df, _count_words, "key long, count long")
    counts_df = counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    frequent_df = stored(counts_df.where(col("count") >= MIN_WORD_COUNT))
    top_words_df = frequent_df.orderBy(desc("count"), "key").limit(broadcast_words)
    keys, common_keys = (
        np.sort(df.select("key").toArrow()["key"].to_numpy())
        for df in (frequent_df, top_words_df)
    )
    common_rows = np.append(
        np.arange(SHARED_ROWS), SHARED_ROWS + keys.searchsorted(common_keys)
    )
    return WordIndex(pd.Index(keys.view(np.uint64)), common_rows)


def _count_words(batches: Batches) -> Batches:
    for chunk in chunks(batches, "text", 16 * CHUNK_BYTES):
        hashes = [
            Words.of(part["text"], lower=False).hashes()
            for part in chunks([chunk], "text")
        ]
        keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "count": counts})


def _build_vector_table(texts_df: DataFrame, index: WordIndex) -> DataFrame:
    spark = texts_df.sparkSession
    index_bc = spark.sparkContext.broadcast(index)
    num_partitions = max(
        get_shuffle_partitions(texts_df), spark.sparkContext.defaultParallelism
    )
    partial_df = map_batches(
        texts_df.coalesce(num_partitions),
        lambda batches: _count_contexts(batches, index_bc.value),
        "block long, cells binary, counts binary, width long",
    )
    # Add an empty record per block so that rows with no context still get a vector.
    blocks_df = spark.range((index.height - 1) // BLOCK_ROWS + 1).selectExpr(
        "id", "x''", "x''", "1L"
    )
    return map_batches(
        partial_df.union(blocks_df).repartition("block").sortWithinPartitions("block"),
        lambda batches: _sum_contexts(batches, index_bc.value),
        "block long, common boolean, rows array<long>, vectors binary",
    )


def _index_vector_positions(
    rows: np.ndarray, role: int, height: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the positions of the +1 and -1 entries in each row's index vector.

    ``role`` is 0 for a left neighbour, 1 for a right neighbour and 2 for the word itself.
    """
    for seed, sign in enumerate((1.0, -1.0), 2 * role):
        positions = mix64((rows + (seed * height + 1)).view(np.uint64)) % DIMENSIONS
        yield positions.view(np.int64), sign


def _neighbour_contributions(
    texts: pa.Array, index: WordIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield the (rows, positions, sign) context vector updates from each word's neighbours."""
    words = Words.of(texts, lower=False)
    has_previous = np.ones(len(words.starts) + 1, bool)
    has_previous[words.offsets] = False
    right_indices = np.flatnonzero(has_previous)
    for rows in index.rows(words):
        left = rows[right_indices - 1]
        right = rows[right_indices]
        for role, (target_rows, context_rows) in enumerate(
            ((right, left), (left, right))
        ):
            for positions, sign in _index_vector_positions(
                context_rows, role, index.height
            ):
                yield target_rows, positions, sign


def _count_contexts(batches: Batches, index: WordIndex) -> Batches:
    """Aggregate common rows over the whole partition, flushing the rest after each large chunk."""
    # Non-broadcast rows have slot -1, so their updates go to an unused trailing row.
    common_counts = np.zeros((len(index.common_rows) + 1) * DIMENSIONS)
    for chunk in chunks(batches, "text", 8 * CHUNK_BYTES):
        cells, signs = [], []
        for part in chunks([chunk], "text"):
            for rows, positions, sign in _neighbour_contributions(part["text"], index):
                slots = index.slots[rows]
                np.add.at(common_counts, slots * np.int64(DIMENSIONS) + positions, sign)
                non_broadcast = np.flatnonzero(slots < 0)
                cells.append(
                    rows[non_broadcast] * DIMENSIONS + positions[non_broadcast]
                )
                signs.append(np.full(len(non_broadcast), sign))
        cell_ids, inverse = np.unique(np.concatenate(cells), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate(signs))
        # Nearly all counts fit in one byte. Emit larger ones separately to avoid widening the rest.
        for mask in (np.abs(counts) < 128, np.abs(counts) >= 128):
            yield _group_by_block(cell_ids[mask], counts[mask])
    for slots in np.array_split(
        range(len(index.common_rows)), common_counts.nbytes // CHUNK_BYTES
    ):
        cell_ids = index.common_rows[slots, None] * DIMENSIONS + np.arange(DIMENSIONS)
        yield _group_by_block(
            cell_ids.ravel(), common_counts.reshape(-1, DIMENSIONS)[slots].ravel()
        )


def _group_by_block(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Pack nonzero cell counts into one row per block. ``cells`` must be sorted and distinct."""
    nonzero = np.flatnonzero(counts)
    block_ids, positions = np.divmod(cells[nonzero], BLOCK_CELLS)
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    offsets = np.append(starts, len(block_ids))
    width = np.min_scalar_type(-1 - int(np.abs(counts).max(initial=0))).itemsize
    return pa.record_batch(
        {
            "block": block_ids[starts],
            "cells": ragged.to_binary(positions.astype(np.uint16), offsets),
            "counts": ragged.to_binary(counts[nonzero].astype(f"i{width}"), offsets),
            "width": np.full(len(starts), width),
        }
    )


def _sum_contexts(batches: Batches, index: WordIndex) -> Batches:
    """Reduce partial counts to vectors one block at a time. Input must be sorted by block."""
    records = (
        record for batch in batches for record in zip(*batch.to_pydict().values())
    )
    for block_id, block_records in groupby(records, itemgetter(0)):
        rows = np.arange(
            block_id * BLOCK_ROWS, min((block_id + 1) * BLOCK_ROWS, index.height)
        )
        contexts = np.zeros(len(rows) * DIMENSIONS)
        for _, cells, counts, width in block_records:
            contexts[np.frombuffer(cells, np.uint16)] += np.frombuffer(
                counts, f"i{width}"
            )
        vectors = _normalize_context_vectors(
            contexts.reshape(-1, DIMENSIONS), rows, index.height
        )
        is_common = index.slots[rows] >= 0
        yield pa.record_batch(
            {
                "block": [block_id, block_id],
                "common": [True, False],
                "rows": [rows[is_common], rows[~is_common]],
                "vectors": [
                    vectors[is_common].tobytes(),
                    vectors[~is_common].tobytes(),
                ],
            }
        )


def _normalize_context_vectors(
    contexts: np.ndarray, rows: np.ndarray, height: int
) -> np.ndarray:
    """L2-normalise context vectors and add each word's scaled index vector to distinguish words."""
    vectors = contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    for positions, sign in _index_vector_positions(rows, 2, height):
        vectors[np.arange(len(vectors)), positions] += sign / 4
    return vectors.astype(np.float32)

"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing only needs the count for each
length. The size of the plan depends on the capacity, not on the size of the corpus. Each piece is
then assigned a slot from the plan by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sparestock.llm import ragged
from sparestock.llm.frames import with_group_rank, stored, unwrap_columns, wrap_columns
from sparestock.llm.tasks import Batches, chunks, map_batches
from sparestock.llm.token_ids import TextEncoder
from sparestock.sources.tables import create_small_df

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Words are looked up once per chunk, so larger chunks save more repeated lookups.
ENCODING_CHUNK_BYTES = 8 << 20


class SlotRange(NamedTuple):
    """Maps pieces of one length, ranked in [first_rank, end_rank), to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append the EOS token, and split documents that exceed the capacity.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only the
    EOS token. Every row yields its own pieces, including duplicates and rows with a null id.
    """

    def encode_and_split(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text", ENCODING_CHUNK_BYTES):
            ids, offsets = ragged.from_binary(encoder.encode(chunk["text"]), "<u4")
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            doc_idx, piece_idx = ragged.element_indices(
                (doc_lengths - 1) // capacity + 1
            )
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": ragged.to_binary(ids, ragged.lengths_to_offsets(lengths)),
                }
            )

    return map_batches(
        docs.select(docs["doc_id"].cast("long"), "text"), encode_and_split, PIECE_SCHEMA
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing plan: longest pieces first, each into the tightest fit.

    A sequence that receives a piece remains the best fit for that length while it has space, so
    whole ranges of sequences are filled in one step. Each length splits at most two ranges.
    """
    plan: list[SlotRange] = []
    empty_sequences = _SequenceRange(capacity, 0, sum(histogram.values()))
    ranges = [empty_sequences]
    for length, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < total:
            free_space, first_seq, count = ranges.pop(bisect_left(ranges, (length,)))
            per_seq = min(free_space // length, total - placed)
            filled = min(count, (total - placed) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    placed,
                    placed + filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            placed += filled * per_seq
            insort(
                ranges, _SequenceRange(free_space - per_seq * length, first_seq, filled)
            )
            if filled < count:
                insort(
                    ranges,
                    _SequenceRange(free_space, first_seq + filled, count - filled),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, leaving no gaps.

    Pieces need a ``doc_id``, a ``piece`` number and a ``length`` from 1 to the capacity; any other
    length raises ``ValueError``. Pieces of equal length are ordered by a hash of ``doc_id`` and
    ``piece``, which separates pieces that are adjacent in the corpus. Duplicate rows each get a
    slot, in unspecified order. Empty input produces empty output.
    """
    sort_key = xxhash64(pieces["doc_id"], pieces["piece"])
    keyed_df = stored(wrap_columns(pieces, length=pieces["length"], turn=sort_key))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    assigned_df = join_candidate_slots(
        with_group_rank(keyed_df, "length", ["turn"]), plan_slots(histogram, capacity)
    )
    assigned_df = assigned_df.filter("rank >= first_rank and rank < end_rank")
    slot_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    return unwrap_columns(assigned_df, slot_columns)


def join_candidate_slots(pieces: DataFrame, plan: list[SlotRange]) -> DataFrame:
    """Join each piece to the slot ranges for its ``length`` that overlap its rank bucket.

    A common short length can have thousands of slot ranges, so joining on length alone would
    explode. With buckets sized to the average range, a piece matches two candidates on average.
    """
    bucket_size = (
        sum(slots.end_rank - slots.first_rank for slots in plan) // max(len(plan), 1)
        + 1
    )
    entries = [
        (*slots, bucket)
        for slots in plan
        for bucket in range(
            slots.first_rank // bucket_size, (slots.end_rank - 1) // bucket_size + 1
        )
    ]
    schema = ", ".join(f"{name} long" for name in (*SlotRange._fields, "stretch"))
    # Safe to broadcast: at most twice the size of the plan, which is bounded by the capacity.
    slots_df = broadcast(create_small_df(pieces.sparkSession, entries, schema))
    bucket = expr(f"rank div {bucket_size}")
    return pieces.withColumn("stretch", bucket).join(slots_df, ["length", "stretch"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as its capacity, so each group is small.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )

"""Test sequence packing against the tokenizers library and a naive best-fit-decreasing packer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparestock.llm import jobs
from sparestock.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    join_candidate_slots,
    pack_pieces,
    plan_slots,
)
from sparestock.llm.token_ids import TextEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TextEncoder(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def reference_best_fit(lengths, capacity):
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in fill_sizes if size + length <= capacity]
        if candidates:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def get_validated_fill_sizes(rows):
    fill_sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fill_sizes[row.sequence_id]
        fill_sizes[row.sequence_id] += row.length
    assert sorted(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(st.text() | st.text("aTsÉßÿÞ'.,!1 \ń "), min_size=1, max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == list(map(ids_of, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    text = "Two  Words,\nkept apart."
    (ids,) = TextEncoder(path).encode(pa.array([text])).to_pylist()
    assert (
        unpacked(ids)
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 20), max_size=150))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    fill_sizes = Counter()
    for slots in plan_slots(Counter(lengths), 20):
        for rank in range(slots.end_rank - slots.first_rank):
            fill_sizes[
                slots.first_sequence + rank // slots.per_sequence
            ] += slots.length
    assert sorted(fill_sizes.values()) == reference_best_fit(lengths, 20)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**12 // length) + 1 for length in range(1, 4097)
    }
    assert len(plan_slots(histogram, 4096)) < 50_000


def test_packs_skewed_lengths_and_duplicate_rows_contiguously(table, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    pieces = [(n, 0, rng.randint(1, 50)) for n in range(400)] + [(None, 0, 7)] * 300
    rows = pack_pieces(table(pieces, PIECES_SCHEMA), 50).collect()
    assert Counter(row[:3] for row in rows) == Counter(pieces)
    assert get_validated_fill_sizes(rows) == reference_best_fit(
        [piece[2] for piece in pieces], 50
    )
    assert_extra_columns_preserved(rows)


def test_slot_join_fanout_is_bounded_for_skewed_short_pieces(spark):
    plan = plan_slots({1: 60_000} | dict.fromkeys(range(700, 1000), 1), 1000)
    assert sum(slots.length == 1 for slots in plan) > 300
    candidates_df = join_candidate_slots(
        spark.range(60_000).selectExpr("1L as length", "id as rank"), plan
    )
    assert (
        candidates_df.filter("rank >= first_rank and rank < end_rank").count() == 60_000
    )
    assert candidates_df.count() < 2 * 60_000


def test_sequences_preserve_all_token_ids_of_edge_case_documents(
    documents, encoder, ids_of
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16]))
    packed_df = pack_pieces(
        split_into_pieces(documents(texts.items()), encoder, 16, 1), 16
    )
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) == 16 * row.piece
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()
    }


def test_handles_empty_input_and_rejects_oversized_pieces(documents, table, encoder):
    assert (
        pack_pieces(split_into_pieces(documents([]), encoder, 16, 1), 16).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_pieces(table([(1, 0, 17)], PIECES_SCHEMA), 16)


def test_job_matches_reference_packing_on_sample(spark, sample, ids_of):
    expected = {}
    for doc in jobs.read_corpus(spark, sample("sf0.01")).collect():
        ids = np.array([*ids_of(doc.text), 1], "<u4")
        for start in range(0, len(ids), 4096):
            expected[doc.doc_id, start] = zlib.crc32(
                ids[start : start + 4096].tobytes()
            )
    rows = jobs.best_fit_packing(spark, sample("sf0.01")).collect()
    assert {(row.doc_id, row.start): row.ids_crc32 for row in rows} == expected
    assert get_validated_fill_sizes(rows) == reference_best_fit(
        [row.length for row in rows], 4096
    )

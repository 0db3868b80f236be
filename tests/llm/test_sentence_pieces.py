"""Test that encoding and decoding match the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from sparestock.llm import jobs
from sparestock.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=f"{tokenizer_dir}/{jobs.PIECE_MODEL}")


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(f"{tokenizer_dir}/{jobs.PIECE_MODEL}")


@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\nate=-é", max_size=60), min_size=1, max_size=6
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 280) | st.integers(28_700, 28_710)), min_size=1
    )
)
def test_decode_matches_sentencepiece(model, library, lists):
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in lists]


def test_encodes_very_long_words_without_truncation(model, library):
    rng = random.Random(1)
    texts = [
        " " * 50_001 + "the",
        "".join(rng.choices("etaoinshr\U0001fae8", k=50_000)),
    ]
    assert model.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


def test_handles_edge_case_and_duplicate_rows(documents, model, library):
    docs_df = documents(
        [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    ).withColumn("ids", lit(0))
    rows = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert_extra_columns_preserved(rows)
    assert decode_pieces(encode_pieces(documents([]), model), model).collect() == []


def test_decode_treats_null_as_empty_and_rejects_out_of_range_ids(model):
    assert model.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        "",
        "",
    ]
    with pytest.raises(ValueError):
        model.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_job_returns_round_trip_digests(spark, sample, library):
    def compute_digests(text):
        ids = library.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    docs = jobs.read_corpus(spark, sample("sf0.01")).collect()
    rows = jobs.sentencepiece_round_trip(spark, sample("sf0.01")).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (doc.doc_id, *compute_digests(doc.text)) for doc in docs
    )

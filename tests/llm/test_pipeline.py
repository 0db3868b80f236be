"""Test the corpus pipeline with one targeted case per stage and with edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from sparestock.llm import jobs
from sparestock.llm.frames import stored
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_filter_stage_drops_expected_document(spark, sample, table):
    data_dir = sample("sf0.01")
    labelled_df = jobs.read_corpus(spark, data_dir).join(
        jobs.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    high_quality_rows = (
        labelled_df.filter("quality = 1 and n_chars > 2000").orderBy("doc_id").head(4)
    )
    a, b, c, d = (" ".join(row.text.split()) for row in high_quality_rows)
    low_quality_text = " ".join(f"{word.upper()}!!" for word in d.split())
    rewrapped_text = "\n".join(
        " ".join(a.split()[start : start + 40])
        for start in range(0, len(a.split()), 40)
    )
    texts = [a, b, f"{c}\n{b}", "too short", low_quality_text, b, rewrapped_text]
    docs_df = table(
        [(n, text, "en", f"s{n}", len(text)) for n, text in enumerate(texts)], SCHEMA
    )

    remaining_ids = set(range(len(texts)))
    for (_, stage), dropped_id in zip(FILTER_STAGES, [3, 4, 5, 6], strict=True):
        result_df = stored(stage(spark, docs_df, data_dir))
        remaining_ids.remove(dropped_id)
        assert result_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in result_df.collect()} == remaining_ids
        docs_df = result_df
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect())[2] == (
        2,
        c,
        len(c),
    )
    pieces = corpus_pipeline.packing(spark, docs_df, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == remaining_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample, table, name, stage
):
    data_dir = sample("sf0.001")
    text = random.Random(1).choice(jobs.read_corpus(spark, data_dir).collect()).text
    edge_case_rows = [
        (n, edge_case, None, None, None) for n, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = table([*edge_case_rows, *[(None, text, "en", "a", 0)] * 2], SCHEMA)
    docs_df = docs_df.withColumns(
        {
            conflicting_col: docs_df["row"]
            for conflicting_col in ("kept", "score", "n_lines")
        }
    )
    result_df = stage(spark, docs_df, data_dir)
    rows = result_df.collect()
    if name == "packing":
        first_piece_counts = Counter(row.doc_id for row in rows if row.piece == 0)
        assert first_piece_counts == Counter([*range(len(EDGE_CASE_TEXTS)), None, None])
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert sum(row.doc_id is None for row in rows) == (
            1 if name == "near_dedup" else 2
        )
        assert_extra_columns_preserved(rows)
    assert stage(spark, table([], SCHEMA), data_dir).collect() == []


def test_end_to_end_run_packs_most_sample_documents(spark, sample):
    rows = corpus_pipeline.run(spark, sample("sf0.001")).collect()
    assert 120 < len({row.doc_id for row in rows}) < 180
    assert all(row.offset + row.length <= jobs.SEQUENCE_TOKENS for row in rows)

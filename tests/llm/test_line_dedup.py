"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from sparestock.llm import jobs, line_dedup
from sparestock.llm.line_dedup import remove_repeated_lines
from sparestock.llm.prefix_filter import MAX_BUCKET, count_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    words,
)


def brute_force_line_dedup(texts, percent=80):
    seen_word_sets, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, word_set in enumerate(frozenset(words(line)) for line in lines):
            if word_set and any(
                100 * len(word_set & seen) >= percent * len(word_set | seen)
                for seen in seen_word_sets
            ):
                removed_indices.append(index)
            seen_word_sets.add(word_set)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id] = (text and deduped_text, len(lines), removed_indices)
    return results


def index_results_by_doc_id(rows):
    return {row.doc_id: (row.text, row.n_lines, row.removed_lines) for row in rows}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_deduplicates_short_lines_and_clusters_near_threshold(
    documents, monkeypatch, percent
):
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_BLOCK", 50)
    rng = random.Random(percent)
    common_line = generate_text(rng, 30)
    long_line = generate_text(rng, 600, 10**6)
    lines = [generate_text(rng, rng.randrange(25), 30) for _ in range(900)]
    lines += [
        replace_random_words(rng, common_line, rng.randint(1, 4)) for _ in range(500)
    ]
    lines += [
        replace_random_words(rng, long_line, rng.randint(25, 45)) for _ in range(40)
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::160]) for doc_id in range(160)}
    rows = remove_repeated_lines(documents(texts.items()), percent).collect()
    assert index_results_by_doc_id(rows) == brute_force_line_dedup(texts, percent)


def test_handles_skewed_words_split_across_tasks(documents):
    rng = random.Random(1)
    frequent_words = [f"w{n}" for n in range(1, 12)]
    texts = dict(
        enumerate(generate_text(rng, rng.randint(1, 12), 12) for _ in range(400))
    )
    texts[400] = " ".join(frequent_words * 3 * MAX_BUCKET)
    rows = remove_repeated_lines(documents(texts.items())).collect()
    assert index_results_by_doc_id(rows) == brute_force_line_dedup(texts)


def test_task_word_count_is_exact_beyond_float32_precision():
    batch = pa.record_batch({"line": ["a " * (1 << 20)]})
    assert count_words(iter([batch] * 17)).max() == 17 << 20


def test_handles_edge_case_texts_and_exact_threshold(documents, either_join):
    boundary_text = "a b c d\n\nD c b a e\nf g h\n \nf g h i\n"
    texts = dict(enumerate([*EDGE_CASE_TEXTS, boundary_text, *EDGE_CASE_TEXTS]))
    rows = remove_repeated_lines(documents(texts.items())).collect()
    assert index_results_by_doc_id(rows) == brute_force_line_dedup(texts)
    assert index_results_by_doc_id(rows)[len(EDGE_CASE_TEXTS)][2] == [2]
    assert_extra_columns_preserved(rows)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(documents):
    input_rows = [(None, "x\nlast"), (5, "x\ny"), (5, "x\ny"), (7, "p\nq"), (7, "Q\nr")]
    rows = remove_repeated_lines(documents(input_rows)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [(None, "last"), (5, "x\ny"), (5, "x\ny"), (7, "p"), (7, "Q\nr")]
    )


def test_deduplicates_large_document_with_downstream_filter(documents):
    text = "\n".join(f"line{n % 30_000}" for n in range(60_000))
    (row,) = (
        remove_repeated_lines(documents([(1, text)]))
        .filter("length(text) > 0")
        .collect()
    )
    assert row.removed_lines == list(range(30_000, 60_000))


def test_handles_empty_input(documents):
    assert remove_repeated_lines(documents([])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample):
    texts = dict(
        jobs.read_corpus(spark, sample("sf0.001")).select("doc_id", "text").collect()
    )
    assert index_results_by_doc_id(
        jobs.line_dedup(spark, sample("sf0.001")).collect()
    ) == brute_force_line_dedup(texts)

"""Test near-duplicate clustering against a brute-force pairwise comparison of documents."""

import random
from collections import Counter
from itertools import combinations

from sparestock.llm import jobs, minhash_forest
from sparestock.llm.minhash_forest import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    smallest_reachable,
    words,
)


def brute_force_dedup(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingles[doc_id] = {" ".join(tokens[start : start + width]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    cluster_ids = smallest_reachable(texts, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    )


def assert_matches_brute_force(documents, texts, width):
    texts = dict(enumerate(texts))
    rows = find_near_duplicates(documents(texts.items()), width).collect()
    assert sorted(map(tuple, rows)) == brute_force_dedup(texts, width)


def test_handles_clusters_near_threshold_transitive_matches_and_shared_passages(
    documents, monkeypatch
):
    monkeypatch.setattr(minhash_forest, "DOCS_PER_BLOCK", 40)
    rng = random.Random(1)
    base_text_a, base_text_b, passage = (generate_text(rng, 200) for _ in range(3))
    texts = [
        replace_random_words(rng, base_text_a, rng.randint(2, 5)) for _ in range(200)
    ]
    texts += [replace_random_words(rng, base_text_b, 3) for _ in range(120)]
    texts += [
        f"{passage} {generate_text(rng, rng.randint(20, 200))}" for _ in range(120)
    ]
    texts += [generate_text(rng, 150)] * 30
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 3))
    rng.shuffle(texts)
    assert_matches_brute_force(documents, texts, 4)


def test_handles_edge_cases_extreme_lengths_and_exact_threshold(documents, either_join):
    rng = random.Random(2)
    prefix = generate_text(rng, 30_000)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\nwords",
        "two words too",
        "É",
        "é",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        f"{prefix} {long_text[:90_000]}",
        f"{prefix} {long_text[-90_000:]}",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    assert_matches_brute_force(documents, texts, 5)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(documents):
    rng = random.Random(3)
    a, b, c, d = (generate_text(rng, 200) for _ in range(4))
    input_rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (3, b),
        (3, c),
        (None, d),
        (None, f"{d} end"),
    ]
    rows = drop_near_duplicates(
        documents([*input_rows, (4, None), (4, None), (5, "")])
    ).collect()
    assert Counter(
        (row.doc_id, row.text and row.text.removesuffix(" end")) for row in rows
    ) == (Counter([(1, a), (3, b), (3, c), (None, d), (4, None), (4, None), (5, "")]))
    assert_extra_columns_preserved(rows)


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample):
    texts = dict(
        jobs.read_corpus(spark, sample("sf0.01")).select("doc_id", "text").collect()
    )
    rows = jobs.minhash_near_dedup(spark, sample("sf0.01")).collect()
    assert sorted(map(tuple, rows)) == brute_force_dedup(texts, 4)

"""Test network calibration and classifier accuracy on held-out documents."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sparestock.llm import jobs, pooling
from sparestock.llm.network import Network
from sparestock.llm.quality_classifier import score_quality, train_quality_model
from sparestock.llm.word_vectors import MIN_WORD_COUNT, SHARED_ROWS, build_word_vectors
from sparestock.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_network_learns_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.choice([-1, 1], (6000, 2)) + rng.normal(0, 0.2, (6000, 2))
    true_probs = np.where(features.prod(axis=1) > 0, 0.85, 0.15)
    network = Network.fit(
        features[:5000], (rng.random(6000) < true_probs)[:5000].astype(float)
    )
    assert (
        np.abs(network.probabilities(features[5000:]) - true_probs[5000:]).mean() < 0.04
    )
    noisy_labels = (rng.random(6000) < 0.25 + true_probs / 2).astype(float)
    assert network.calibrated(features, noisy_labels).temperature == pytest.approx(
        2.4, rel=0.2
    )


def test_distinguishes_vocabularies_and_scores_edge_case_rows(documents, table):
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randint(30, 200)).replace("w", "vw"[n % 2])
        for n in range(400)
    ]
    labels = [(n, n % 2) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 0),
    ]
    text_with_low_quality_tail = (
        f"{generate_text(rng, 1000)} {generate_text(rng, 200_000).replace('w', 'v')}"
    )
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "x"),
        (None, "x"),
        (0, texts[0]),
        (2000, text_with_low_quality_tail),
    ]
    docs_df = documents([*enumerate(texts), *edge_case_rows])
    model = train_quality_model(
        docs_df, table(labels, LABELS_SCHEMA), max_labelled_rows=200
    )
    rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 400 + len(edge_case_rows) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert np.mean([(scores[n] > 0.5) == n % 2 for n in range(300, 400)]) > 0.95
    assert scores[1000] == pytest.approx(scores[1001]) and scores[2000] < 0.5
    assert_extra_columns_preserved(rows)


def test_distinguishes_frequent_words_with_colliding_low_hash_bits(documents, table):
    vocabulary = [f"w{n}" for n in range(10_000, 12_000)]
    buckets = (Words.of(pa.array(vocabulary)).hashes() % (1 << 15)).tolist()
    collision_bucket = next(bucket for bucket in buckets if buckets.count(bucket) > 1)
    colliding_words = [
        word for word, bucket in zip(vocabulary, buckets) if bucket == collision_bucket
    ]
    docs_df = documents((n, f"{colliding_words[n % 2]} " * 20) for n in range(200))
    model = train_quality_model(
        docs_df, table([(n, n % 2) for n in range(150)], LABELS_SCHEMA)
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in score_quality(docs_df, model).collect()
    )


def test_driver_memory_is_bounded_with_large_vocabulary(spark):
    num_frequent_words = 600_000
    num_texts = num_frequent_words // 1000
    text_expr = f"array_join(transform(sequence(1, 1000), n -> string(id % {num_texts} * 1000 + n)), ' ')"
    docs_df = spark.range(num_texts * MIN_WORD_COUNT).selectExpr(
        "id as doc_id", f"{text_expr} as text"
    )
    labels_df = spark.range(200).selectExpr("id as doc_id", "id % 2 as quality")
    tracemalloc.start()
    try:
        model = train_quality_model(docs_df, labels_df)
        rows = score_quality(docs_df.filter("doc_id < 10"), model).collect()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rows) == 10 and all(0 <= row.score <= 1 for row in rows)
    assert peak_bytes < 60 << 20
    num_joined_rows = (
        model.vectors.others.selectExpr("explode(rows)").distinct().count()
    )
    assert (
        len(model.vectors.common) + num_joined_rows == SHARED_ROWS + num_frequent_words
    )


@pytest.mark.parametrize("broadcast_words, shard_bytes", [(0, 1 << 20), (20, 256)])
def test_pooled_features_match_for_joined_and_broadcast_vectors(
    documents, monkeypatch, broadcast_words, shard_bytes
):
    monkeypatch.setattr(pooling, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 600), 200) for _ in range(30)),
    ]
    docs_df = documents([*enumerate(texts), *[(None, texts[-1])] * 40, (0, texts[-2])])

    def collect_pooled_rows(df, vectors):
        pooled_df = pooling.with_pooled_features(
            df,
            vectors,
            "pooled",
            lambda features: pa.array(list(features)),
            "array<float>",
        )
        return sorted(pooled_df.collect(), key=lambda row: repr(row[:2]))

    broadcast_vectors, joined_vectors = (
        build_word_vectors(docs_df, limit) for limit in (1000, broadcast_words)
    )
    assert (
        broadcast_vectors.others is None
        and len(joined_vectors.common) == SHARED_ROWS + broadcast_words
    )
    expected = collect_pooled_rows(docs_df, broadcast_vectors)
    rows = collect_pooled_rows(docs_df, joined_vectors)
    assert [row[:-1] for row in rows] == [row[:-1] for row in expected]
    for row, expected_row in zip(rows, expected):
        assert row.pooled == pytest.approx(expected_row.pooled, abs=1e-6)
    assert_extra_columns_preserved(rows)
    assert collect_pooled_rows(documents([]), joined_vectors) == []


def test_score_defaults_to_one_half_without_training_examples(documents, table):
    model = train_quality_model(documents([]), table([], LABELS_SCHEMA))
    assert score_quality(documents([(1, "a b")]), model).first().score == pytest.approx(
        0.5
    )
    assert score_quality(documents([]), model).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_on_sample(spark, sample, size):
    labels_df = jobs.read_corpus(spark, sample(size), "labels")
    scores_df = jobs.quality_scores(spark, sample(size))
    rows = scores_df.join(labels_df, "doc_id").filter("held_out").collect()
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > min_recall
        )

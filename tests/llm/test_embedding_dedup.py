"""Tests comparing the multi-index and its near-duplicate edges with brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest

from sparestock.llm import embedding_dedup, embedding_recall, jobs
from sparestock.llm.embedding_dedup import find_embedding_duplicates
from sparestock.llm.embedding_recall import evaluate_edge_recall
from sparestock.llm.multi_index import ROW_STRIDE, MultiIndex, normalize_rows
from tests.llm.corpora import smallest_reachable

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(rng, unit_vectors, cosine):
    direction = rng.normal(size=unit_vectors.shape)
    direction = normalize_rows(
        direction - unit_vectors * (direction * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * direction


def run_deduplication(table, vectors):
    rows = find_embedding_duplicates(
        table(list(enumerate(vectors.tolist())), SCHEMA)
    ).collect()
    return sorted(rows)


def test_cells_are_probed_nearest_first_within_search_radius():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(600, 16)))
    index = MultiIndex.fit(unit_vectors, codes=9, min_cosine=0.9, recall=0.99)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    query_ids, cells = index.nearest_cells(unit_vectors)
    cells = cells // ROW_STRIDE * 9 + cells % ROW_STRIDE
    for query_id, vector in enumerate(unit_vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        num_probes = np.count_nonzero(distances <= distances.min() + index.reach)
        assert (
            cells[query_ids == query_id].tolist()
            == np.argsort(distances)[:num_probes].tolist()
        )


def test_core_members_are_pairwise_near_duplicates():
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(300, 3)))
    cluster = [
        rotate_vectors(rng, base_vectors[:1], cosine)
        for cosine in rng.uniform(0.97, 1, 300)
    ]
    unit_vectors = np.vstack([*cluster, base_vectors])
    cores = MultiIndex.fit(unit_vectors, codes=4, min_cosine=0.95, recall=0.99).cores(
        unit_vectors, 0.95
    )
    assert np.count_nonzero(cores >= 0) > 80
    for core in range(cores.max() + 1):
        assert (
            unit_vectors[cores == core] @ unit_vectors[cores == core].T >= 0.95
        ).all()


def test_high_recall_just_above_threshold_and_no_edges_just_below(table):
    rng = np.random.default_rng(2)
    above, below = normalize_rows(rng.normal(size=(6000, 64))).reshape(2, 3000, 64)
    vectors = np.vstack(
        [
            above,
            rotate_vectors(rng, above, 0.9501),
            below,
            rotate_vectors(rng, below, 0.9499),
        ]
    )
    degrees = [row.n_links for row in run_deduplication(table, vectors)]
    assert (
        np.mean(degrees[:6000]) > 0.98 and max(degrees) == 1 and not any(degrees[6000:])
    )


def test_multi_block_cluster_duplicates_and_chain_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VALUES_PER_BLOCK", 60 * 32)
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(400, 32)))
    cluster = np.vstack(
        [
            rotate_vectors(rng, np.tile(base_vectors[0], (125, 1)), cosine)
            for cosine in (0.995, 0.982)
        ]
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[:20], 4 * base_vectors[5:9], *chain])
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    rows = run_deduplication(table, vectors)
    assert [row.n_links for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    expected = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert {row.vec_id: row.component_id for row in rows} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_measured_recall_reflects_edges_missed_at_low_target_recall(table, monkeypatch):
    monkeypatch.setattr(embedding_recall, "VALUES_PER_BLOCK", 100 * 32)
    rng = np.random.default_rng(5)
    unit_vectors = normalize_rows(rng.normal(size=(600, 32)))
    vectors = np.vstack(
        [unit_vectors, rotate_vectors(rng, unit_vectors, 0.951)]
    ).tolist()
    embeddings_df = table(list(enumerate(vectors)), SCHEMA)
    low_recall_df = find_embedding_duplicates(embeddings_df, recall=0.6)
    edge_count = sum(
        row.n_links for row in low_recall_df.collect() if row.vec_id % 4 == 0
    )
    (metrics,) = evaluate_edge_recall(embeddings_df, low_recall_df, every=4).collect()
    assert 120 < edge_count < 270 and metrics == (
        300,
        edge_count,
        300,
        edge_count / 300,
    )


def test_recall_handles_edge_case_rows_and_empty_input(table):
    embeddings = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [2.0, 0.0]),
        (100, None),
        (200, [1.0]),
    ]
    degrees = [(0, 2), (0, 2), (None, 2), (100, 0), (200, 0)]
    schema = "vec_id long, n_links long"
    assert evaluate_edge_recall(
        table(embeddings, SCHEMA), table(degrees, schema)
    ).collect() == [(4, 4, 4, 1.0)]
    assert evaluate_edge_recall(table([], SCHEMA), table([], schema)).collect() == [
        (0, 0, 0, None)
    ]


def test_handles_edge_case_vectors_and_ids(table, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-320, 0.0]),
    ]
    mixed_dim_rows = [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.0, 0.01]), (32, [1.0])]
    rows = find_embedding_duplicates(
        table([*enumerate(invalid_vectors), *valid_rows, *mixed_dim_rows], SCHEMA)
    ).collect()
    expected = [(n, 0, n, True) for n in [*range(12), 32]] + [(20, 3, 20, True)] * 2
    expected += [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert Counter(map(tuple, rows)) == Counter(expected)


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]]])
def test_handles_empty_and_single_row_input(table, vectors):
    rows = find_embedding_duplicates(table(list(enumerate(vectors)), SCHEMA)).collect()
    assert list(map(tuple, rows)) == [(0, 0, 0, True)] * len(vectors)


def test_job_returns_every_vector(spark, sample):
    input_ids = (
        jobs.read_corpus(spark, sample("sf0.001"), "embeddings")
        .select("vec_id")
        .collect()
    )
    output_ids = (
        jobs.embedding_near_dedup(spark, sample("sf0.001")).select("vec_id").collect()
    )
    assert sorted(output_ids) == sorted(input_ids)

"""Test the hidden Markov model against path enumeration, and scores against unigram counts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from sparestock.llm import jobs, ragged, tasks
from sparestock.llm.language_model import (
    score_documents,
    hash_tokens,
    train_language_model,
)
from sparestock.llm.markov import HiddenMarkovModel
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, words


def tokens(text):
    return [*words(text), None]


def unigram_scores(text, counts):
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens(text))
    return len(tokens(text)), sum(token in counts for token in tokens(text)), score


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start_probs, *transitions = rng.dirichlet(np.ones(3), 4)
    model = HiddenMarkovModel(
        start_probs, np.array(transitions), rng.dirichlet(np.ones(4), 3).T
    )
    sequences = [[2, 0], [1], [0, 3, 3, 1, 2], [3, 1]]
    expected, likelihoods = model.no_counts(), []
    for symbols in sequences:
        path_probs = {
            path: start_probs[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * math.prod(model.emissions[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected, (row_indices, path + path), probability / likelihoods[-1]
            )

    flattened = np.concatenate(sequences), ragged.lengths_to_offsets(
        list(map(len, sequences))
    )
    counts = model.no_counts()
    model.add_counts(counts, *flattened)
    assert 10 ** model.log10_likelihoods(*flattened) == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert counts == pytest.approx(expected, rel=1e-5)


def test_scores_edge_case_rows_with_most_words_joined_instead_of_broadcast(documents):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 80) for _ in range(50)),
        "Again",
        "again",
    ]
    texts = [
        *train_texts,
        "never seen W1",
        generate_text(rng, 50_000),
        "again " * 50_000,
    ]
    model = train_language_model(
        documents((None, text) for text in train_texts), 3, 2, 20
    )
    assert len(model.vocabulary.keys) <= 20
    docs_df = documents([*enumerate(texts), (4, "one"), (None, None)])
    rows = score_documents(docs_df, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter([*range(len(texts)), 4, None])

    counts = Counter(token for text in train_texts for token in tokens(text))
    for row in rows:
        text = texts[row.doc_id or 0]
        assert row[1:4] == pytest.approx(unigram_scores(text, counts))
        keys, offsets = hash_tokens(pa.array([text], pa.string()))
        symbols, _ = model.vocabulary.look_up(keys)
        conditional_probs = [
            counts[t] + 1 for t in tokens(text)
        ] / model.vocabulary.symbol_weights[symbols]
        (symbol_log_likelihood,) = model.markov.log10_likelihoods(symbols, offsets)
        assert conditional_probs.max() <= 1 and row.score == pytest.approx(
            symbol_log_likelihood + np.log10(conditional_probs).sum()
        )


def test_learns_distinct_emissions_per_frequent_word_in_large_vocabulary(documents):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    model = train_language_model(
        documents(enumerate(texts * 5)), 3, 1, broadcast_words=20
    )
    symbols, _ = model.vocabulary.look_up(hash_tokens(pa.array(texts))[0])
    assert len(set(symbols)) == 70_001
    emissions = model.markov.emissions[symbols].astype(float)
    assert len(set(emissions[:, 0] / emissions[:, 1])) == 70_001


def test_words_with_dedicated_symbols_are_not_joined(documents):
    texts = [None, "", *(f"w{n} " * n for n in range(1, 9))]
    model = train_language_model(
        documents((None, text) for text in texts), 2, 1, broadcast_words=1
    )
    assert sorted(row["count"] for row in model.rare_words.collect()) == [1, 2, 3, 4]

    counts = Counter(token for text in texts for token in tokens(text))
    texts.append("w8 w5 w4 unseen")
    rows = score_documents(documents([*enumerate(texts)] * 2), model).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row[1:4] == pytest.approx(unigram_scores(texts[row.doc_id], counts))


def test_count_tables_shuffled_per_pass_scale_with_token_count(
    spark, documents, setting, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    original_map_batches = tasks.map_batches
    partition_counts = []

    def spy_map_batches(df, *args):
        if df.columns == ["symbols"]:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_map_batches(df, *args)

    def train_emissions(texts, num_partitions):
        docs_df = documents(enumerate(texts)).repartition(num_partitions)
        return train_language_model(docs_df, 2, 1).markov.emissions

    monkeypatch.setattr(tasks, "map_batches", spy_map_batches)
    setting("spark.sql.shuffle.partitions", str(2 * cores))
    setting("spark.sql.files.maxPartitionBytes", "1m")
    texts = [None, "", *(f"w{n % 7} w{n} " for n in range(20 * cores))]
    assert train_emissions(texts, 2 * cores) == pytest.approx(
        train_emissions(texts, 1), rel=1e-5
    )
    train_emissions([text * 500 for text in texts[1:]], 2 * cores)
    assert partition_counts == [cores, 1, 2 * cores]


def test_handles_empty_training_and_scoring_input(documents):
    model = train_language_model(documents([]), passes=1)
    (row,) = score_documents(documents([(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert score_documents(documents([]), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    texts = dict(
        jobs.read_corpus(spark, sample("sf0.01")).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = jobs.language_model_scores(spark, sample("sf0.01")).collect()
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        actual = row.n_tokens, row.n_known, row.base_score
        assert actual == pytest.approx(
            unigram_scores(texts[row.doc_id], counts), rel=1e-9
        )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert len(rows) == len(texts) and np.mean(gains) > 0.25

"""Tests for text signals against a Python reference, and for filtering hosts of known quality."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sparestock.llm import jobs
from sparestock.llm.host_rules import (
    fit_prior,
    apply_host_rules,
    with_text_signals,
    url_host,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_text,
    words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = "doc_id long, text string, source string"


def counted_by_hand(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def judged(table, rows):
    return apply_host_rules(
        with_text_signals(table(rows, SCHEMA)), col("source")
    ).collect()


def test_signal_counts_match_python_reference(documents):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \nx\n \nx \n#|<",
        "A b c a b c",
    ]
    texts += [generate_text(rng, rng.randrange(80), 6) for _ in range(60)]
    texts += [generate_text(rng, 60_000), "spam " * 60_000]
    rows = with_text_signals(documents(enumerate(texts))).collect()
    assert {row.doc_id: [row[name] for name in COUNT_COLUMNS] for row in rows} == dict(
        enumerate(map(counted_by_hand, texts))
    )


def test_drops_good_pages_of_spam_host_but_not_of_small_sample_host(table, either_join):
    good_text = generate_text(random.Random(2), 80)
    hosts = {f"fine{n}": (n % 5, 20) for n in range(30)} | {
        "spam": (190, 10),
        "unlucky": (2, 1),
    }
    rows = [
        (text, host)
        for host, (failing, passing) in hosts.items()
        for text in ["short"] * failing + [good_text] * passing
    ]
    result = judged(table, [(n, *row) for n, row in enumerate(rows)])
    kept_counts = Counter(row.source for row in result if row.kept)
    assert len(result) == len(rows)
    assert kept_counts == {
        host: passing for host, (_, passing) in hosts.items() if host != "spam"
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = spark.createDataFrame(
        np.column_stack([sizes, failures]), ["group_size", "failures"]
    )
    assert tuple(fit_prior(hosts_df)) == pytest.approx((2, 8), rel=0.15)


def test_handles_threshold_boundaries_nulls_and_duplicate_rows(table, either_join):
    unique_words = [f"w{n}" for n in range(50)]
    half_repeated = " ".join(unique_words[:15] * 2 + unique_words[20:])
    rows = [(1, " ".join(unique_words), None)] * 2 + [(None, half_repeated, None)]
    rows += [
        (2, " ".join(unique_words[:49]), None),
        (3, None, "a"),
        (4, " | ".join(unique_words), None),
    ]
    result = judged(table, rows)
    assert Counter((row.doc_id, row.base_failed, row.kept) for row in result) == {
        (1, False, True): 2,
        (None, False, True): 1,
        (2, True, False): 1,
        (3, True, False): 1,
        (4, False, False): 1,
    }
    assert_extra_columns_preserved(result)
    assert judged(table, []) == []


def test_extracts_host_from_url(table):
    hosts = {
        "HTTPS://u@WWW.A.example:80/x": "a.example",
        "b.example/?q": "b.example",
        "/x": None,
    }
    urls_df = table([[url] for url in [*hosts, None]], "url string")
    assert dict(urls_df.select("url", url_host(col("url"))).collect()) == hosts | {
        None: None
    }


def test_job_keeps_long_documents_labelled_high_quality(spark, sample):
    labels_df = jobs.read_corpus(spark, sample("sf0.01"), "labels")
    rows = (
        jobs.host_quality_rules(spark, sample("sf0.01"))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.kept for row in rows if row.quality and not row.base_failed)
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1

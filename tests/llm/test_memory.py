"""Test that steps that collect a bounded array retain minimal memory on the driver."""

import gc
import re
from pathlib import Path

import pyarrow as pa

from sparestock.llm.line_dedup import remove_repeated_lines
from sparestock.llm.quality_classifier import score_quality, train_quality_model


def resident_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def measure_live_memory_mb() -> float:
    """Return resident memory in MB after releasing freed memory, whose reuse could mask growth."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return resident_mb()


def test_training_releases_memory_for_examples(spark):
    docs_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'plain words', 'LOUD!!') as text"
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 3 = 0) as quality")
    baseline_mb = measure_live_memory_mb()
    model = train_quality_model(docs_df, labels_df)
    assert resident_mb() - baseline_mb < 35
    rows = score_quality(docs_df.filter("doc_id < 6"), model).collect()
    assert [row.doc_id for row in rows if row.score > 0.5] == [0, 3]


def test_line_dedup_releases_memory_for_word_counts(spark):
    docs_df = spark.range(3000, numPartitions=2).selectExpr(
        "id as doc_id", "string(id % 2999) as text"
    )
    baseline_mb = measure_live_memory_mb()
    deduped_df = remove_repeated_lines(docs_df)
    assert resident_mb() - baseline_mb < 10
    assert [row.doc_id for row in deduped_df.filter("text = ''").collect()] == [2999]

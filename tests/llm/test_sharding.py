"""Test rendezvous sharding: weighting, minimal reassignment, contiguous slots and output files."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from sparestock.llm import jobs
from sparestock.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_distributes_keys_in_proportion_to_shard_weights(spark):
    shard_col = rendezvous_shard(col("id"), [1, 0, 3, 4])
    counts = dict(spark.range(80_000).groupBy(shard_col).count().collect())
    assert counts == pytest.approx({0: 10_000, 2: 30_000, 3: 40_000}, rel=0.03)


def test_reassigns_only_rows_of_added_or_removed_shards(spark):
    docs_df = spark.range(9_000).toDF("doc_id")
    reassigned_rows = find_reassigned_rows(docs_df, [1] * 8, [1] * 9).collect()
    assert {row.new_shard for row in reassigned_rows} == {8} and len(
        reassigned_rows
    ) == pytest.approx(1000, rel=0.1)
    assert {
        row.shard
        for row in find_reassigned_rows(docs_df, [1, 1, 1], [1, 0, 1]).collect()
    } == {1}


def test_slots_are_independent_of_partitioning(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(3_000).toDF("doc_id")
    baseline_rows = assign_shards(docs_df, [1, 2, 1]).collect()
    setting("spark.sql.shuffle.partitions", "17")
    assert_contiguous_slots(baseline_rows)
    assert sorted(assign_shards(docs_df.repartition(5), [1, 2, 1]).collect()) == sorted(
        baseline_rows
    )


def test_null_and_duplicate_keys_get_unique_slots(documents, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "a")] * 3,
        *[(99, "same")] * 200,
    ]
    rows = assign_shards(
        documents(input_rows).withColumn("Slot", lit("old")), [1] * 4
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert len({row.shard for row in rows if row.doc_id == 99}) == 1
    assert_contiguous_slots(rows)
    assert_extra_columns_preserved(rows)


def test_handles_empty_input_and_rejects_invalid_weights(documents):
    assert assign_shards(documents([]), [1]).collect() == []
    for weights in ([], [0], [1, -1]):
        with pytest.raises(ValueError):
            rendezvous_shard(lit(1), weights)


def test_written_shards_are_in_slot_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), [1, 1]), str(tmp_path / "out")
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_manifest_describes_every_document(spark, sample):
    texts = dict(
        jobs.read_corpus(spark, sample("sf0.001")).select("doc_id", "text").collect()
    )
    manifest_df = jobs.rendezvous_shards(spark, sample("sf0.001"))
    rows = manifest_df.collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)

"""Tests for shared helpers: connected components, block pairs, skewed joins and word hashes."""

import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from sparestock.llm.components import (
    find_connected_components,
    row_identity,
    join_by_identity,
)
from sparestock.llm.frames import (
    BROADCAST_SETTING,
    assign_block_pairs,
    join_with_skew_handling,
    stored,
)
from sparestock.llm.words import Words
from sparestock.sources.scratch import working_tables
from sparestock.sources.tables import create_small_df
from tests.llm.corpora import smallest_reachable, words


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 400))]
    edges += [(rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(250)]
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert {node: roots.get(node, node) for node in range(800)} == smallest_reachable(
        range(800), edges
    )


def test_block_size_is_bounded_and_each_pair_is_joined_once(spark):
    df = spark.range(300).selectExpr(
        "id", "int(id < 280) as key", "id % 3 = 0 as is_left"
    )
    blocked_df = assign_block_pairs(df, "key", lit(1), 25)
    join_keys = ["key", "left_block", "right_block"]
    left_df, right_df = (
        blocked_df.filter(side).select(*join_keys, "id")
        for side in ("is_left", "not is_left")
    )
    pair_counts = Counter(
        row[3:] for row in left_df.join(right_df, join_keys).collect()
    )
    assert set(pair_counts.values()) == {1} and len(pair_counts) == 94 * 186 + 6 * 14
    assert (
        max(row["count"] for row in blocked_df.groupBy(join_keys).count().collect())
        < 80
    )


def test_skewed_key_is_split_across_partitions_when_broadcast_is_disabled(
    spark, setting
):
    setting(BROADCAST_SETTING, "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id % 999)) as host"
    )
    host_counts_df = df.groupBy("host").agg(count("*").alias("group_size"))
    joined_df = join_with_skew_handling(df, host_counts_df, "host", col("id"))
    rows = joined_df.select(
        "host", "group_size", spark_partition_id().alias("task")
    ).collect()
    assert {row.host: row.group_size for row in rows} == Counter(
        row.host for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_duplicate_rows_are_split_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    doc_id = expr("if(id % 3 = 0, id, null)")
    text = expr("if(id % 3 = 1, 'copy', string(id))")
    df = spark.range(6000, numPartitions=40).select(
        row_identity(doc_id, text).alias("identity"), text.alias("text")
    )
    joined_df = join_by_identity(df, df.distinct().toDF("identity", "found"), "left")
    rows = joined_df.select(
        "text", "found", spark_partition_id().alias("task")
    ).collect()
    assert len(rows) == 6000 and all(row.text == row.found for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_dropped_table_does_not_leak_file_status_cache_entries(spark):
    jvm_spark = spark._jvm.org.apache.spark
    file_status_cache = jvm_spark.sql.execution.datasources.FileStatusCache.getOrCreate(
        spark._jsparkSession
    )
    initial_size = jvm_spark.util.SizeEstimator.estimate(file_status_cache)
    cache_limit = spark.conf.get("spark.sql.hive.filesourcePartitionFileCacheSize")
    with working_tables(spark):
        assert len(stored(spark.range(40, numPartitions=40)).inputFiles()) == 40
    assert (
        jvm_spark.util.SizeEstimator.estimate(file_status_cache) - initial_size < 1000
    )
    assert (
        spark.conf.get("spark.sql.hive.filesourcePartitionFileCacheSize") == cache_limit
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé\x00 \t\x1c", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words(text)]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    assert tokenized.offsets[1] == len(words(texts[0]))

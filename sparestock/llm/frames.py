"""Skew-resistant DataFrame operations that stay parallel when one key holds many of the rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sparestock.operators.skew import compute_hot_key_salts, salted_join
from sparestock.sources.scratch import materialize, working_tables

BROADCAST_SETTING = "spark.sparestock.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_CACHE_SETTING = "spark.sql.hive.filesourcePartitionFileCacheSize"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and clean up its shuffle files.

    The file listing cache is disabled so that only the returned scan holds the table's file list.
    Otherwise Spark would keep it in memory until the application ends, even after table removal.
    """
    spark = rows.sparkSession
    with shuffle_cleanup(spark), _temporary_conf(spark, LISTING_CACHE_SETTING, "0"):
        return materialize(rows, compression="zstd")


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with working_tables(spark):
        return outer_context.run(stored, build())


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it ends."""
    return _temporary_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def wrap_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    helper_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *helper_cols)


def unwrap_columns(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns with the same name."""
    original_cols = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        [column.alias(name) for name, column in {**original_cols, **results}.items()]
    )


def with_array_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an array column through a generator so that it is evaluated once per row.

    The optimizer would inline a plain column's expression into filters, where it would be
    re-evaluated for every array element.
    """
    return rows.withColumn(name, explode(array(value)))


def fits_broadcast(df: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast threshold."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= int(threshold)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, or a sort-merge join otherwise."""
    return broadcast(df) if fits_broadcast(df, row_bytes) else df.hint("merge")


def join_with_skew_handling(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column,
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Left-join rows to a materialized lookup table with one row and ``group_size`` per key.

    A small lookup table is broadcast. Otherwise hot keys are salted using ``salt_by``.
    """
    if fits_broadcast(lookup, row_bytes):
        return rows.join(broadcast(lookup), key, "left")
    salts = compute_hot_key_salts(lookup.select(key, "group_size"))
    return salted_join(rows, lookup.hint("merge"), key, salts, salt_by)


def with_partition_id(*columns: str) -> Column:
    """Combine the columns with the partition id so that salting also spreads duplicate rows."""
    return struct(*columns, spark_partition_id())


def with_group_rank(
    rows: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``rank``, a zero-based row number within each group. Requires a small number of groups.

    The table is sorted globally, so a large group can span multiple partitions. Rows are numbered
    within each partition, then offset by the group's row count in the preceding partitions.
    """
    # The last sort key lets identical rows span partitions, and is stable across task retries.
    ordered = rows.withColumn("_origin", spark_partition_id()).orderBy(
        group_col, *order_by, "_origin"
    )
    id_cols = {"_slice": spark_partition_id(), "_number": monotonically_increasing_id()}
    numbered = stored(ordered.withColumns(id_cols))
    partition_stats = numbered.groupBy(group_col, "_slice").agg(
        F.min("_number").alias("first"), count("*").alias("rows")
    )
    n_preceding = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - col("rows")
    # Safe to broadcast: sorted data has fewer (group, partition) pairs than groups plus partitions.
    offsets = broadcast(
        partition_stats.select(
            group_col, "_slice", (n_preceding - col("first")).alias("_shift")
        )
    )
    rank = col("_number") + col("_shift")
    return numbered.join(offsets, [group_col, "_slice"]).select(
        *rows.columns, rank.alias("rank")
    )


def assign_block_pairs(
    rows: DataFrame, key: str, weight: Column, block_weight: int
) -> DataFrame:
    """Assign rows to block pairs so that each left-right pair within a key occurs exactly once.

    The input must be materialized and have an ``id`` and an ``is_left`` flag. Both sides of a key
    are split into blocks of about ``block_weight``, and each row is replicated once per block on
    the other side. Rows with the same key, ``left_block`` and ``right_block`` therefore fit in one
    task, however skewed the key is.
    """
    keyed = wrap_columns(rows, key=xxhash64(key), weight=weight, is_left=col("is_left"))
    is_left = col("is_left")
    weight = col("weight")
    block_counts = keyed.groupBy("key").agg(
        count("*").alias("group_size"),
        ceil(F.sum(when(is_left, weight)) / block_weight).alias("left_blocks"),
        ceil(F.sum(when(~is_left, weight)) / block_weight).alias("right_blocks"),
    )
    block_counts = stored(block_counts.filter("left_blocks > 0 and right_blocks > 0"))
    own_block = pmod(xxhash64("row.id"), expr("if(is_left, left_blocks, right_blocks)"))
    other_block = explode(
        expr("sequence(0L, if(is_left, right_blocks, left_blocks) - 1)")
    )
    joined = join_with_skew_handling(keyed, block_counts, "key", col("row.id")).filter(
        "group_size > 0"
    )
    return joined.withColumns({"own": own_block, "other": other_block}).selectExpr(
        "row.*",
        "if(is_left, own, other) as left_block",
        "if(is_left, other, own) as right_block",
    )

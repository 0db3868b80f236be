"""Joins, row numbers and running totals that handle data skew."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sparestock.functions.numbers import null_to_zero
from sparestock.parallel import get_shuffle_partitions, calculate_task_count
from sparestock.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.sparestock.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

# Only this many of the most frequent keys are considered; the rest have too few rows to be hot.
MAX_HOT_KEYS = 1_000


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per join key.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly
    from a shuffle, which an aggregate on the join key does not. Wrapping its key in ``least``
    preserves the value but hides the partitioning from the optimizer, forcing a separate shuffle.
    That shuffle also exposes the aggregate's actual size, so a small one is broadcast instead.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        agg_df.withColumns({key: least(key, key) for key in keys}), keys, how
    )


def compute_hot_key_salts(counts: DataFrame) -> dict[object, int]:
    """Return the number of salt buckets per hot key, given materialized row counts per key.

    A key is hot if it exceeds the average shuffle partition size and is among the most frequent.
    """
    counts = counts.toDF("key", "rows")
    threshold = (
        counts.agg(null_to_zero(F.sum("rows"))).first()[0]
        // get_shuffle_partitions(counts)
        + 1
    )
    hot_keys = (
        counts.filter(col("rows") > threshold).orderBy(desc("rows")).head(MAX_HOT_KEYS)
    )
    return {key: math.ceil(count / threshold) for key, count in hot_keys}


def estimate_hot_key_salts(df: DataFrame, key: str) -> dict[object, int]:
    """Approximate ``compute_hot_key_salts`` in a single scan, without shuffling the rows."""
    top_k_expr = expr(f"approx_top_k({key}, {MAX_HOT_KEYS})")
    row_count, top_keys = df.agg(F.count("*"), top_k_expr).first()
    threshold = row_count // get_shuffle_partitions(df) + 1
    return {
        value: math.ceil(count / threshold)
        for value, count in top_keys
        if count > threshold
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salts: Mapping[object, int],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table, salting each hot key into the number of buckets given in ``salts``.

    Lookup rows for a hot key are replicated once per bucket, and a hash of ``salt_by`` assigns each
    row of ``df`` to a bucket. Null keys never match and are always salted.
    """
    num_buckets = lit(1)
    key_type = df.schema[key].dataType.simpleString()
    if entries := [
        {"key": hot_key, "tasks": n}
        for hot_key, n in salts.items()
        if hot_key is not None
    ]:
        parsed = from_json(
            lit(json.dumps(entries)), f"array<struct<key: {key_type}, tasks: int>>"
        )
        num_buckets = coalesce(map_from_entries(parsed)[col(key)], num_buckets)
    salt_hash = xxhash64(salt_by)
    salt = when(col(key).isNull(), salt_hash).otherwise(pmod(salt_hash, num_buckets))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_buckets - 1))
    )
    return (
        df.withColumn("_salt", salt).join(replicated, [key, "_salt"], how).drop("_salt")
    )


def is_hot_key(counts: DataFrame, key: str) -> Column:
    """Return a predicate matching the most frequent keys whose ``count`` exceeds the slice size."""
    hot_keys = counts.filter(col("count") > _get_rows_per_slice(counts)).orderBy(
        desc("count")
    )
    return col(key).isin([row[key] for row in hot_keys.head(MAX_HOT_KEYS)])


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number, either globally or within each ``group_cols`` group."""
    return with_running_totals(df, {output_col: lit(1)}, order_by, group_cols, max_rows)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Add inclusive running totals of non-null values. ``order_by`` must have no ties.

    A plain window would sort a whole group in one task. Instead, the data is range-partitioned
    into slices of similar size, regardless of group boundaries. Each slice is summed independently,
    and a group that spans slices is offset by its totals from the preceding ones.

    ``max_rows`` is an upper bound on the row count or the result of ``count_rows_to_slice``.
    Passing it avoids materializing and counting the input. It only sets the number of slices and
    never changes the result.
    """
    if max_rows is None:
        df = materialize(df)
        max_rows = count_rows_to_slice(df, *group_cols)
    slice_rows = _get_rows_per_slice(df)
    if max_rows <= slice_rows:
        return df.withColumns(_cumulative_sums(totals, group_cols, order_by))

    partitioned = df.repartitionByRange(
        calculate_task_count(max_rows, slice_rows), *group_cols, *order_by
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    sliced = sliced.withColumn("_piece", struct(*group_cols, "_slice"))
    local_sums = sliced.withColumns(
        _cumulative_sums(totals, [*group_cols, "_slice"], order_by)
    )
    # Safe to broadcast: at most one group continues into each slice, so fewer than MAX_TASKS rows.
    offsets = broadcast(_compute_slice_offsets(sliced, totals, group_cols))
    return local_sums.join(offsets, "_piece", "left").select(
        *df.columns,
        *(
            (col(name) + null_to_zero(f"_carried.{name}")).alias(name)
            for name in totals
        ),
    )


def count_rows_to_slice(df: DataFrame, *group_cols: Column | str) -> int:
    """Return the row count, or 0 if every group fits in one slice and a plain window suffices.

    The result is also valid for any subset, so it can be computed on a table that is cheap to scan.
    """
    row_count = df.count()
    slice_rows = _get_rows_per_slice(df)
    oversized_groups = df.groupBy(*group_cols).count().filter(col("count") > slice_rows)
    return 0 if row_count <= slice_rows or oversized_groups.isEmpty() else row_count


def _get_rows_per_slice(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _cumulative_sums(
    totals: Mapping[str, Column],
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {name: F.sum(value).over(window) for name, value in totals.items()}


def _compute_slice_offsets(
    sliced: DataFrame, totals: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's totals over its preceding slices, for every slice after its first."""
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_totals.select(
        struct(*group_cols, "_slice").alias("_piece"),
        struct(*(F.sum(name).over(window).alias(name) for name in totals)).alias(
            "_carried"
        ),
        F.count("*").over(window).alias("_earlier_pieces"),
    ).filter("_earlier_pieces > 0")

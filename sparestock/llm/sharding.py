"""Sharding by weighted rendezvous hashing, on built-in expressions alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from sparestock.llm.frames import with_group_rank, unwrap_columns, wrap_columns


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins the key's race, in which each runs at the speed of its weight.

    A shard's time is an exponential draw that depends on the key and its own number only. So
    shards get keys in proportion to their weights, a new shard takes keys only into itself, and
    a shard whose weight is set to 0 gives up its own keys and moves no other.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )

    def finish(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, shard), 12) + 0.5) / float(1 << 52)
        time = when(weight > 0, -log(uniform) / weight).otherwise(float("inf"))
        return struct(time.alias("time"), shard.alias("shard"))

    return array_min(transform(lit([float(weight) for weight in weights]), finish))[
        "shard"
    ]


def assign_shards(
    rows: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    A shard's rows are in the order of their keys' hashes, which mixes them well and does not
    depend on how the input is partitioned. Rows with the same key share a shard, and each gets
    a slot of its own, in no set order. Null is a key like any other. No rows give no rows.
    """
    placed = wrap_columns(
        rows, shard=rendezvous_shard(rows[key], weights), turn=xxhash64(rows[key])
    )
    slots = with_group_rank(placed, "shard", ["turn"])
    return unwrap_columns(slots, {"shard": slots["shard"], "slot": slots["rank"]})


def find_reassigned_rows(
    rows: DataFrame,
    before: Sequence[float],
    after: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """The rows that a change of weights or shard count moves, with ``shard`` and ``new_shard``."""
    shards = {
        "shard": rendezvous_shard(rows[key], before),
        "new_shard": rendezvous_shard(rows[key], after),
    }
    return rows.withColumns(shards).filter("shard != new_shard")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, with one subfolder per shard.

    Many tasks write each shard. Its files, taken by name, hold its rows in slot order.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)

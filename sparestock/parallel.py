"""Concurrency and partitioning helpers for stages too small to fully utilize the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Above this many tasks per stage, scheduling overhead outweighs the extra parallelism.
MAX_TASKS = 100_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising the first error in submission order.
    Actions inherit the caller's job group, so cancelling the group cancels them too.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def calculate_task_count(row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows, capped at ``MAX_TASKS``."""
    return min(row_count // rows_per_task + 1, MAX_TASKS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by the given keys before a step that fans out rows.

    The partition count is explicit so that AQE does not coalesce partitions by their size before
    the fan-out. Data just aggregated by a key needs another key, such as its hash, to be shuffled.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)

"""Incremental order book updates from a stream of buyer commands."""

from pyspark.sql import DataFrame, SparkSession

from sparestock.operators.orders import line_states
from sparestock.plans.orders import apply_in_order, read_order_book
from sparestock.sources.store import Store
from sparestock.streaming.runner import (
    DEFAULT_BATCH_CONFIG,
    Pace,
    read_source_stream,
    run_stream,
)


def stream_order_commands(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Apply state changes, receipts and deletions in command ID order, and return all order lines.

    A late command is replayed in sequence with the order's other commands, unless another job has
    modified that order in the meantime. Each batch replays only the orders it references.
    """
    store = Store(spark, data_dir, store_dir)
    commands = read_source_stream(store, "order_commands", pace)
    run_stream(store, "stream_order_commands", commands, apply_in_order, pace)
    return line_states(read_order_book(store))

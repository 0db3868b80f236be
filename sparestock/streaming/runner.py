"""Structured Streaming helpers that write micro-batches to the store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sparestock.operators.keys import stack
from sparestock.sources.scratch import working_tables
from sparestock.sources.store import Store
from sparestock.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. These do not affect the stream's result.

    ``files_per_batch`` limits the size of a batch. With an ``interval`` such as '5 minutes' the
    stream keeps polling its directory; without one it stops after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_BATCH_CONFIG = Pace()


def read_source_stream(store: Store, table: str, batch_config: Pace) -> DataFrame:
    """Read a source table as a streaming DataFrame."""
    return stream_table(
        store.spark, store.data_dir, table, batch_config.files_per_batch
    )


def run_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Store, DataFrame], None],
    batch_config: Pace,
) -> None:
    """Call ``batch_handler`` on each micro-batch, checkpointing under the store's root.

    Spark replays the last batch after a restart, so handlers must be idempotent: they record the
    processed input in the same store version as their output, and skip it on replay. This also
    handles duplicate rows that arrive in another file.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        with working_tables(store.spark):
            batch_handler(store, batch_df)

    trigger = (
        {"processingTime": batch_config.interval}
        if batch_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()


def run_two_phase_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[Store, DataFrame], None],
    process_staged: Callable[[Store, bool], None],
    batch_config: Pace,
) -> None:
    """Run a stream that must stage its entire backlog before processing any of it.

    ``stage_batch`` stores each micro-batch. ``process_staged`` then processes the data stored by
    this and other jobs, and receives a flag indicating whether this is the run's final call. It
    first runs once the stream has caught up. With a trigger interval, it runs again after every
    micro-batch and every commit to the store.
    """

    def stage_and_process(current_store: Store, batch_df: DataFrame) -> None:
        stage_batch(current_store, batch_df)
        process_staged(current_store, False)

    # New store versions add no rows, but trigger a micro-batch.
    versions_df = store.spark.readStream.text(f"{store.root}/versions/*.json")
    stream_df = stack([stream_df, versions_df.filter(lit(False)).drop("value")])
    run_stream(store, name, stream_df, stage_batch, Pace(batch_config.files_per_batch))
    store.refresh()
    with working_tables(store.spark):
        process_staged(store, not batch_config.interval)
    if batch_config.interval:
        run_stream(store, name, stream_df, stage_and_process, batch_config)

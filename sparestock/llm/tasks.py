"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sparestock.parallel import MAX_TASKS, get_shuffle_partitions
from sparestock.sources import files
from sparestock.sources.scratch import new_scratch_path

# Intermediate arrays are many times larger than their input and fastest when they fit in CPU cache.
CHUNK_BYTES = 1 << 20
ARCHIVE = "sparestock.zip"
SUM_BLOCKS = 256

Batches = Iterator[pa.RecordBatch]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once per application so executors do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(f"/{ARCHIVE}") for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    staging_dir = new_scratch_path(spark, "library")
    files.create_file(spark, staging_dir, ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{staging_dir}/{ARCHIVE}")


@contextmanager
def memory_released() -> Iterator[None]:
    """On exit, release memory freed by Arrow and NumPy back to the OS.

    Their allocators retain it for reuse, so one step's peak usage would carry over to later steps.
    """
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        # The system pool is the C allocator, which also backs NumPy arrays and Python bytes.
        pa.system_memory_pool().release_unused()


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that split a string or list array into chunks of about ``chunk_bytes``."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    row_bytes = (
        lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1) + 16
    )
    chunk_ids = (np.cumsum(row_bytes) - row_bytes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(values)])]


def chunks(batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks holding about ``chunk_bytes`` of ``column`` each."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], chunk_bytes):
            yield batch[row_slice]


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Transform each partition as a stream of Arrow batches."""
    ship_library(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from compute(batches)
        # Python workers are reused, and an idle one would otherwise retain Arrow's freed memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Transform each group as one Arrow table. The caller must ensure group sizes are bounded."""
    ship_library(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: compute(group), schema)


def make_chunked_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``compute`` to chunks of a string or list column."""
    ship_library(spark)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in chunk_slices(values, chunk_bytes):
                yield compute(values[row_slice])

    return arrow_udf(process_chunks, returns)


def sum_partition_arrays(
    rows: DataFrame, count: Callable[[Batches], np.ndarray], max_tasks: int = MAX_TASKS
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``count`` returns for each partition.

    The arrays are split into blocks that are reduced in parallel, so the driver collects only the
    total regardless of the partition count. Each task shuffles a full array, so the input is
    coalesced to at most ``max_tasks`` partitions, but never below the number of cores.
    """
    total = count(iter(()))
    dtype = total.dtype
    schema = "block int, cells binary"

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int32()), "cells": cells}
        )

    def count_partition(batches: Batches) -> Batches:
        blocks = np.array_split(count(batches).ravel(), SUM_BLOCKS)
        yield to_record_batch(
            {i: block for i, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    cells.as_buffer(), dtype
                )
        yield to_record_batch(sums)

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(get_shuffle_partitions(rows), max_tasks), num_cores)
    partial_df = map_batches(rows.coalesce(num_partitions), count_partition, schema)
    blocks = np.array_split(total.reshape(-1), SUM_BLOCKS)
    for block_id, cells in map_batches(
        partial_df.repartition("block"), sum_blocks, schema
    ).collect():
        blocks[block_id] += np.frombuffer(cells, dtype)
    return total

"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sparestock.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders of the scratch tables created inside the current ``working_tables`` block.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under the configured checkpoint directory.

    If none is configured, fall back to the Spark warehouse directory. The fallback raises an
    error when running on a cluster with a warehouse on the local file system.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or _warehouse_checkpoint_dir(
            spark
        )
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def _warehouse_checkpoint_dir(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/sparestock-checkpoints"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, truncating its lineage.

    Downstream plans get accurate size statistics, so Spark broadcasts the table only if it is
    small. They also benefit from column pruning and can count rows from the Parquet footers.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    df.write.parquet(folder, compression=compression)
    _scoped_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_as_single_scan(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read scratch tables that share a schema in one scan, keeping the plan size constant."""
    folders = [unquote(df.inputFiles()[0]).rpartition("/")[0] for df in dfs]
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*folders)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Cheaper than ``materialize`` for wide rows only read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Consume any results inside the block."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_own_folder(spark, folder)

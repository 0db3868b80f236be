"""Incremental reads of source table files that a job has not yet processed."""

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from sparestock.sources import files
from sparestock.sources.schemas import SOURCE_SCHEMAS
from sparestock.sources.store import Store


class IncrementalBatch(NamedTuple):
    """New rows, and the marks to commit with their output to record them as processed."""

    rows: DataFrame
    marks: dict[str, str]


def read_new_files(
    store: Store, table_name: str, consumer: str
) -> IncrementalBatch | None:
    """Read the files this consumer has not processed, if any. Overwritten files count as new."""
    spark = store.spark
    mark_key = f"{consumer}.files"
    manifest_dir = f"{store.root}/read_files"
    listing = spark.read.format("binaryFile").load(
        f"{store.data_dir}/{table_name}.parquet"
    )
    fingerprint_expr = "concat_ws(' ', length, unix_millis(modificationTime))"
    current_files = dict(listing.selectExpr("path", fingerprint_expr).collect())
    processed_files = {}
    if mark_key in store.version.marks:
        processed_files = json.loads(
            files.read_text(spark, f"{manifest_dir}/{store.version.marks[mark_key]}")
        )
    new_paths = [
        files.escape_glob_path(path)
        for path in current_files
        if processed_files.get(path) != current_files[path]
    ]
    if not new_paths:
        return None
    manifest_name = f"{uuid4().hex}.json"
    files.create_text(spark, manifest_dir, manifest_name, json.dumps(current_files))
    return IncrementalBatch(
        spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(*new_paths),
        {mark_key: manifest_name},
    )

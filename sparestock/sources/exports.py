"""Read purchase exports, the accounting system's rolling lists of supplier invoices."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from sparestock.sources import files
from sparestock.sources.schemas import SOURCE_SCHEMAS
from sparestock.sources.tables import create_empty_df

EXPORT_SCHEMA = """
    invoice_number string, supplier string, doc_type string, warehouse string, category string"""
PARTITION_PREFIX = "source_file="

# Spreadsheet-style CSV: header row, doubled quotes and multiline quoted fields. Unquoted empty
# fields are always null; setting nullValue to a sentinel preserves quoted empty fields as ''.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
    "mode": "FAILFAST",
}


def read_latest_invoices(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read the latest CSV export in a directory into the ``invoice_exports`` schema.

    An export is a file named NAME.csv or a directory of part files named ``source_file=NAME``.
    Modification time is used as the creation time, and only the latest export is read. An empty
    or missing directory returns an empty DataFrame. A malformed export raises an error, since
    processing it partially would close the wrong orders.
    """
    exports = [
        (entry.modified, export_name, entry.name)
        for entry in files.list_folder(spark, exports_dir)
        if (export_name := _parse_export_name(entry.name))
    ]
    if not exports:
        return create_empty_df(spark, SOURCE_SCHEMAS["invoice_exports"])
    modified_ms, export_name, entry_name = max(exports)
    pattern = files.escape_glob_path(entry_name)
    df = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**CSV_OPTIONS)
        .csv(f"{exports_dir}/{pattern}")
    )
    created_at = timestamp_millis(lit(modified_ms))
    return df.select(
        lit(export_name).alias("source_file"), created_at.alias("file_created_at"), "*"
    )


def _parse_export_name(entry_name: str) -> str | None:
    """Return the export name for a directory entry, or None if it is not an export."""
    if entry_name.startswith(PARTITION_PREFIX):
        return unquote(entry_name.removeprefix(PARTITION_PREFIX))
    return entry_name if entry_name.lower().endswith(".csv") else None

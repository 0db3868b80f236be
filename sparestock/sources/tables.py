"""Typed readers for the source tables, each a Parquet file or folder named NAME.parquet."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparestock.sources import files
from sparestock.sources.schemas import OPTIONAL_SOURCES, SOURCE_SCHEMAS

# By default Spark ignores files a week older than the latest, which can drop moved or restored ones.
MAX_FILE_AGE = "365000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. A missing optional table reads as empty."""
    if name not in SOURCE_SCHEMAS:
        raise LookupError(f"{name} is no source table, and no job has stored it")
    path = f"{data_dir}/{name}.parquet"
    if name in OPTIONAL_SOURCES and not files.exists(spark, path):
        return create_empty_df(spark, SOURCE_SCHEMAS[name])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream, processing all files oldest first."""
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a calendar, via Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

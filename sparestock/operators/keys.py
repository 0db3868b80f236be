"""Key normalisation, deduplication and union helpers for tables without key constraints."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparestock.functions.text import key_or_empty


def with_sku_key(df: DataFrame, sku_col: str = "sku") -> DataFrame:
    """Drop rows with a null SKU and add ``sku_key``. No-op if that column already exists.

    The key is non-nullable by construction. Otherwise every join on it would push a null check
    down to the scan and normalise each SKU twice.
    """
    if "sku_key" in df.columns:
        return df
    return df.filter(f"{sku_col} is not null").withColumn(
        "sku_key", key_or_empty(sku_col)
    )


def drop_sku_key(df: DataFrame) -> DataFrame:
    """Drop ``sku_key`` for output, or rename it to ``sku`` if there is no raw ``sku`` column."""
    if "sku" in df.columns:
        return df.drop("sku_key")
    return df.withColumnRenamed("sku_key", "sku")


def get_latest_records(df: DataFrame, key_col: str) -> DataFrame:
    """Return the row with the highest ``row_id`` for each non-null key.

    Each column is aggregated separately so that unused columns are pruned from the scan.
    """
    value_cols = [name for name in df.columns if name != key_col]
    aggregations = [expr(f"max_by({name}, row_id) as {name}") for name in value_cols]
    return df.filter(f"{key_col} is not null").groupBy(key_col).agg(*aggregations)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

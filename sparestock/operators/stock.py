"""Stock snapshot selection and per-SKU aggregation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, row_number

from sparestock.functions.numbers import total
from sparestock.operators.keys import with_sku_key
from sparestock.sources.tables import create_small_df


def get_latest_snapshot(snapshots: DataFrame, as_of: date = date.max) -> DataFrame:
    """Return the latest snapshot up to ``as_of``. The date filter is pushed down to the scan."""
    day = col("snapshot_date")
    return snapshots.filter(
        day == snapshots.filter(day <= as_of).agg(F.max(day)).scalar()
    )


def list_snapshot_dates(snapshots: DataFrame, as_of: date = date.max) -> list[date]:
    """Collect the sorted snapshot dates up to ``as_of``, at most one per calendar day."""
    dates = (
        snapshots.select("snapshot_date")
        .filter(col("snapshot_date") <= as_of)
        .distinct()
    )
    return sorted(row.snapshot_date for row in dates.collect())


def build_snapshot_calendar(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Build a broadcast lookup of each ``snapshot_date``, its 0-based ``step`` and ``next_date``."""
    rows = zip(dates, range(len(dates)), [*dates[1:], None])
    return broadcast(
        create_small_df(spark, rows, "snapshot_date date, step int, next_date date")
    )


def aggregate_daily_stock(snapshots: DataFrame) -> DataFrame:
    """Sum available ``stock`` per SKU and snapshot date, across all accounts and warehouses."""
    by_day = with_sku_key(snapshots).groupBy("sku_key", "snapshot_date")
    return by_day.agg(total("available").alias("stock"))


def stock_by_sku(snapshot: DataFrame) -> DataFrame:
    """Return stock totals and the latest sync time per SKU."""
    return (
        with_sku_key(snapshot)
        .groupBy("sku_key")
        .agg(
            *_sums("available", "on_hand", "reserved"),
            F.max("synced_at").alias("last_sync"),
        )
    )


def consolidated_stock(snapshot: DataFrame) -> DataFrame:
    """Sum stock per SKU, including negatives, with a breakdown by account and warehouse."""
    return (
        with_sku_key(snapshot)
        .groupBy("sku_key")
        .agg(
            *_sums("on_hand", "reserved", "available"),
            F.max("synced_at").alias("last_sync"),
            _warehouse_detail("account || '/' || warehouse"),
        )
    )


def build_stock_breakdown(snapshot: DataFrame) -> DataFrame:
    """Sum available ``stock`` per SKU, including negatives, with a breakdown by warehouse."""
    by_sku = with_sku_key(snapshot).groupBy("sku_key")
    return by_sku.agg(total("available").alias("stock"), _warehouse_detail("warehouse"))


def count_skus_by_warehouse(snapshots: DataFrame) -> DataFrame:
    """Count rows per snapshot date and warehouse name, and rank warehouses by descending count."""
    counts = snapshots.groupBy("snapshot_date", "warehouse").agg(
        count("*").alias("sku_rows")
    )
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc("sku_rows"), "warehouse"
    )
    return counts.withColumn("position", row_number().over(rank_window))


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _warehouse_detail(label_expr: str) -> Column:
    """Aggregate a SKU's stock into a string like 'CENTRO:3 | NORTE:-1', one entry per location.

    A snapshot has one row per account, warehouse and SKU spelling, which bounds the group size.
    """
    return expr(
        f"""listagg({label_expr} || ':' || try_cast(round(available) as bigint), ' | ')
            within group (order by account, warehouse_id, sku) as warehouse_detail"""
    )

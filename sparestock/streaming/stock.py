"""Streaming jobs that update stock levels and reorder alerts from stock pages and snapshots."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from sparestock.operators import stock_feed
from sparestock.operators.keys import stack, drop_sku_key
from sparestock.operators.replenishment import with_reorder_points
from sparestock.operators.stock_history import detect_reorder_alerts
from sparestock.plans.models import Models
from sparestock.sources.scratch import checkpoint_rows, materialize
from sparestock.sources.store import Parts, Store
from sparestock.streaming.runner import (
    DEFAULT_BATCH_CONFIG,
    Pace,
    read_source_stream,
    run_two_phase_stream,
    run_stream,
)
from sparestock.streaming.snapshots import SnapshotFeed

LAST_KNOWN_TABLE = "last_known_stock"
LAST_KNOWN_SCHEMA = """
    account string, warehouse_id bigint, sku string, on_hand double, reserved double,
    available double, synced_at timestamp"""

# An ERP page lists adjacent SKUs from one warehouse, so it only touches a few of these buckets.
BUCKET_EXPR = "pmod(hash(account, warehouse_id, left(sku, 1)), 32)"

ALERTS_TABLE = "stock_alerts"
ALERTS_SCHEMA = """
    sku string, snapshot_date date, stock_before double, stock double, reorder_point bigint"""

FEED = SnapshotFeed("stream_stock_alerts")


def stream_last_known_stock(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_BATCH_CONFIG,
    warehouses: dict | None = None,
) -> DataFrame:
    """Maintain the last non-zero stock that the ERP reported for each SKU in each warehouse.

    A streaming aggregation keeps the latest record per stock key, so pages may arrive in any
    order. Each micro-batch rewrites only the buckets containing its keys. See ``sync_stock`` for
    ``warehouses``.
    """
    store = Store(spark, data_dir, store_dir)
    items_df = stock_feed.stock_items(read_source_stream(store, "erp_responses", pace))
    latest_df = stock_feed.last_known_stock(
        stock_feed.filter_enabled_warehouses(items_df, warehouses)
    )
    run_stream(store, "stream_last_known_stock", latest_df, _upsert, pace)
    return store.written(LAST_KNOWN_TABLE, LAST_KNOWN_SCHEMA)


def _upsert(store: Store, updates: DataFrame) -> None:
    updates = materialize(updates)
    buckets = Parts.of(updates, BUCKET_EXPR)
    existing_df = store.written(LAST_KNOWN_TABLE, LAST_KNOWN_SCHEMA, buckets)
    unchanged_df = existing_df.join(updates, stock_feed.STOCK_KEY, "left_anti")
    with store.change("stream_last_known_stock") as change:
        change.replace_parts(LAST_KNOWN_TABLE, stack([updates, unchanged_df]), buckets)


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Emit an alert whenever a snapshot shows a SKU with demand dropping to its reorder point.

    Snapshots arrive as files, in date order, or come from a stock sync on the same store.
    Duplicate snapshots are skipped. Reorder points are computed once per run. Returns all alerts
    so far.
    """
    store = Store(spark, data_dir, store_dir)
    write_alerts = partial(
        _write_reorder_alerts, cache(lambda: _load_reorder_points(store))
    )
    snapshots_df = read_source_stream(store, "stock_snapshots", pace)
    run_two_phase_stream(store, FEED.job, snapshots_df, FEED.take, write_alerts, pace)
    return store.written(ALERTS_TABLE, ALERTS_SCHEMA)


def _load_reorder_points(store: Store) -> DataFrame:
    models = Models(store)
    active_skus_df = models.sales_by_sku.filter("daily_demand > 0")
    reorder_points_df = with_reorder_points(
        active_skus_df, models.products, store.read("supplier_terms")
    )
    return checkpoint_rows(reorder_points_df.select("sku_key", "reorder_point"))


def _write_reorder_alerts(
    watched: Callable[[], DataFrame], store: Store, run_ends: bool
) -> None:
    date_pairs = FEED.due(store, run_ends)
    if not date_pairs:
        return
    dates = sorted({day for pair in date_pairs for day in pair if day})
    levels_df = FEED.levels(store, date_pairs).filter("available > 0")
    with store.change(FEED.job) as change:
        change.append(
            ALERTS_TABLE,
            drop_sku_key(detect_reorder_alerts(levels_df, watched(), dates)),
        )
        FEED.mark_judged(change, dates[-1])

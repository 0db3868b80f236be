"""Jobs that report on current, historical and projected stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import stock, stock_history, stock_outlook, transfers
from sparestock.operators.keys import drop_sku_key
from sparestock.operators.master import planned_products
from sparestock.operators.orders import get_open_lines
from sparestock.plans.models import Models
from sparestock.plans.orders import read_order_book
from sparestock.sources.store import Store


def consolidated_stock(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate current stock per SKU across warehouses, with a human-readable breakdown."""
    snapshot = Models.open(spark, data_dir, store_dir, as_of).snapshot
    return drop_sku_key(stock.consolidated_stock(snapshot))


def warehouse_sku_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count rows per daily sync and warehouse. A sudden drop indicates missing pages."""
    return stock.count_skus_by_warehouse(
        Store(spark, data_dir, store_dir).read("stock_snapshots")
    )


def projected_stockouts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Project product stockout dates over the next 180 days, accounting for open orders."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    open_lines = get_open_lines(read_order_book(models.store))
    stockouts = stock_outlook.project_stockouts(
        models.current_plan(), open_lines, as_of
    )
    return drop_sku_key(stockouts)


def lines_to_expedite(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find open order lines that are overdue, undated or due after a projected stockout."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    open_lines = get_open_lines(read_order_book(models.store))
    stockouts = stock_outlook.project_stockouts(
        models.current_plan(), open_lines, as_of
    )
    return stock_outlook.find_lines_to_expedite(stockouts, open_lines, as_of)


def inventory_turnover(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Calculate annual inventory turnover per product category."""
    store = Store(spark, data_dir, store_dir)
    products = planned_products(store.read("products"))
    snapshots = store.read("stock_snapshots")
    dates = stock.list_snapshot_dates(snapshots)
    return stock_history.calculate_inventory_turnover(
        products, snapshots, store.read("raw_sales"), dates
    )


def overstock_value(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Identify dead and slow-moving stock and calculate its value."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return stock_outlook.calculate_overstock_value(
        models.current_plan(), models.sales, as_of
    )


def stock_valuation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Calculate the value and age of stock on hand using FIFO costing."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    order_book = read_order_book(models.store)
    return drop_sku_key(
        stock_outlook.calculate_stock_valuation(models.snapshot, order_book, as_of)
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the stockout periods per SKU and the demand during each."""
    store = Store(spark, data_dir, store_dir)
    snapshots = store.read("stock_snapshots")
    dates = stock.list_snapshot_dates(snapshots)
    return drop_sku_key(
        stock_history.find_stockout_periods(snapshots, store.read("raw_sales"), dates)
    )


def stock_movement_balance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Infer deliveries and shrinkage from daily stock changes, net of sales and returns."""
    store = Store(spark, data_dir, store_dir)
    snapshots = store.read("stock_snapshots")
    sales = store.read("raw_sales")
    returns = store.read("raw_returns")
    dates = stock.list_snapshot_dates(snapshots)
    return drop_sku_key(
        stock_history.reconcile_stock_movements(snapshots, sales, returns, dates)
    )


def stock_history_intervals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact all snapshots into ``stock_history`` intervals that can reconstruct any day."""
    store = Store(spark, data_dir, store_dir)
    snapshots = store.read("stock_snapshots")
    intervals = stock_history.stock_history_intervals(
        snapshots, stock.list_snapshot_dates(snapshots)
    )
    with store.change("stock_history_intervals") as change:
        return change.replace("stock_history", intervals)


def account_transfers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recommend stock transfers from accounts with a surplus to those with a projected shortage."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return transfers.allocate_account_transfers(
        transfers.calculate_account_balances(
            models.planned_products, models.sales, models.snapshot, as_of
        )
    )

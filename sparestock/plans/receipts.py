"""Jobs that detect goods receipts and close fulfilled purchase orders.

Invoices are read from the ``invoice_exports`` table or, if ``exports_dir`` is set, directly from
the latest CSV export in that directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import invoices, orders, receipts
from sparestock.operators.keys import drop_sku_key
from sparestock.operators.receipts import (
    STRICT_RULES,
    LENIENT_RULES,
    SnapshotComparison,
    ReceiptRules,
)
from sparestock.operators.skew import skew_aware_join
from sparestock.operators.stock import list_snapshot_dates
from sparestock.parallel import run_concurrently
from sparestock.plans.orders import update_orders, read_order_book
from sparestock.sources.exports import read_latest_invoices
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Change, Store

# The credit history table, and the watermarks for the last processed day and snapshot.
CREDITS_TABLE = "receipt_credits"
CREDITS_SCHEMA = """
    day date, line_id bigint, order_id string, sku_key string, supplier_key string, arrived double,
    ordered bigint, received bigint, credit bigint"""
LAST_DAY = "receipts.day"
LAST_SNAPSHOT = "receipts.snapshot"


def reconcile_receipts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    exports_dir: str | None = None,
    rules: ReceiptRules = STRICT_RULES,
) -> DataFrame:
    """Detect the day's receipts, credit open orders oldest first, and return the credited lines."""
    store = Store(spark, data_dir, store_dir)
    detect_receipts(store, as_of, exports_dir, rules)
    order_states = orders.get_latest_order_headers(
        store.read("purchase_orders")
    ).select("order_id", "state")
    credits = read_credits(store).filter(col("day") == as_of)
    return skew_aware_join(credits, order_states, "order_id").selectExpr(
        "line_id",
        "order_id",
        "sku_key as sku",
        "arrived",
        "ordered",
        "received as received_before",
        "received + credit as received_after",
        "state as final_state",
    )


def reconcile_receipts_each(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    exports_dir: str | None = None,
) -> DataFrame:
    """Reconcile receipts with the lenient rules: each open line gets its SKU's full receipt."""
    return reconcile_receipts(
        spark, data_dir, store_dir, as_of, exports_dir, LENIENT_RULES
    )


def auto_close_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    exports_dir: str | None = None,
) -> DataFrame:
    """Detect the day's receipts, close fulfilled orders as fully received, and return all lines."""
    store = Store(spark, data_dir, store_dir)
    detect_receipts(store, as_of, exports_dir)
    return orders.line_states(read_order_book(store))


def record_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    exports_dir: str | None = None,
) -> DataFrame:
    """Detect the day's receipts and return the ledger rows of the invoices processed that day."""
    store = Store(spark, data_dir, store_dir)
    detect_receipts(store, as_of, exports_dir)
    return store.written("invoice_ledger").filter(col("processed_on") == as_of)


def detect_receipts(
    store: Store,
    as_of: date,
    exports_dir: str | None = None,
    rules: ReceiptRules = STRICT_RULES,
) -> None:
    """Detect one day's receipts and commit orders, lines, ledger and credits atomically.

    Each day is processed once, in date order. The candidates always match the ``receipt_signals``
    job. If no snapshot has arrived since the last run, the stock increases have already been
    processed: they still determine the candidate lines but produce no credits, and new invoices
    are deferred until the next snapshot.
    """
    if as_of <= store.marked_date(LAST_DAY):
        return
    comparisons = _get_latest_comparison(store, as_of)
    order_book = read_order_book(store)
    lines = receipts.get_creditable_lines(order_book)
    candidates, new_invoices, signal = _find_receipt_candidates(
        store, lines, comparisons, exports_dir, rules
    )
    is_snapshot_processed = all(
        c.today <= store.marked_date(LAST_SNAPSHOT) for c in comparisons
    )
    if is_snapshot_processed and signal in (receipts.BOTH, receipts.STOCK):
        candidates = candidates.limit(0)
    credits = receipts.allocate_receipts(
        candidates, rules, orders.get_queue_max_rows(order_book)
    )

    day_column = {"day": lit(as_of)}
    with store.change("reconcile_receipts") as change:
        record_credits(
            store,
            change,
            credits.withColumns(day_column),
            new_invoices.withColumns(day_column),
        )
        change.marks[LAST_DAY] = as_of.isoformat()
        change.marks.update({LAST_SNAPSHOT: c.today.isoformat() for c in comparisons})
        change.report["signal"] = signal


def record_credits(
    store: Store, change: Change, credits: DataFrame, new_invoices: DataFrame
) -> None:
    """Append credits and, if there are any, update the orders and the invoice ledger."""
    credits = change.append(CREDITS_TABLE, credits.select(read_credits(store).columns))
    change.report["credited_lines"] = credits.count()
    if change.report["credited_lines"]:
        run_concurrently(
            store.spark,
            lambda: update_orders(store, change, receipts.auto_close_orders, credits),
            lambda: change.append(
                "invoice_ledger", invoices.build_ledger_rows(new_invoices, credits)
            ),
        )


def read_credits(store: Store) -> DataFrame:
    """Read all recorded receipt credits, each with its ``day``."""
    return store.written(CREDITS_TABLE, CREDITS_SCHEMA)


def receipt_signals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    exports_dir: str | None = None,
) -> DataFrame:
    """Dry-run receipt detection and return the open lines that were likely received."""
    store = Store(spark, data_dir, store_dir)
    comparisons = _get_latest_comparison(store, as_of)
    order_book = read_order_book(store)
    lines = orders.with_queue_position(
        receipts.get_creditable_lines(order_book), orders.get_queue_max_rows(order_book)
    )
    candidates, _, signal = _find_receipt_candidates(
        store, lines, comparisons, exports_dir, STRICT_RULES
    )
    return drop_sku_key(candidates).select(
        "line_id",
        "order_id",
        "sku",
        "queue_position",
        "arrived",
        lit(signal).alias("signal"),
    )


def net_stock_increases(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find SKUs whose stock increased since the previous snapshot, net of customer returns."""
    store = Store(spark, data_dir, store_dir)
    return drop_sku_key(
        _read_net_increases(store, _get_latest_comparison(store, as_of))
    ).drop("day")


def unprocessed_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return goods invoices from the latest purchase export that are not yet in the ledger."""
    return read_new_invoices(Store(spark, data_dir, store_dir), exports_dir).drop(
        "file_created_at"
    )


def delivering_suppliers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Count unprocessed invoices for each supplier that the next detection run will check."""
    new_invoices = read_new_invoices(Store(spark, data_dir, store_dir), exports_dir)
    return invoices.count_invoices_by_supplier(new_invoices).withColumnRenamed(
        "supplier_key", "supplier"
    )


def _find_receipt_candidates(
    store: Store,
    lines: DataFrame,
    comparisons: list[SnapshotComparison],
    exports_dir: str | None,
    rules: ReceiptRules,
) -> tuple[DataFrame, DataFrame, str]:
    """Return the candidate lines, the new invoices and the type of evidence available."""
    increases, new_invoices = run_concurrently(
        store.spark,
        lambda: materialize(_read_net_increases(store, comparisons, rules)),
        lambda: materialize(read_new_invoices(store, exports_dir)),
    )
    signal = receipts.classify_evidence(
        not increases.isEmpty(), not new_invoices.isEmpty()
    )
    return (
        receipts.detect_receipt_signals(lines, increases, new_invoices, signal, rules),
        new_invoices,
        signal,
    )


def _get_latest_comparison(store: Store, as_of: date) -> list[SnapshotComparison]:
    """Pair the two latest snapshots up to ``as_of``, or return an empty list if fewer exist."""
    dates = list_snapshot_dates(store.read("stock_snapshots"), as_of)
    return [SnapshotComparison(as_of, *dates[-2:])] if len(dates) > 1 else []


def _read_net_increases(
    store: Store,
    comparisons: list[SnapshotComparison],
    rules: ReceiptRules = STRICT_RULES,
) -> DataFrame:
    return receipts.calculate_net_stock_increases(
        store.read("stock_snapshots"),
        store.read("raw_returns"),
        comparisons,
        rules.pairwise,
    )


def read_new_invoices(store: Store, exports_dir: str | None = None) -> DataFrame:
    """Read unprocessed goods invoices from the latest export in the table or ``exports_dir``."""
    if exports_dir is None:
        export = invoices.get_latest_export_rows(store.read("invoice_exports"))
    else:
        export = read_latest_invoices(store.spark, exports_dir)
    goods_invoices = invoices.get_goods_invoices(export)
    return invoices.filter_unprocessed_invoices(
        goods_invoices, store.read("invoice_ledger")
    )

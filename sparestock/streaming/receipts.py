"""Incremental receipt detection from a stream of stock snapshots.

Each day's credits depend on earlier credits, so days are processed sequentially. Independent
inputs (lines with a stock increase and unrecorded invoices) are precomputed for many days at once.
Only the credits are carried between days, and the order book is rewritten from them once at the
end. This works because credits are additive: the accumulated credits determine both a line's
received quantity and whether its order has closed.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    expr,
    lit,
)

from sparestock.functions.dates import MIN_DATE, utc_date
from sparestock.operators import invoices, orders, receipts
from sparestock.operators.invoices import Export
from sparestock.operators.keys import stack
from sparestock.operators.receipts import SnapshotComparison
from sparestock.operators.skew import skew_aware_join, count_rows_to_slice
from sparestock.parallel import run_concurrently
from sparestock.plans.orders import read_order_book
from sparestock.plans.receipts import (
    LAST_DAY,
    LAST_SNAPSHOT,
    record_credits,
    read_credits,
)
from sparestock.sources.scratch import materialize, read_as_single_scan
from sparestock.sources.store import Change, Store
from sparestock.streaming.runner import (
    DEFAULT_BATCH_CONFIG,
    Pace,
    read_source_stream,
    run_two_phase_stream,
)
from sparestock.streaming.snapshots import SnapshotFeed

# Commit a large backlog in batches of this many snapshots to limit the work lost on failure.
SNAPSHOTS_PER_VERSION = 32

FEED = SnapshotFeed("incremental_receipts")


def incremental_receipts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Detect receipts once per snapshot, and return all order lines with their last credit date.

    Snapshots arrive as files, in date order, or come from a stock sync in the same store. Each day
    uses only the exports and orders that existed as of that date. A redelivered snapshot produces
    no credits.
    """
    store = Store(spark, data_dir, store_dir)
    snapshots = read_source_stream(store, "stock_snapshots", pace)
    run_two_phase_stream(store, FEED.job, snapshots, FEED.take, _detect_receipts, pace)
    last_credits = (
        read_credits(store).groupBy("line_id").agg(F.max("day").alias("last_credit_on"))
    )
    return orders.line_states(read_order_book(store)).join(
        last_credits, "line_id", "left"
    )


def _detect_receipts(store: Store, run_ends: bool) -> None:
    for pairs in batched(FEED.due(store, run_ends), SNAPSHOTS_PER_VERSION):
        with store.change(FEED.job) as change:
            detect_daily_receipts(
                store,
                change,
                pairs,
                FEED.levels(store, pairs),
                store.read("raw_returns"),
            )
            FEED.mark_judged(change, pairs[-1][1])


def detect_daily_receipts(
    store: Store,
    change: Change,
    pairs: Sequence[tuple[date | None, date]],
    stock_levels: DataFrame,
    returns: DataFrame,
) -> None:
    """Detect receipts for the later date of each snapshot pair, skipping processed days."""
    last_processed_day = store.marked_date(LAST_DAY)
    comparisons = [
        SnapshotComparison(day, prev_day, day)
        for prev_day, day in pairs
        if prev_day and day > last_processed_day
    ]
    if comparisons:
        record_credits(
            store,
            change,
            *_compute_daily_credits(store, stock_levels, returns, comparisons)
        )
        change.marks[LAST_DAY] = change.marks[LAST_SNAPSHOT] = comparisons[
            -1
        ].day.isoformat()


class _UnrecordedInvoices:
    """Tracks invoices missing from the ledger as each export is consumed during a backlog."""

    def __init__(self, store: Store, days: list[date]):
        exports = store.read("invoice_exports")
        daily_exports = invoices.get_daily_exports(exports)
        self._in_force = {
            day: invoices.get_export_as_of(daily_exports, day) for day in days
        }
        export_rows = invoices.filter_export_rows(
            exports, set(self._in_force.values()) - {None}
        )
        ledger = store.read("invoice_ledger")
        unrecorded = invoices.filter_unprocessed_invoices(
            invoices.get_goods_invoices(export_rows), ledger
        )
        exported_on = collect_set(utc_date("file_created_at")).alias("exported_on")
        self._unrecorded = materialize(
            unrecorded.groupBy(invoices.INVOICE_KEY).agg(exported_on)
        )
        self._spent: list[date] = []
        self.used = self._new_in(Export(MIN_DATE, 0, ""), MIN_DATE).limit(0)

    def new_on(self, day: date) -> DataFrame | None:
        """Return the unconsumed invoices in the day's export, or ``None`` if there are none."""
        export = self._in_force[day]
        if export is None or export.created_on in self._spent:
            return None
        new_invoices = self._new_in(export, day)
        if new_invoices.isEmpty():
            self._spent.append(export.created_on)
            return None
        return new_invoices

    def use(self, day: date) -> None:
        """Mark the day's new invoices as consumed."""
        export = self._in_force[day]
        self.used = stack([self.used, self._new_in(export, day)])
        self._spent.append(export.created_on)

    def _new_in(self, export: Export, day: date) -> DataFrame:
        is_consumed = arrays_overlap(
            "exported_on", lit(self._spent).cast("array<date>")
        )
        new_invoices = self._unrecorded.filter(
            array_contains("exported_on", export.created_on) & ~is_consumed
        )
        return new_invoices.withColumns(
            {"source_file": lit(export.source_file), "day": lit(day)}
        )


def _compute_daily_credits(
    store: Store,
    stock_levels: DataFrame,
    returns: DataFrame,
    comparisons: list[SnapshotComparison],
) -> tuple[DataFrame, DataFrame]:
    """Return the credits and consumed invoices for consecutive days, each with a ``day`` column."""
    order_book = read_order_book(store)
    days = [comparison.day for comparison in comparisons]
    order_totals = orders.calculate_order_fill(order_book.lines).select(
        "order_id", "ordered_units", "received_units"
    )
    lines, increases, invoice_tracker = run_concurrently(
        store.spark,
        lambda: materialize(
            skew_aware_join(
                receipts.get_creditable_lines(order_book), order_totals, "order_id"
            )
        ),
        lambda: materialize(
            receipts.calculate_net_stock_increases(stock_levels, returns, comparisons)
        ),
        lambda: _UnrecordedInvoices(store, days),
    )
    max_rows = count_rows_to_slice(lines, "sku_key")
    days_with_increases = {
        row.day for row in increases.select("day").distinct().collect()
    }
    is_placed = expr("order_date is null or order_date <= day")
    candidates = receipts.join_stock_increases(
        lines.filter("ordered > received"), increases
    ).filter(is_placed)
    # Sort by day so that each daily scan can skip most of the other days' data.
    candidates = materialize(candidates.sortWithinPartitions("day"))

    credits = stack([read_credits(store), lines]).limit(0)
    credit_dfs = []
    for day in days:
        is_current_day = col("day") == day
        new_invoices = invoice_tracker.new_on(day)
        if day in days_with_increases:
            eligible_lines = _get_open_order_lines(
                candidates.filter(is_current_day), credits
            )
            if new_invoices is not None:
                eligible_lines = receipts.filter_invoiced_lines(
                    eligible_lines, new_invoices
                )
        elif new_invoices is not None:
            open_lines = _get_open_order_lines(
                lines.withColumn("day", lit(day)).filter(is_placed), credits
            )
            eligible_lines = receipts.with_presumed_arrivals(
                receipts.filter_invoiced_lines(open_lines, new_invoices)
            )
        else:
            continue
        allocations = receipts.allocate_receipts(eligible_lines, max_rows=max_rows)
        credit_dfs.append(materialize(allocations.select(credits.columns)))
        credits = read_as_single_scan(credit_dfs)
        if new_invoices is not None and not credit_dfs[-1].isEmpty():
            invoice_tracker.use(day)
    return credits, invoice_tracker.used


def _get_open_order_lines(lines: DataFrame, credits: DataFrame) -> DataFrame:
    """Return lines of orders still open after applying the credits, with ``received`` updated."""
    credits_by_order = credits.groupBy("order_id", "ordered_units", "received_units")
    closed_orders = credits_by_order.agg(F.sum("credit").alias("gain")).filter(
        receipts.should_close_order("gain")
    )
    credits_by_line = credits.groupBy("line_id").agg(F.sum("credit").alias("gain"))
    return (
        lines.join(closed_orders, "order_id", "left_anti")
        .join(credits_by_line, "line_id", "left")
        .withColumn("received", expr("received + ifnull(gain, 0)"))
        .drop("gain")
    )

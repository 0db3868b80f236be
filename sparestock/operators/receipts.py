"""Detect goods receipts from stock increases and invoices, and credit them to open orders."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    expr,
    floor,
    least,
    min_by,
    struct,
    when,
)

from sparestock.config import IN_TRANSIT, RECEIVED
from sparestock.functions.numbers import clip_at_zero, settled, total
from sparestock.functions.text import text_key
from sparestock.operators.invoices import count_invoices_by_supplier
from sparestock.operators.keys import with_sku_key
from sparestock.operators.order_changes import apply_outcomes
from sparestock.operators.orders import (
    QUEUE_ORDER,
    OrderBook,
    is_filled,
    get_open_lines,
    calculate_order_fill,
)
from sparestock.operators.skew import skew_aware_join, with_running_totals
from sparestock.sources.tables import create_small_df

# Types of receipt evidence. A single type applies to all SKUs in a run.
BOTH = "both"
STOCK = "stock"
INVOICE = "invoice"
NEITHER = "none"


@dataclass(frozen=True)
class ReceiptRules:
    """Receipt detection options. Enabling any of them makes detection more lenient.

    ``pairwise`` compares every row of a snapshot with every row of the previous one, so a SKU whose
    warehouse count changes can show a false increase. ``without_evidence`` treats all open lines
    as delivered on a day with no invoice and no increase. ``credit_each`` credits a SKU's full
    received quantity to each of its open lines instead of allocating it in FIFO order.
    """

    pairwise: bool = False
    without_evidence: bool = False
    credit_each: bool = False


STRICT_RULES = ReceiptRules()
LENIENT_RULES = ReceiptRules(pairwise=True, without_evidence=True, credit_each=True)


class SnapshotComparison(NamedTuple):
    """A run's ``day``, and the dates of the two snapshots that it compares."""

    day: date
    before: date
    today: date


def calculate_stock_increases(
    snapshots: DataFrame,
    comparisons: Sequence[SnapshotComparison],
    pairwise: bool = False,
) -> DataFrame:
    """Return the SKUs whose available stock increased between snapshots, per comparison ``day``.

    Comparing all pairs of rows multiplies each side by the other's row count, so ``pairwise`` is
    computed from the counts without a cross join.
    """
    date_mappings = [(c.before, c.day, False) for c in comparisons]
    date_mappings += [(c.today, c.day, True) for c in comparisons]
    schema = "snapshot_date date, day date, later boolean"
    date_lookup = broadcast(
        create_small_df(snapshots.sparkSession, date_mappings, schema)
    )
    selected_snapshots = snapshots.filter(
        col("snapshot_date").isin([mapping[0] for mapping in date_mappings])
    )
    is_later = col("later")
    by_sku = (
        with_sku_key(selected_snapshots)
        .join(date_lookup, "snapshot_date")
        .groupBy("day", "sku_key")
    )
    totals = by_sku.agg(
        total("available", is_later).alias("stock_today"),
        total("available", ~is_later).alias("stock_before"),
        expr("greatest(count_if(later), 1) as rows_today"),
        expr("greatest(count_if(not later), 1) as rows_before"),
    )
    delta_sql = "stock_today - stock_before"
    if pairwise:
        delta_sql = "rows_before * stock_today - rows_today * stock_before"
    deltas = totals.withColumn("gross_increase", expr(delta_sql))
    return deltas.filter(settled("gross_increase") > 0).drop(
        "rows_today", "rows_before"
    )


def sum_returned_units(returns: DataFrame, days: Sequence[date]) -> DataFrame:
    """Sum the units that customers returned on the previous day, per ``day`` and SKU."""
    previous_days = [day - timedelta(days=1) for day in days]
    recent_returns = with_sku_key(
        returns.filter(col("return_date").isin(previous_days))
    )
    return recent_returns.groupBy(
        date_add("return_date", 1).alias("day"), "sku_key"
    ).agg(total("quantity").alias("returned"))


def calculate_net_stock_increases(
    snapshots: DataFrame,
    returns: DataFrame,
    comparisons: Sequence[SnapshotComparison],
    pairwise: bool = False,
) -> DataFrame:
    """Return the stock increases that remain positive after subtracting customer returns."""
    returned_units = sum_returned_units(
        returns, [comparison.day for comparison in comparisons]
    )
    return (
        calculate_stock_increases(snapshots, comparisons, pairwise)
        .join(returned_units, ["day", "sku_key"], "left")
        .fillna(0.0, ["returned"])
        .withColumn("net_increase", expr("gross_increase - returned"))
        .filter(settled("net_increase") > 0)
    )


def get_creditable_lines(book: OrderBook) -> DataFrame:
    """Select the columns needed for receipt detection from ``get_open_lines``."""
    supplier_key = text_key("supplier").alias("supplier_key")
    return get_open_lines(book).select(
        *QUEUE_ORDER, "sku_key", supplier_key, "ordered", "received"
    )


def classify_evidence(has_increases: bool, has_invoices: bool) -> str:
    """Return the type of receipt evidence available to a run."""
    if has_increases:
        return BOTH if has_invoices else STOCK
    return INVOICE if has_invoices else NEITHER


def detect_receipt_signals(
    lines: DataFrame,
    increases: DataFrame,
    invoices: DataFrame,
    evidence_type: str,
    rules: ReceiptRules = STRICT_RULES,
) -> DataFrame:
    """Return the creditable lines that were likely delivered, with their SKU's units in ``arrived``.

    Each available type of evidence filters the lines: invoices by supplier, and stock increases
    by SKU.
    """
    if evidence_type == NEITHER and not rules.without_evidence:
        lines = lines.limit(0)
    if evidence_type in (BOTH, INVOICE):
        lines = filter_invoiced_lines(lines, invoices)
    return (
        join_stock_increases(lines, increases)
        if evidence_type in (BOTH, STOCK)
        else with_presumed_arrivals(lines)
    )


def filter_invoiced_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the lines whose supplier appears in ``invoices``."""
    return skew_aware_join(
        lines, count_invoices_by_supplier(invoices), "supplier_key", "left_semi"
    )


def join_stock_increases(lines: DataFrame, increases: DataFrame) -> DataFrame:
    """Join lines to stock increases by SKU, adding each ``day`` and its net increase as ``arrived``."""
    return lines.join(
        increases.selectExpr("sku_key", "day", "net_increase as arrived"), "sku_key"
    )


def with_presumed_arrivals(lines: DataFrame) -> DataFrame:
    """Estimate ``arrived`` without stock evidence, as the units ordered on each SKU's oldest line."""
    oldest_line_units = (
        min_by("ordered", struct(*QUEUE_ORDER)).cast("double").alias("arrived")
    )
    return skew_aware_join(
        lines, lines.groupBy("sku_key").agg(oldest_line_units), "sku_key", "inner"
    )


def allocate_receipts(
    signals: DataFrame, rules: ReceiptRules = STRICT_RULES, max_rows: int | None = None
) -> DataFrame:
    """Allocate receipts to lines, returning each line's change in received units as ``credit``.

    A SKU's whole units are allocated in FIFO order, up to each line's outstanding quantity,
    using a running total rather than a loop. With ``credit_each`` every line is updated, and
    over-received lines are reset to their ordered quantity.
    """
    ordered = col("ordered")
    received = col("received")
    arrived = settled("arrived")
    if rules.credit_each:
        new_received = least(received + arrived, ordered).cast("long")
        return signals.withColumn("credit", new_received - received)
    unfilled_lines = signals.filter(ordered > received)
    outstanding = ordered - received
    cumulative = with_running_totals(
        unfilled_lines, {"claimed": outstanding}, QUEUE_ORDER, ["sku_key"], max_rows
    )
    unallocated = clip_at_zero(floor(arrived) - (col("claimed") - outstanding))
    credited_lines = cumulative.withColumn("credit", least(outstanding, unallocated))
    return credited_lines.filter("credit > 0").drop("claimed")


def should_close_order(credit_column: str) -> Column:
    """Check whether a ``calculate_order_fill`` order closes after adding ``credit_column`` units."""
    filled = is_filled(col("received_units") + col(credit_column), "ordered_units")
    return filled & (col("ordered_units") != 0)


def derive_order_outcomes(lines: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each credited order's ``new_state``, with ``top_up`` set if the order closes."""
    order_credits = credits.groupBy("order_id").agg(F.sum("credit").alias("gain"))
    return order_credits.join(calculate_order_fill(lines), "order_id").select(
        "order_id",
        when(should_close_order("gain"), RECEIVED)
        .otherwise(IN_TRANSIT)
        .alias("new_state"),
        should_close_order("gain").alias("top_up"),
    )


def auto_close_orders(book: OrderBook, credits: DataFrame) -> OrderBook:
    """Apply credits, close and top up filled orders, and set other credited orders to in transit."""
    line_credits = credits.groupBy("line_id").agg(F.sum("credit").alias("credit"))
    credited_lines = book.lines.join(line_credits, "line_id", "left").withColumn(
        "received", expr("ifnull(ifnull(received, 0) + credit, received)")
    )
    updated_book = book._replace(lines=credited_lines.select(book.lines.columns))
    return apply_outcomes(updated_book, derive_order_outcomes(book.lines, credits))

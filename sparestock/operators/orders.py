"""Order book queries: headers, open lines and fill rates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    ifnull,
    lit,
    try_divide,
)

from sparestock.config import FILL_PERCENT, OPEN_STATES
from sparestock.functions import as_column
from sparestock.functions.numbers import total
from sparestock.functions.text import text_key
from sparestock.operators.keys import get_latest_records, stack, with_sku_key
from sparestock.operators.skew import (
    skew_aware_join,
    with_row_number,
    count_rows_to_slice,
)

# A SKU's open lines are filled in FIFO order; orders with a null date sort first.
QUEUE_ORDER = ["order_date", "order_id", "line_id"]


class OrderBook(NamedTuple):
    """The ``purchase_orders`` and ``po_lines`` tables, which are always updated together."""

    orders: DataFrame
    lines: DataFrame


def is_open(state_column: str = "state") -> Column:
    """Check whether goods are still expected. Unrecognized and null states are not open."""
    return ifnull(col(state_column).isin(*OPEN_STATES), lit(False))


def is_filled(received_units: Column | str, ordered_units: Column | str) -> Column:
    """Check the fill threshold, using integer arithmetic so that exactly 95 of 100 passes."""
    return as_column(received_units) * 100 >= as_column(ordered_units) * FILL_PERCENT


def get_latest_order_headers(orders: DataFrame) -> DataFrame:
    """Deduplicate headers by ``order_id``, keeping the latest row if an id was confirmed twice."""
    return get_latest_records(orders, "order_id")


def get_dated_lines(book: OrderBook) -> DataFrame:
    """Return the lines of all orders that have a date, with ``sku_key`` and ``order_date``."""
    order_dates = (
        get_latest_order_headers(book.orders).select("order_id", "order_date").dropna()
    )
    return skew_aware_join(with_sku_key(book.lines), order_dates, "order_id", "inner")


def get_lines_of_open_orders(book: OrderBook) -> DataFrame:
    """Return all lines of open orders, with their order's supplier, date and ETA."""
    headers = get_latest_order_headers(book.orders).filter(is_open())
    order_details = headers.select("order_id", "supplier", "order_date", "eta")
    return skew_aware_join(book.lines, order_details, "order_id", "inner")


def get_open_lines(book: OrderBook) -> DataFrame:
    """Return the lines eligible for a receipt, with ``sku_key`` and null quantities set to 0."""
    return (
        with_sku_key(get_lines_of_open_orders(book))
        .drop("sku")
        .fillna(0, ["ordered", "received"])
    )


def build_open_line_queue(book: OrderBook) -> DataFrame:
    """Rank the lines from ``get_open_lines`` in FIFO order within each SKU."""
    lines = get_open_lines(book).select(
        "line_id",
        "order_id",
        "supplier",
        "order_date",
        "sku_key",
        "ordered",
        "received",
    )
    return with_queue_position(lines, get_queue_max_rows(book))


def get_queue_max_rows(book: OrderBook) -> int:
    """Return the ``max_rows`` value for running totals over lines partitioned by SKU."""
    return count_rows_to_slice(book.lines, text_key("sku"))


def with_queue_position(lines: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add each open line's FIFO ``queue_position`` within its SKU."""
    return with_row_number(lines, "queue_position", QUEUE_ORDER, ["sku_key"], max_rows)


def on_order_units(book: OrderBook) -> DataFrame:
    """Sum the outstanding units on open orders per SKU. Over-received lines reduce the total."""
    lines = with_sku_key(get_lines_of_open_orders(book))
    return lines.groupBy("sku_key").agg(expr("sum(ordered - received) as on_order"))


def get_pending_lines(book: OrderBook, order_ids: DataFrame | None = None) -> DataFrame:
    """Return receiving sheet lines for open orders, optionally filtered to ``order_ids``.

    ``proposed`` is each line's outstanding quantity.
    """
    output_columns = ["sku", "product_name", "ordered", "received"]
    lines = get_lines_of_open_orders(book).select(
        "line_id", "order_id", *output_columns
    )
    if order_ids is not None:
        lines = skew_aware_join(lines, order_ids.distinct(), "order_id", "left_semi")
    max_rows = count_rows_to_slice(book.lines, "order_id")
    numbered = with_row_number(
        lines, "position", ["sku", "line_id"], ["order_id"], max_rows
    )
    return numbered.selectExpr(
        "line_id",
        "order_id",
        "int(position) as position",
        *output_columns,
        "ordered - received as proposed"
    )


def receiving_variances(
    book: OrderBook, counts: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Compare outstanding (``expected``) and ``counted`` units per selected open order and SKU."""
    open_orders = (
        get_latest_order_headers(book.orders).filter(is_open()).select("order_id")
    )
    selected_orders = open_orders.join(order_ids, "order_id", "left_semi")
    outstanding_sql = (
        "greatest(ifnull(ordered, 0) - ifnull(received, 0), 0) as outstanding"
    )
    combined = stack(
        [book.lines.selectExpr("order_id", "sku", outstanding_sql), counts]
    )
    totals = (
        skew_aware_join(
            with_sku_key(combined), selected_orders, "order_id", "left_semi"
        )
        .groupBy("order_id", "sku_key")
        .agg(
            F.sum("outstanding").alias("outstanding"),
            F.sum("quantity").alias("quantity"),
        )
    )
    return totals.selectExpr(
        "order_id",
        "sku_key as sku",
        "ifnull(outstanding, 0) as expected",
        "ifnull(quantity, 0) as counted",
        "counted - expected as variance",
        """case when outstanding is null then 'unordered'
            when variance = 0 then 'match'
            when quantity is null then 'uncounted'
            when variance < 0 then 'short'
            else 'over' end as finding""",
    )


def calculate_order_fill(lines: DataFrame) -> DataFrame:
    """Sum ordered and received units per order, and check them against the fill threshold."""
    totals = (
        lines.filter("order_id is not null")
        .groupBy("order_id")
        .agg(
            total("ordered").alias("ordered_units"),
            total("received").alias("received_units"),
        )
    )
    return totals.withColumns(
        {
            "fill_rate": try_divide("received_units", "ordered_units"),
            "filled": is_filled("received_units", "ordered_units"),
        }
    )


def summarize_orders(book: OrderBook) -> DataFrame:
    """Return every order with its line totals, numbered by supplier and then newest first."""
    totals = book.lines.groupBy("order_id").agg(
        count("sku").alias("skus"),
        F.sum("ordered").alias("ordered_units"),
        F.sum("received").alias("received_units"),
    )
    headers = get_latest_order_headers(book.orders).drop("row_id", "notes")
    summary = headers.join(totals, "order_id", "left").fillna(0, ["skus"])
    order_by = ["supplier", desc_nulls_last("order_date"), "order_id"]
    numbered = with_row_number(
        summary, "position", order_by, max_rows=book.orders.count()
    )
    return numbered.select("position", *summary.columns)


def line_states(book: OrderBook) -> DataFrame:
    """Return each line's quantities and order state. The state is null if the header is missing."""
    states = get_latest_order_headers(book.orders).select("order_id", "state")
    return skew_aware_join(book.lines, states, "order_id").select(
        "line_id", "order_id", "sku", "ordered", "received", "state"
    )

"""Bulk updates to the order book. Each takes the book and commands, and returns the updated book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    expr,
    ifnull,
    lit,
    max_by,
    when,
)

from sparestock.config import IN_TRANSIT, PARTLY_RECEIVED, RECEIVED
from sparestock.functions.numbers import checksum, null_to_zero
from sparestock.functions.text import text_key
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.orders import (
    OrderBook,
    is_filled,
    is_open,
    calculate_order_fill,
    get_latest_order_headers,
)
from sparestock.operators.skew import (
    skew_aware_join,
    count_rows_to_slice,
    with_running_totals,
)
from sparestock.sources.scratch import materialize
from sparestock.sources.tables import create_empty_df

OUTCOME_SCHEMA = "order_id string, new_state string, top_up boolean, remove boolean"


def apply_outcomes(book: OrderBook, outcomes: DataFrame) -> OrderBook:
    """Update both tables from one outcome per order, with any subset of ``OUTCOME_SCHEMA`` columns.

    ``new_state`` sets the order's state, ``top_up`` marks all its lines as fully received, and
    ``remove`` deletes it.
    """
    outcomes = materialize(
        stack([create_empty_df(outcomes.sparkSession, OUTCOME_SCHEMA), outcomes])
    )

    def update_table(table: DataFrame, column: str, value_sql: str) -> DataFrame:
        retained_rows = table.join(outcomes, "order_id", "left").filter(
            "remove is not true"
        )
        return retained_rows.withColumn(column, expr(value_sql)).select(table.columns)

    return OrderBook(
        update_table(book.orders, "state", "ifnull(new_state, state)"),
        update_table(book.lines, "received", "if(top_up, ordered, received)"),
    )


def filter_state_commands(commands: DataFrame) -> DataFrame:
    """Return the commands that mark an order as received or revert it to in transit."""
    return commands.filter("action = 'set_state' and order_id is not null").filter(
        col("new_state").isin(RECEIVED, IN_TRANSIT)
    )


def set_order_status(book: OrderBook, commands: DataFrame) -> OrderBook:
    """Set each order's state from its latest state command.

    Any 'received' command marks the lines as fully received, even if it is later reverted.
    """
    outcomes = (
        filter_state_commands(commands)
        .groupBy("order_id")
        .agg(
            max_by("new_state", "command_id").alias("new_state"),
            bool_or(col("new_state") == RECEIVED).alias("top_up"),
        )
    )
    return apply_outcomes(
        book,
        outcomes.join(get_latest_order_headers(book.orders), "order_id", "left_semi"),
    )


def delete_orders(book: OrderBook, commands: DataFrame) -> OrderBook:
    """Remove all header rows and lines of orders that have a 'delete' command."""
    ids_to_delete = commands.filter("action = 'delete'").select("order_id").distinct()
    return OrderBook(
        *(
            skew_aware_join(table, ids_to_delete, "order_id", "left_anti").select(
                table.columns
            )
            for table in book
        )
    )


def summarize_remaining_orders(book: OrderBook) -> DataFrame:
    """Count header rows, lines and ordered units for every order id in either table."""
    rows = stack([book.orders.select("order_id", "row_id"), book.lines])
    return (
        rows.filter("order_id is not null")
        .groupBy("order_id")
        .agg(
            count("row_id").alias("header_rows"),
            count("line_id").alias("line_rows"),
            null_to_zero(F.sum("ordered")).alias("ordered_units"),
        )
    )


def get_receipt_commands(book: OrderBook, commands: DataFrame) -> DataFrame:
    """Return the 'receive' commands that match a line by order and SKU.

    The quantity applies to every matching line, so ``gain`` is the quantity times the line count.
    """
    join_keys = ["order_id", "sku_key"]
    line_counts = (
        with_sku_key(book.lines).groupBy(join_keys).agg(count("*").alias("lines"))
    )
    receipts = with_sku_key(commands.filter("action = 'receive' and quantity >= 0"))
    return skew_aware_join(receipts, line_counts, join_keys, "inner").selectExpr(
        *join_keys, "command_id", "quantity", "quantity * lines as gain"
    )


def add_receipts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add receipt quantities, uncapped, to the lines with the same order and SKU."""
    join_keys = ["order_id", "sku_key"]
    receipt_totals = receipts.groupBy(join_keys).agg(F.sum("quantity").alias("counted"))
    joined = skew_aware_join(
        lines.withColumn("sku_key", text_key("sku")), receipt_totals, join_keys
    )
    received = ifnull(null_to_zero("received") + col("counted"), "received")
    return joined.withColumn("received", received).select(lines.columns)


def apply_manual_receipts(book: OrderBook, commands: DataFrame) -> OrderBook:
    """Add counted quantities to open orders, then check each affected order's fill threshold once.

    The commands must be deduplicated. Unlike detected receipts, manual receipts never top up a
    line to its ordered quantity.
    """
    open_orders = (
        get_latest_order_headers(book.orders).filter(is_open()).select("order_id")
    )
    valid_receipts = materialize(
        skew_aware_join(
            get_receipt_commands(book, commands), open_orders, "order_id", "left_semi"
        )
    )
    receipt_totals = valid_receipts.groupBy("order_id").agg(F.sum("gain").alias("gain"))
    filled = is_filled(expr("received_units + gain"), "ordered_units")
    outcomes = receipt_totals.join(calculate_order_fill(book.lines), "order_id").select(
        "order_id", when(filled, RECEIVED).otherwise(PARTLY_RECEIVED).alias("new_state")
    )
    return OrderBook(
        _with_states(book.orders, outcomes), add_receipts(book.lines, valid_receipts)
    )


def replay_commands(book: OrderBook, commands: DataFrame) -> OrderBook:
    """Apply mixed, already deduplicated commands as if run sequentially by ``command_id``.

    The result is computed without iterating over an order's commands, so a heavily skewed order
    does not end up in a single task. A deletion is final regardless of its position. Marking an
    order as received overwrites its quantities, so only the commands after the last such update
    matter, and those can only add units or reopen the order.
    """
    start_states = materialize(_get_replay_start_states(book, commands))
    events = materialize(_get_effective_events(book, commands, start_states))
    last_states = events.groupBy("order_id").agg(
        expr("max_by(new_state, command_id) as state")
    )
    new_state = ifnull("state", when(col("top_up"), RECEIVED)).alias("new_state")
    outcomes = start_states.join(last_states, "order_id", "left")
    book = apply_outcomes(
        book, outcomes.select("order_id", new_state, "top_up", "remove")
    )
    return book._replace(
        lines=add_receipts(book.lines, events.filter("sku_key is not null"))
    )


def with_checksums(orders: DataFrame, book: OrderBook) -> DataFrame:
    """Add a ``checksum`` of all header rows and lines of each ``order_id``; 0 if it has none."""
    row_checksums = stack(
        table.select("order_id", checksum(*table.columns).alias("row"))
        for table in book
    )
    order_checksums = row_checksums.groupBy("order_id").agg(
        bit_xor("row").alias("checksum")
    )
    return orders.join(order_checksums, "order_id", "left").fillna(0, ["checksum"])


def _filter_reopen_commands(commands: DataFrame) -> DataFrame:
    return filter_state_commands(commands).filter(col("new_state") == IN_TRANSIT)


def _get_replay_start_states(book: OrderBook, commands: DataFrame) -> DataFrame:
    """Return each targeted order's state after its last top-up, and its next reopen command id."""
    is_top_up = (col("action") == "set_state") & (col("new_state") == RECEIVED)
    command_summary = commands.groupBy("order_id").agg(
        bool_or(col("action") == "delete").alias("remove"),
        F.max(when(is_top_up, col("command_id"))).alias("topped_up_at"),
    )
    next_reopening = (
        skew_aware_join(_filter_reopen_commands(commands), command_summary, "order_id")
        .filter("topped_up_at is null or command_id > topped_up_at")
        .groupBy("order_id")
        .agg(F.min("command_id").alias("reopened_at"))
    )
    top_up = expr("topped_up_at is not null and row_id is not null")
    return (
        command_summary.join(next_reopening, "order_id", "left")
        .join(get_latest_order_headers(book.orders), "order_id", "left")
        .join(calculate_order_fill(book.lines), "order_id", "left")
        .withColumns({"top_up": top_up, "starts_open": is_open() & ~top_up})
        .selectExpr(
            "order_id",
            "remove",
            "top_up",
            "starts_open",
            "if(row_id is null, null, reopened_at) as reopened_at",
            "ordered_units",
            "if(top_up, ordered_units, received_units) as received_units",
        )
    )


def _get_effective_events(
    book: OrderBook, commands: DataFrame, start_states: DataFrame
) -> DataFrame:
    """Return the effective receipt and reopen events after the last top-up, with their new states.

    Receipts apply from when the order is open, up to and including the one that fills it. Any
    later receipt closes the order again, so it applies only directly after a reopen event.
    """
    receipts = get_receipt_commands(book, commands).withColumn("reopens", lit(False))
    reopen_events = _filter_reopen_commands(commands).selectExpr(
        "order_id", "command_id", "0L as gain", "true as reopens"
    )
    events = stack([receipts, reopen_events]).join(start_states, "order_id")
    eligible_events = events.filter(
        "not remove and (starts_open or command_id >= reopened_at)"
    )
    increments = {"step": lit(1), "gained": col("gain")}
    max_rows = count_rows_to_slice(commands, "order_id")
    cumulative = materialize(
        with_running_totals(
            eligible_events, increments, ["command_id"], ["order_id"], max_rows
        )
    )
    steps_after_reopen = cumulative.filter("reopens").selectExpr(
        "order_id", "step + 1 as step", "true as follows_reopening"
    )
    units_after = col("received_units") + col("gained")
    was_filled = is_filled(units_after - col("gain"), "ordered_units")
    new_state = (
        when(col("reopens"), IN_TRANSIT)
        .when(is_filled(units_after, "ordered_units"), RECEIVED)
        .otherwise(PARTLY_RECEIVED)
    )
    return (
        cumulative.join(steps_after_reopen, ["order_id", "step"], "left")
        .filter(expr("reopens or follows_reopening or step = 1") | ~was_filled)
        .select(
            "order_id",
            "command_id",
            "sku_key",
            "quantity",
            new_state.alias("new_state"),
        )
    )


def _with_states(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    joined = skew_aware_join(orders, outcomes, "order_id")
    return joined.withColumn("state", ifnull("new_state", "state")).select(
        orders.columns
    )

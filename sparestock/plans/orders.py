"""Jobs that list purchase orders and apply buyer commands to them.

Handled commands are committed together with the orders they changed and skipped on later runs,
which makes every job here idempotent. A small batch rewrites only the order book partitions
affected by its commands.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import order_changes, order_creation, orders
from sparestock.operators.keys import stack, drop_sku_key
from sparestock.operators.orders import OrderBook
from sparestock.parallel import run_concurrently
from sparestock.plans.models import Models
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Change, Parts, Store
from sparestock.sources.tables import create_small_df

BOOK_TABLES = ("purchase_orders", "po_lines")
HANDLED_COMMANDS = "handled_commands"

# Partition the order book by the quarter in the order ID, since most changes affect recent orders.
ORDER_PARTITION_EXPR = (
    "if(order_id rlike '^OC-[0-9]{6}',"
    " concat(substr(order_id, 4, 4), 'q', (int(substr(order_id, 8, 2)) + 2) div 3),"
    " concat('other', pmod(hash(order_id), 8)))"
)

# A batch that affects more partitions than this triggers a full rewrite, which avoids a sort.
MAX_PARTITIONS_REWRITTEN = 6

# Replay state per order: its initial rows, its command log and a checksum of the result.
REPLAY_INPUTS = ("replayed_orders", "replayed_lines", "command_log")
REPLAYS = "order_replays"
REPLAYS_SCHEMA = "order_id string, since int, checksum bigint"


def read_order_book(store: Store, parts: Parts | None = None) -> OrderBook:
    """Read order headers and lines, optionally limited to the given partitions."""
    return OrderBook(
        *(store.read(table_name, parts=parts) for table_name in BOOK_TABLES)
    )


def write_order_book(
    change: Change, book: OrderBook, parts: Parts | None = None
) -> OrderBook:
    """Overwrite all order headers and lines, or only the given partitions, in one transaction."""
    write = partial(change.replace_parts, parts=parts) if parts else change.replace
    write_tasks = (
        partial(write, table_name, df) for table_name, df in zip(BOOK_TABLES, book)
    )
    return OrderBook(*run_concurrently(book.orders.sparkSession, *write_tasks))


def update_orders(
    store: Store,
    change: Change,
    operator: Callable[[OrderBook, DataFrame], OrderBook],
    updates: DataFrame,
) -> None:
    """Apply an operator to the order book partitions containing an ``order_id`` in ``updates``."""
    partitions = Parts.of(updates, ORDER_PARTITION_EXPR)
    if len(partitions.values) > MAX_PARTITIONS_REWRITTEN:
        write_order_book(change, operator(read_order_book(store), updates))
    elif partitions.values:
        write_order_book(
            change, operator(read_order_book(store, partitions), updates), partitions
        )


def filter_unhandled_commands(store: Store, commands: DataFrame) -> DataFrame:
    """Deduplicate commands and exclude those that have already been handled."""
    commands = commands.distinct()
    if not store.has(HANDLED_COMMANDS):
        return commands
    return commands.join(store.read(HANDLED_COMMANDS), "command_id", "left_anti")


def _consume_commands(store: Store, change: Change, action: str) -> DataFrame:
    """Return the pending commands for an action, marking them handled when the change commits."""
    commands = store.read("order_commands").filter(col("action") == action)
    return change.append(HANDLED_COMMANDS, filter_unhandled_commands(store, commands))


def create_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Create and store one order per supplier from pending picks, and return the new headers."""
    return place_orders(Store(spark, data_dir, store_dir), as_of).orders


def create_order_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Create orders from pending picks like ``create_orders``, and return one line per pick."""
    return place_orders(Store(spark, data_dir, store_dir), as_of).lines


def place_orders(store: Store, as_of: date) -> OrderBook:
    """Create and store orders for the pending picks, and return their headers and lines."""
    book = read_order_book(store)
    products = Models(store, as_of).planned_products
    with store.change("create_orders") as change:
        commands = _consume_commands(store, change, "pick")
        picks = materialize(order_creation.filter_valid_picks(commands, products))
        max_rows = picks.count()
        headers = materialize(
            order_creation.create_orders(picks, book, as_of, max_rows)
        )
        lines = order_creation.create_order_lines(picks, headers)
        new_orders = order_creation.with_next_ids(
            headers, book.orders, "row_id", "order_id", max_rows
        )
        new_lines = order_creation.with_next_ids(
            lines, book.lines, "line_id", "command_id", max_rows
        )
        run_concurrently(
            store.spark,
            lambda: change.append("purchase_orders", new_orders),
            lambda: change.append("po_lines", new_lines),
        )
    return OrderBook(headers, lines)


def set_order_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Mark orders as received or revert them to in transit, then return all order lines."""
    store = Store(spark, data_dir, store_dir)
    return orders.line_states(
        _apply_commands(store, "set_state", order_changes.set_order_status)
    )


def delete_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete orders and their lines, then return a summary of the remaining orders."""
    store = Store(spark, data_dir, store_dir)
    return order_changes.summarize_remaining_orders(
        _apply_commands(store, "delete", order_changes.delete_orders)
    )


def apply_manual_receipts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record manually counted receipt quantities, then return all order lines."""
    store = Store(spark, data_dir, store_dir)
    return orders.line_states(
        _apply_commands(store, "receive", order_changes.apply_manual_receipts)
    )


def _apply_commands(
    store: Store, action: str, operator: Callable[[OrderBook, DataFrame], OrderBook]
) -> OrderBook:
    with store.change(operator.__name__) as change:
        update_orders(store, change, operator, _consume_commands(store, change, action))
    return read_order_book(store)


def apply_in_order(store: Store, commands: DataFrame) -> None:
    """Apply new state changes, receipts and deletions in ``command_id`` order.

    A late-arriving command can change the effect of subsequent ones, so each order's commands are
    logged with its initial rows and replayed whenever a new command arrives. If another job has
    since modified that order, its logged commands are treated as final and a new log is started.
    """
    with store.change("apply_commands") as change:
        new_commands = change.append(
            HANDLED_COMMANDS,
            filter_unhandled_commands(store, commands.filter("action != 'pick'")),
        )
        affected_ids = new_commands.select("order_id").dropna().distinct()
        partitions = Parts.of(affected_ids, ORDER_PARTITION_EXPR)
        if not partitions.values:
            return
        book, replays = read_order_book(store, partitions), store.written(
            REPLAYS, REPLAYS_SCHEMA, partitions
        )
        current_checksums = order_changes.with_checksums(affected_ids, book)
        log_keys = current_checksums.join(
            replays, ["order_id", "checksum"], "left"
        ).drop("checksum")
        log_keys = materialize(log_keys.fillna(store.version.number, ["since"]))
        new_log_keys = log_keys.filter(col("since") == store.version.number)

        def append_and_read_log(
            table_name: str, df: DataFrame, append_keys: DataFrame
        ) -> DataFrame:
            appended = change.append(
                table_name, df.join(append_keys, "order_id"), ORDER_PARTITION_EXPR
            )
            entries = (
                stack([appended, store.read(table_name, parts=partitions)])
                if store.has(table_name)
                else appended
            )
            return entries.join(log_keys, ["order_id", "since"], "left_semi").select(
                df.columns
            )

        inputs = zip(
            REPLAY_INPUTS, (*book, new_commands), (new_log_keys, new_log_keys, log_keys)
        )
        *initial_state, command_log = run_concurrently(
            store.spark, *(partial(append_and_read_log, *args) for args in inputs)
        )
        replayed = order_changes.replay_commands(OrderBook(*initial_state), command_log)
        book = OrderBook(
            *(
                _replace_order_rows(old_df, log_keys, new_df)
                for old_df, new_df in zip(book, replayed)
            )
        )
        updated_checksums = order_changes.with_checksums(
            log_keys, write_order_book(change, book, partitions)
        )
        change.replace_parts(
            REPLAYS,
            _replace_order_rows(replays, log_keys, updated_checksums),
            partitions,
        )


def _replace_order_rows(
    target: DataFrame, order_ids: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return ``target`` with all rows for the given order IDs replaced by ``new_rows``."""
    return stack([target.join(order_ids, "order_id", "left_anti"), new_rows]).select(
        target.columns
    )


def order_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize each order's lines and units ordered and received, by supplier, newest first."""
    return orders.summarize_orders(read_order_book(Store(spark, data_dir, store_dir)))


def on_order_units(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the outstanding units per SKU on open orders."""
    book = read_order_book(Store(spark, data_dir, store_dir))
    return drop_sku_key(orders.on_order_units(book))


def order_fill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each order's fill rate and whether it meets the threshold for closing the order."""
    return orders.calculate_order_fill(
        Store(spark, data_dir, store_dir).read("po_lines")
    )


def pending_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    order_ids: list | None = None,
) -> DataFrame:
    """Return receiving sheets with suggested quantities for ``order_ids`` or all open orders."""
    book = read_order_book(Store(spark, data_dir, store_dir))
    return orders.get_pending_lines(book, _build_order_ids_df(spark, order_ids))


def receiving_variances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    order_ids: list | None = None,
) -> DataFrame:
    """Report shortages, overages and unordered items in manual counts without recording receipts.

    ``order_ids`` defaults to all orders referenced by a count. The receiving sheets for the
    selected orders are written to the ``receiving_sheets`` table.
    """
    store = Store(spark, data_dir, store_dir)
    is_valid_count = "action = 'receive' and sku is not null and quantity >= 0"
    book = read_order_book(store)
    counts = store.read("order_commands").filter(is_valid_count).distinct()
    counted_ids = counts.select("order_id").distinct()
    selected_ids = (
        counted_ids if order_ids is None else _build_order_ids_df(spark, order_ids)
    )
    with store.change("receiving_variances") as change:
        change.replace("receiving_sheets", orders.get_pending_lines(book, selected_ids))
    return orders.receiving_variances(book, counts, selected_ids)


def _build_order_ids_df(
    spark: SparkSession, order_ids: list | str | None
) -> DataFrame | None:
    if order_ids is None:
        return None
    order_ids = [order_ids] if isinstance(order_ids, str) else order_ids
    return create_small_df(spark, zip(order_ids), "order_id string")


def open_order_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return open order lines, queued per SKU in receipt allocation order."""
    book = read_order_book(Store(spark, data_dir, store_dir))
    return drop_sku_key(orders.build_open_line_queue(book))

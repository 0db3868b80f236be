"""Tests for creating purchase orders and applying buyer commands."""

from random import Random

import pytest

from sparestock.config import IN_TRANSIT, PARTLY_RECEIVED, RECEIVED
from sparestock.operators import order_changes
from sparestock.operators.orders import line_states, get_pending_lines
from sparestock.plans import orders
from sparestock.sources.store import Store
from sparestock.sources.tables import create_small_df
from tests.by_hand import OrderBook
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import (
    order_command,
    day,
    append_source_file,
    line,
    order,
    product,
    terms,
)


@pytest.fixture
def picks(tables):
    """Picks for three suppliers sharing an order ID prefix, with two suffixes already in use."""
    suppliers = {
        "A": "Frío & Ñandú S.A. 2000",
        "B": "Frío Ñandú SRL",
        "C'": "frío ñandú sur",
    }
    id_prefix = "OC-20260715-FRÍOÑANDÚS"
    return tables(
        products=[
            product(
                sku, supplier=name, supplier_id=sku, product_name="d'" * 90, cost=12.1
            )
            for sku, name in suppliers.items()
        ],
        supplier_terms=[terms("A", 0, 5), terms("B", 40, 5)],
        purchase_orders=[order(f"{id_prefix}-2")],
        po_lines=[line(f"{id_prefix}-4", "A", 1)],
        order_commands=[
            *[order_command("pick", sku=" a", quantity=3)] * 2,
            *(
                order_command("pick", sku=sku, quantity=4)
                for sku in [*suppliers, "UNKNOWN"]
            ),
            order_command("pick", sku="B", quantity=0),
        ],
    )


def test_creates_one_order_per_supplier_with_unique_id(spark, picks):
    assert collect_sorted_rows(
        orders.create_orders(spark, picks), "order_id", "eta", "total_units"
    ) == [
        ("OC-20260715-FRÍOÑANDÚS", day(15), 7),
        ("OC-20260715-FRÍOÑANDÚS-3", day(40), 4),
        ("OC-20260715-FRÍOÑANDÚS-5", day(15), 4),
    ]


def test_order_lines_strip_apostrophes_before_truncation(spark, picks):
    lines = orders.create_order_lines(spark, picks)
    expected = [(sku, "d" * 80, 10.0) for sku in "AABC"]
    assert collect_sorted_rows(lines, "sku", "product_name", "net_cost") == expected


def test_incremental_run_creates_orders_only_for_new_picks(spark, picks, store_dir):
    orders.create_orders(spark, picks, store_dir)
    append_source_file(
        picks, "order_commands", [order_command("pick", sku="A", quantity=1)]
    )
    new_orders = orders.create_orders(spark, picks, store_dir)
    assert collect_sorted_rows(new_orders, "order_id", "total_units") == [
        ("OC-20260715-FRÍOÑANDÚS-6", 1)
    ]
    book = orders.read_order_book(Store(spark, picks, store_dir))
    assert (
        len(set(collect_sorted_rows(book.orders, "row_id"))) == book.orders.count() == 5
    )
    assert (
        len(set(collect_sorted_rows(book.lines, "line_id"))) == book.lines.count() == 6
    )


def test_manual_receipts_record_exact_quantities_idempotently(spark, tables, store_dir):
    quantities = {"a": 95, "b": 94, "c": 120, "d": 0}
    data_dir = tables(
        purchase_orders=[*map(order, quantities), order("e", RECEIVED)],
        po_lines=[line(order_id, "A", 100) for order_id in "abcde"],
        order_commands=[
            order_command("receive", order_id, "a", quantities.get(order_id, 5))
            for order_id in "abcde"
        ],
    )
    for _ in range(2):
        lines = orders.apply_manual_receipts(spark, data_dir, store_dir)
        assert collect_sorted_rows(lines, "order_id", "received", "state") == [
            ("a", 95, RECEIVED),
            ("b", 94, PARTLY_RECEIVED),
            ("c", 120, RECEIVED),
            ("d", 0, PARTLY_RECEIVED),
            ("e", 0, RECEIVED),
        ]


def test_reverting_order_state_keeps_autofilled_received_quantity(
    spark, tables, store_dir
):
    changes = [("a", RECEIVED), ("a", IN_TRANSIT), ("without lines", RECEIVED)]
    data_dir = tables(
        purchase_orders=[order("a"), order("without lines")],
        po_lines=[line("a", "A", 10, 3)],
        order_commands=[
            order_command("set_state", order_id, new_state=state)
            for order_id, state in changes
        ],
    )
    lines = orders.set_order_status(spark, data_dir, store_dir)
    assert collect_sorted_rows(lines, "received", "state") == [(10, IN_TRANSIT)]
    summary = orders.order_summary(spark, data_dir, store_dir)
    assert collect_sorted_rows(summary, "order_id", "state") == changes[1:]


@pytest.mark.parametrize("job", [orders.create_orders, orders.delete_orders])
def test_headers_and_lines_are_committed_atomically(
    spark, messy, store_dir, stop_before_writing, job
):
    stop_before_writing("po_lines")
    with pytest.raises(OSError):
        job(spark, messy, store_dir)
    assert Store(spark, messy, store_dir).version.tables == {}
    assert collect_sorted_rows(job(spark, messy, store_dir)) == collect_sorted_rows(
        job(spark, messy)
    )


def test_pending_lines_are_filtered_by_order_id(spark, tables):
    data_dir = tables(
        purchase_orders=[order("a"), order("b")],
        po_lines=[line("a", "Z", 5, 7), line("a", "A", 5, 1), line("b", "A", 1)],
    )
    book = orders.read_order_book(Store(spark, data_dir))
    pending_lines = get_pending_lines(
        book, create_small_df(spark, [("a",), ("a",)], "order_id string")
    )
    assert collect_sorted_rows(pending_lines, "position", "sku", "proposed") == [
        (1, "A", 4),
        (2, "Z", -2),
    ]


def test_mixed_command_replay_matches_sequential_execution(
    spark, tables, as_on_a_cluster
):
    rng = Random(7)
    order_ids = [str(n) for n in range(150)]
    states = [IN_TRANSIT, IN_TRANSIT, PARTLY_RECEIVED, RECEIVED]
    units = [None, 0, 1, 4, 10]
    rows_by_table = {
        "purchase_orders": [
            order(order_id, rng.choice(states)) for order_id in order_ids[5:]
        ],
        "po_lines": [
            line(*map(rng.choice, [order_ids, "AaB", units, units[:3]]))
            for _ in range(400)
        ],
        "order_commands": [
            order_command(
                rng.choices(["receive", "set_state", "delete"], [120, 60, 1])[0],
                rng.choice(order_ids),
                rng.choice("AB"),
                rng.choice(units),
                new_state=rng.choice(states),
            )
            for _ in range(1500)
        ],
    }
    store = Store(spark, tables(**rows_by_table))
    expected = OrderBook(rows_by_table)
    expected.apply_commands()
    commands = store.read("order_commands")
    book = order_changes.replay_commands(orders.read_order_book(store), commands)
    assert_same_rows(collect_sorted_rows(line_states(book)), expected.line_states())

"""Tests for goods receipt detection, using synthetic suppliers and invoices."""

import os

import pytest

from sparestock.config import IN_TRANSIT, PARTLY_RECEIVED, RECEIVED
from sparestock.plans import receipts
from sparestock.sources.exports import read_latest_invoices
from sparestock.sources.store import Store
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql_statement
from tests.tables import credit_note, day, invoice, line, order, stock

HEADER = "invoice_number,supplier,doc_type,warehouse,category\n"


def make_arrival_snapshots(**units):
    """Build two consecutive snapshots in which each SKU's stock increases by the given units."""
    return [
        stock("OTHER", 1, day(-1)),
        stock("OTHER", 1),
        *map(stock, units, units.values()),
    ]


@pytest.fixture
def two_orders(tables):
    """Dataset factory with two open orders: Acme (older, 10 of A) and Bolt (10 of A, 6 of B)."""
    return lambda **extra_tables: tables(
        purchase_orders=[
            order("bolt", supplier="Bolt"),
            order("acme", order_date=day(-40)),
        ],
        po_lines=[line("bolt", "A", 10), line("bolt", "B", 6), line("acme", "a", 10)],
        **extra_tables,
    )


@pytest.mark.parametrize(
    ("increase", "invoices", "expected"),
    [
        (15, [], [("acme", "A", 10), ("bolt", "A", 5)]),
        (15, [invoice("1", " BOLT")], [("bolt", "A", 10)]),
        (0, [invoice("1", " BOLT")], [("bolt", "A", 10), ("bolt", "B", 6)]),
        (0, [], []),
    ],
    ids=["stock", "both", "invoice", "neither"],
)
def test_each_signal_type_filters_order_lines(
    spark, two_orders, increase, invoices, expected
):
    data_dir = two_orders(
        stock_snapshots=make_arrival_snapshots(A=increase), invoice_exports=invoices
    )
    allocations = receipts.reconcile_receipts(spark, data_dir)
    assert (
        collect_sorted_rows(allocations, "order_id", "sku", "received_after")
        == expected
    )
    for job in (receipts.receipt_signals, receipts.reconcile_receipts_each):
        assert_same_table(
            job(spark, data_dir), run_sql_statement(data_dir, job.__name__)
        )


def test_warehouse_transfer_counts_as_receipt_only_under_lenient_rules(
    spark, two_orders
):
    transfer_snapshots = [
        stock("A", 10, day(-1)),
        stock("A", 10, day(-1), 12),
        stock("A", 20),
    ]
    data_dir = two_orders(stock_snapshots=transfer_snapshots)
    assert receipts.net_stock_increases(spark, data_dir).isEmpty()
    allocations = receipts.reconcile_receipts_each(spark, data_dir)
    assert collect_sorted_rows(allocations, "arrived", "received_after") == [
        (20, 10),
        (20, 10),
    ]


def test_net_stock_increases_exclude_previous_day_returns(spark, tables):
    returns = [*map(credit_note, "aBA", [day(-1), day(-1), day()], [5, 3, 9])]
    data_dir = tables(
        stock_snapshots=make_arrival_snapshots(A=20, B=3), raw_returns=returns
    )
    increases = receipts.net_stock_increases(spark, data_dir)
    assert collect_sorted_rows(increases, "sku", "net_increase") == [("A", 15)]


def test_auto_close_requires_95_percent_received_and_a_new_receipt(spark, tables):
    data_dir = tables(
        stock_snapshots=make_arrival_snapshots(A=95, B=94.9),
        purchase_orders=[order(order_id, PARTLY_RECEIVED) for order_id in "abc"],
        po_lines=[line("a", "A", 100), line("b", "B", 100), line("c", "C", 100, 99)],
    )
    lines = receipts.auto_close_orders(spark, data_dir)
    assert collect_sorted_rows(lines, "order_id", "received", "state") == [
        ("a", 100, RECEIVED),
        ("b", 94, IN_TRANSIT),
        ("c", 99, PARTLY_RECEIVED),
    ]


def test_signals_are_processed_exactly_once(
    spark, two_orders, store_dir, stop_before_writing
):
    data_dir = two_orders(
        stock_snapshots=make_arrival_snapshots(A=4), invoice_exports=[invoice("d'1")]
    )
    stop_before_writing("invoice_ledger")
    with pytest.raises(OSError):
        receipts.reconcile_receipts(spark, data_dir, store_dir)
    assert Store(spark, data_dir, store_dir).version.tables == {}

    # Simulate a restart, a rerun, and the next day's run without a new snapshot.
    for as_of in (day(), day(), day(1)):
        lines = receipts.auto_close_orders(spark, data_dir, store_dir, as_of)
        assert collect_sorted_rows(
            lines.filter("received > 0"), "order_id", "received"
        ) == [("acme", 4)]
    ledger = Store(spark, data_dir, store_dir).read("invoice_ledger")
    assert collect_sorted_rows(ledger) == [("d'1", "Acme", day(), "july.csv", "acme")]


@pytest.mark.parametrize(
    "job", [receipts.reconcile_receipts, receipts.reconcile_receipts_each]
)
@pytest.mark.parametrize("invoices", [[], [invoice("1")]])
def test_missing_daily_snapshot_produces_no_false_receipts(
    spark, two_orders, store_dir, job, invoices
):
    data_dir = two_orders(
        stock_snapshots=make_arrival_snapshots(UNRELATED=5), invoice_exports=invoices
    )
    for as_of in (day(), day(1)):
        assert receipts.receipt_signals(spark, data_dir, store_dir, as_of).isEmpty()
        assert job(spark, data_dir, store_dir, as_of).isEmpty()


def test_ledger_note_is_truncated_to_max_length(spark, tables):
    order_ids = [f"{n:03d}" for n in range(300)]
    data_dir = tables(
        stock_snapshots=make_arrival_snapshots(A=300),
        invoice_exports=[invoice("1")],
        purchase_orders=[*map(order, order_ids)],
        po_lines=[line(order_id, "A", 1) for order_id in reversed(order_ids)],
    )
    ledger_rows = receipts.record_invoices(spark, data_dir)
    assert collect_sorted_rows(ledger_rows, "orders_note") == [
        (", ".join(order_ids)[:200],)
    ]


def test_reads_latest_csv_export_and_treats_missing_ledger_as_empty(spark, tmp_path):
    contents = {
        "z.csv": HEADER + "1,Old,FCA,CENTRO,\n",
        "july [2].csv": HEADER + '2,"Bolt, ""B""",FCA,norte,\n3,Rent,FCA,NORTE," "\n',
        "notes.txt": "not an export",
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    new_invoices = receipts.unprocessed_invoices(
        spark, str(tmp_path), exports_dir=str(tmp_path)
    )
    assert collect_sorted_rows(new_invoices) == [("2", 'Bolt, "B"', "july [2].csv", 1)]


def test_reconciliation_falls_back_to_stock_when_exports_are_missing(
    spark, two_orders, tmp_path
):
    data_dir = two_orders(
        stock_snapshots=make_arrival_snapshots(A=3),
        invoice_exports=[invoice("1", "Bolt")],
    )
    allocations = receipts.reconcile_receipts(
        spark, data_dir, exports_dir=str(tmp_path / "nothing")
    )
    assert collect_sorted_rows(allocations, "order_id") == [("acme",)]


def test_malformed_export_raises_error(spark, tmp_path):
    (tmp_path / "cut.csv").write_text(HEADER + "1,Acme\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_latest_invoices(spark, str(tmp_path)).collect()

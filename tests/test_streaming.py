"""Streams give the same result however they are batched, stopped and replayed."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from sparestock.config import IN_TRANSIT, PARTLY_RECEIVED, RECEIVED
from sparestock.plans.ingest import (
    WAITING,
    ingest_sales,
    merge_voucher_revisions,
    sync_stock,
)
from sparestock.plans.orders import create_orders
from sparestock.plans.receipts import CREDITS_TABLE, reconcile_receipts
from sparestock.sources.store import Store
from sparestock.streaming import demand, ingest, orders, receipts, stock
from sparestock.streaming.runner import Pace
from sparestock.streaming.snapshots import LATE_ROWS_TABLE
from tests.by_hand import OrderBook
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql_statement
from tests.messy import generate_messy_tables
from tests.tables import (
    order_command,
    day,
    append_source_file,
    line,
    listing,
    order,
    product,
    read_rows,
    sale,
    stock_page,
    voucher_detail,
    voucher_page,
)
from tests.tables import stock as stock_row

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
ROWS = generate_messy_tables(seed=2)


def in_order(rows):
    third = len(rows) // 3
    return [rows[:third], rows[third:-third], rows[-third:]]


def shuffled(rows):
    return in_order(Random(3).sample(rows, len(rows)))


def by_date(rows):
    spans = [(-99, -16), (-15, -3), (-2, 99)]
    return [
        [row for row in rows if day(a) <= row["snapshot_date"] <= day(b)]
        for a, b in spans
    ]


@pytest.fixture
def rough_run(spark, tables, tmp_path, store_dir, stop_before_writing):
    """Run a stream over three files, with every mishap that it promises to survive."""

    def run(job, source, files, fragile_table):
        data_dir = tables(**{**ROWS, source: files[0]})
        job(spark, data_dir, store_dir)

        # Spark forgets that it finished the first batch, as if it had stopped just before.
        for commit in (
            tmp_path / "store" / "streams" / job.__name__ / "commits"
        ).iterdir():
            commit.unlink()
        job(spark, data_dir, store_dir)

        append_source_file(data_dir, source, files[1], days_old=30)
        stop_before_writing(fragile_table)
        with pytest.raises(
            (StreamingQueryException, OSError), match="the job was stopped"
        ):
            job(spark, data_dir, store_dir)

        append_source_file(data_dir, source, files[2] + files[1] + files[2])
        return collect_sorted_rows(job(spark, data_dir, store_dir, ONE_FILE_PER_BATCH))

    return run


@pytest.mark.parametrize(
    ("job", "source", "cut", "fragile_table"),
    [
        (ingest.incremental_ingest, "erp_responses", in_order, WAITING),
        (
            stock.stream_last_known_stock,
            "erp_responses",
            shuffled,
            stock.LAST_KNOWN_TABLE,
        ),
        (stock.stream_stock_alerts, "stock_snapshots", by_date, stock.ALERTS_TABLE),
        (demand.stream_weekly_demand, "raw_sales", shuffled, demand.WEEKLY),
    ],
)
def test_a_rough_run_ends_like_a_single_batch(
    rough_run, tables, job, source, cut, fragile_table
):
    expected = collect_sorted_rows(run_sql_statement(tables(**ROWS), job.__name__))
    assert_same_rows(rough_run(job, source, cut(ROWS[source]), fragile_table), expected)


def test_a_missing_landing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        demand.stream_weekly_demand(spark, str(tmp_path))


def test_commands_apply_in_the_order_of_their_ids_however_they_land(rough_run):
    expected = OrderBook(ROWS)
    expected.apply_commands()
    files = shuffled(ROWS["order_commands"])
    lines = rough_run(orders.stream_order_commands, "order_commands", files, "po_lines")
    assert_same_rows(lines, expected.line_states())


def test_the_command_stream_builds_on_what_other_jobs_stored_meanwhile(
    spark, tables, store_dir
):
    data_dir = tables(
        products=[product("B")],
        purchase_orders=[order("a")],
        po_lines=[line("a", "A", 10)],
        order_commands=[
            order_command("receive", "a", "A", 1),
            order_command("pick", sku="B", quantity=8),
        ],
    )
    orders.stream_order_commands(spark, data_dir, store_dir)
    create_orders(spark, data_dir, store_dir)
    append_source_file(
        data_dir,
        "order_commands",
        [order_command("receive", "OC-20260715-ACME", "B", 2)],
    )
    lines = orders.stream_order_commands(spark, data_dir, store_dir)
    expected = [("A", 1, PARTLY_RECEIVED), ("B", 2, PARTLY_RECEIVED)]
    assert collect_sorted_rows(lines, "sku", "received", "state") == expected


def get_new_partition_dirs(store, table, since):
    """The folders that a table has gained since a version, by the part that each holds."""
    before = store.history()[since - 1].tables[table].folders
    store.refresh()
    folders = set(store.version.tables[table].folders) - set(before)
    return sorted(folder.rpartition("=")[2] for folder in folders)


def test_a_late_command_keeps_its_place_after_other_orders_changed(
    spark, tables, store_dir
):
    old = "OC-20240105-ACME"
    recent = "OC-20260601-ACME"
    first, second = (
        order_command("set_state", recent, new_state=new)
        for new in (RECEIVED, IN_TRANSIT)
    )
    data_dir = tables(
        products=[product("B")],
        stock_snapshots=[stock_row("C", 1, day(-1)), stock_row("C", 4)],
        purchase_orders=[order(old), order(recent)],
        po_lines=[line(recent, "A", 10), line(old, "C", 10)],
        order_commands=[
            second,
            order_command("pick", None, "B", 8),
            order_command("receive", old, "C", 1),
        ],
    )
    orders.stream_order_commands(spark, data_dir, store_dir)
    create_orders(spark, data_dir, store_dir)
    reconcile_receipts(spark, data_dir, store_dir)
    store = Store(spark, data_dir, store_dir)

    append_source_file(data_dir, "order_commands", [first])
    orders.stream_order_commands(spark, data_dir, store_dir)
    assert get_new_partition_dirs(store, "po_lines", store.version.number) == ["2026q2"]

    append_source_file(
        data_dir, "order_commands", [order_command("receive", old, "C", 2)]
    )
    lines = orders.stream_order_commands(spark, data_dir, store_dir)
    expected = [("A", 10, IN_TRANSIT), ("B", 0, IN_TRANSIT), ("C", 6, PARTLY_RECEIVED)]
    assert collect_sorted_rows(lines, "sku", "received", "state") == expected


def test_one_new_line_rewrites_one_week_and_one_page_one_bucket(
    spark, tables, store_dir
):
    data_dir = tables(
        raw_sales=[sale("A", day(-age), 1) for age in range(30)],
        erp_responses=[stock_page(11, *((code, 1, 0, 1) for code in "ABCDEFGH"))],
    )
    jobs = demand.stream_weekly_demand, stock.stream_last_known_stock
    for job in jobs:
        job(spark, data_dir, store_dir)
    store = Store(spark, data_dir, store_dir)
    before = store.version.number
    append_source_file(data_dir, "raw_sales", [sale("A", day(-8), 1)])
    append_source_file(data_dir, "erp_responses", [stock_page(11, ("A2", 1, 0, 1))])
    assert [job(spark, data_dir, store_dir).count() for job in jobs] == [5, 9]
    assert get_new_partition_dirs(store, demand.WEEKLY, before) == ["2026-07-06"]
    assert len(get_new_partition_dirs(store, stock.LAST_KNOWN_TABLE, before)) == 1


@pytest.fixture
def steady_stock(tables):
    """B sells and is on order, and yesterday's snapshot has begun to land with A's row."""
    return tables(
        raw_sales=[sale("B", day(-5), 1)],
        purchase_orders=[order("b")],
        po_lines=[line("b", "B", 10)],
        stock_snapshots=[stock_row("A", 1, day(-1))],
    )


def test_snapshots_in_several_files_are_judged_whole(spark, steady_stock, monkeypatch):
    append_source_file(steady_stock, "stock_snapshots", [stock_row("B", 100, day(-1))])
    append_source_file(
        steady_stock, "stock_snapshots", [stock_row("A", 1)], days_old=30
    )
    append_source_file(steady_stock, "stock_snapshots", [stock_row("B", 100)])
    append_source_file(steady_stock, "stock_snapshots", [stock_row("B", 3, day(1))])
    read, tables_read = Store.read, []
    monkeypatch.setattr(
        Store, "read", lambda *a, **k: tables_read.append(a[1]) or read(*a, **k)
    )

    alerts = stock.stream_stock_alerts(spark, steady_stock, pace=ONE_FILE_PER_BATCH)
    assert collect_sorted_rows(alerts, "snapshot_date", "stock_before", "stock") == [
        (day(1), 100, 3)
    ]
    assert tables_read.count("raw_sales") == 1
    lines = receipts.incremental_receipts(spark, steady_stock, pace=ONE_FILE_PER_BATCH)
    assert collect_sorted_rows(lines, "received", "state") == [(0, IN_TRANSIT)]


def test_rows_of_a_judged_date_are_reported_and_fake_no_delivery(
    spark, steady_stock, store_dir
):
    receipts.incremental_receipts(spark, steady_stock, store_dir)
    both_days = [stock_row(sku, 1, day(offset)) for sku in "AB" for offset in (-1, 0)]
    append_source_file(steady_stock, "stock_snapshots", both_days)
    lines = receipts.incremental_receipts(spark, steady_stock, store_dir)
    assert collect_sorted_rows(lines, "received") == [(0,)]
    late = Store(spark, steady_stock, store_dir).read(LATE_ROWS_TABLE)
    assert collect_sorted_rows(late, "snapshot_date", "sku") == [(day(-1), "B")]


def test_what_the_loads_store_reaches_the_streams(spark, steady_stock, store_dir):
    voucher = [voucher_page(listing(0)), voucher_detail(0, ("C", 2))]
    append_source_file(
        steady_stock, "erp_responses", [*voucher, stock_page(11, ("B", 10, 0, 10))]
    )
    append_source_file(steady_stock, "stock_snapshots", [stock_row("C", 500, day(-1))])
    sync_stock(spark, steady_stock, store_dir)
    ingest_sales(spark, steady_stock, store_dir)
    for _ in range(2):
        lines = receipts.incremental_receipts(spark, steady_stock, store_dir)
        assert collect_sorted_rows(lines, "received", "last_credit_on") == [
            (10, day(1))
        ]
        weeks = demand.stream_weekly_demand(spark, steady_stock, store_dir)
        assert collect_sorted_rows(weeks, "sku", "units") == [("B", 1), ("C", 2)]
        assert collect_sorted_rows(
            stock.stream_stock_alerts(spark, steady_stock, store_dir), "sku"
        ) == [("C",)]


def test_weekly_demand_follows_voided_and_edited_vouchers(
    spark, tables, store_dir, tmp_path
):
    sales = [
        sale("VOIDED", day(-14), 1, voucher_id=1),
        sale("EDITED", day(-7), 2, voucher_id=2),
        sale("KEPT", day(-7), 3, voucher_id=2, account="other"),
        sale("OLD", day(-70), 4, voucher_id=None),
    ]
    page = voucher_page(listing(1, Estado="ANULADO"), listing(2))
    data_dir = tables(
        raw_sales=sales, erp_responses=[page, voucher_detail(2, ("EDITED", 5))]
    )
    expected = [("EDITED", day(-2), 5), ("KEPT", day(-9), 3), ("OLD", day(-72), 4)]

    def weeks(folder):
        found = demand.stream_weekly_demand(spark, data_dir, folder)
        return collect_sorted_rows(found, "sku", "week_start", "units")

    def week_folders():
        return set(
            Store(spark, data_dir, store_dir).version.tables[demand.WEEKLY].folders
        )

    assert len(weeks(store_dir)) == 4
    before = week_folders()
    merge_voucher_revisions(spark, data_dir, store_dir)
    assert weeks(store_dir) == expected and len(before & week_folders()) == 1
    append_source_file(data_dir, "raw_sales", sales)
    assert weeks(store_dir) == expected

    merged_first = str(tmp_path / "merged-first")
    merge_voucher_revisions(spark, data_dir, merged_first)
    assert weeks(merged_first) == expected


@contextmanager
def watching(spark, job, data_dir, store_dir):
    """Keep a stream running, and give a function that waits until the store meets a condition."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition(Store(spark, data_dir, store_dir)):
            assert (
                time.monotonic() < deadline and not running.done()
            ), running.exception(0)
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            job, spark, data_dir, store_dir, Pace(interval="200 milliseconds")
        )
        try:
            yield wait_until
        finally:
            while not running.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)


def test_a_watching_stream_follows_jobs_that_run_between_its_batches(
    spark, tables, store_dir
):
    def has_counted(units):
        return lambda store: collect_sorted_rows(
            store.written(demand.WEEKLY, demand.WEEKLY_SCHEMA), "units"
        ) == [(units,)]

    responses = [voucher_page(listing(0)), voucher_detail(0, ("A", 4))]
    data_dir = tables(raw_sales=[sale("A", day(), 1)], erp_responses=responses)
    with watching(
        spark, demand.stream_weekly_demand, data_dir, store_dir
    ) as wait_until:
        wait_until(has_counted(1))
        ingest_sales(spark, data_dir, store_dir)
        wait_until(has_counted(5))
        append_source_file(data_dir, "raw_sales", [sale("a", day(), 2)])
        wait_until(has_counted(7))


def test_a_watching_stream_waits_for_a_later_date(spark, steady_stock, store_dir):
    def has_judged(on):
        return lambda store: store.marked_date("stream_stock_alerts.snapshot") == on

    append_source_file(
        steady_stock,
        "stock_snapshots",
        [stock_row("B", 100, day(-1)), stock_row("A", 1)],
    )
    with watching(
        spark, stock.stream_stock_alerts, steady_stock, store_dir
    ) as wait_until:
        wait_until(has_judged(day(-1)))
        append_source_file(
            steady_stock,
            "stock_snapshots",
            [stock_row("B", 100), stock_row("A", 1, day(1))],
        )
        wait_until(has_judged(day()))
    assert not Store(spark, steady_stock, store_dir).has(stock.ALERTS_TABLE)


def test_receipts_are_detected_once_per_snapshot(
    spark, tables, rough_run, store_dir, monkeypatch
):
    monkeypatch.setattr(receipts, "SNAPSHOTS_PER_VERSION", 3)
    expected = OrderBook(ROWS)
    expected.detect_receipts()
    files = by_date(ROWS["stock_snapshots"])
    lines = rough_run(
        receipts.incremental_receipts, "stock_snapshots", files, CREDITS_TABLE
    )
    assert_same_rows(lines, expected.line_states("last_credit_on"))
    ledger = Store(spark, tables(**ROWS), store_dir).read("invoice_ledger")
    assert (
        set(collect_sorted_rows(ledger, "invoice_number", "supplier"))
        == expected.ledger
    )


def test_a_month_of_sample_snapshots_in_one_batch(spark, sample):
    data_dir = sample("sf0.01")
    expected = OrderBook({name: read_rows(data_dir, name) for name in ROWS})
    expected.detect_receipts()
    lines = receipts.incremental_receipts(spark, data_dir)
    assert not lines.filter("last_credit_on is not null").isEmpty()
    assert_same_rows(collect_sorted_rows(lines), expected.line_states("last_credit_on"))

"""Test multi-stage pipelines against the reference SQL for each stage, run sequentially."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from sparestock.config import IN_TRANSIT, RECEIVED
from sparestock.plans.daily import daily_run, purchasing_day, restate_sales_and_plan
from sparestock.plans.ingest import ingest_sales
from sparestock.plans.quality import DataTestFailure
from sparestock.sources.store import Store
from sparestock.sql_checks import build_check_sql
from sparestock.streaming.erp import stream_erp_to_orders
from sparestock.streaming.runner import Pace
from tests.by_hand import OrderBook, key
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    connect,
    collect_sorted_rows,
)
from tests.tables import (
    at,
    day,
    append_source_file,
    line,
    listing,
    order,
    product,
    sale,
    stock,
    stock_page,
    voucher_detail,
    voucher_page,
)

STAGES = """
    test_sources ingest_sales ingest_returns sync_stock build_models test_models
    reconcile_receipts""".split()

# Shift the SQL date literals forward one week, to the sample's last extraction.
NEXT_WEEK_DATES = {
    "2026-07-15": "2026-07-22",
    "2026-07-14": "2026-07-21",
    "2024-07-15": "2024-07-22",
}

ORDER_BOOK_TABLES = """
    purchase_orders po_lines order_commands invoice_ledger invoice_exports stock_snapshots
    raw_returns""".split()


def stage(name):
    statement = build_check_sql(name)
    for old_date, new_date in NEXT_WEEK_DATES.items():
        statement = statement.replace(old_date, new_date)
    return f"({statement})"


def materialize_table(db, table, statement):
    """Materialize a statement's result and expose it as ``table`` to downstream statements."""
    db.execute(f"CREATE OR REPLACE TABLE next_{table} AS {statement}")
    db.execute(f"CREATE OR REPLACE VIEW {table} AS FROM next_{table}")


def fetch_rows(db, statement):
    return db.sql(statement).to_arrow_table().to_pylist()


def run_sql_stages(data_dir):
    """Compute the expected daily result by running each SQL stage on its upstream outputs."""
    with connect(data_dir) as db:
        materialize_table(
            db, "raw_sales", f"FROM raw_sales UNION ALL FROM {stage('ingest_sales')}"
        )
        materialize_table(
            db,
            "raw_returns",
            f"FROM raw_returns UNION ALL FROM {stage('ingest_returns')}",
        )
        materialize_table(
            db,
            "stock_snapshots",
            f"FROM stock_snapshots UNION ALL FROM {stage('sync_stock')}",
        )
        materialize_table(db, "plan", f"FROM {stage('purchase_plan')}")
        materialize_table(db, "po_lines", f"FROM {stage('auto_close_orders')}")
        materialize_table(
            db,
            "purchase_orders",
            "SELECT DISTINCT 1 AS row_id, order_id, state FROM po_lines",
        )
        db.execute("ALTER TABLE next_po_lines DROP state")
        return db.sql(
            f"""SELECT p.sku, supplier, stock, units_90d, units_to_order, status,
                    coalesce(on_order, 0) AS on_order
                FROM plan p
                JOIN (SELECT sku, sku_key FROM {stage("current_products")}) USING (sku)
                LEFT JOIN {stage("on_order_units")} o ON o.sku = sku_key"""
        ).to_arrow_table()


def get_stage_outcomes(store):
    reports = [
        version.report for version in store.history() if version.job == "daily_run"
    ]
    return [(report["stage"], report["outcome"]) for report in reports]


def test_daily_run_recovers_and_is_idempotent(
    spark, sample, store_dir, stop_before_writing
):
    data_dir = sample("sf0.01")
    expected = run_sql_stages(data_dir)
    stop_before_writing("purchase_plan")
    with pytest.raises(OSError):
        daily_run(spark, data_dir, store_dir)
    for _ in range(2):
        assert_same_table(daily_run(spark, data_dir, store_dir), expected)

    store = Store(spark, data_dir, store_dir)
    full_run = [(name, "succeeded") for name in STAGES]
    assert get_stage_outcomes(store) == [
        *full_run[:4],
        ("build_models", "failed"),
        *full_run,
        *full_run,
    ]
    assert all(
        map(
            store.has,
            ["orphan_skus", "stock_traffic_light", "po_lines", "invoice_ledger"],
        )
    )


def test_failed_data_test_aborts_daily_run(spark, tables, store_dir):
    data_dir = tables(
        raw_sales=[sale("A", day(), 1, voucher_id=None)], products=[product("A")]
    )
    assert daily_run(spark, data_dir, store_dir).isEmpty()
    assert get_stage_outcomes(Store(spark, data_dir, store_dir)) == [
        ("test_sources", "failed")
    ]
    with pytest.raises(DataTestFailure, match="clean_sales.voucher_id has 1 nulls"):
        daily_run(spark, data_dir, strict=True)


def test_restatement_reports_plan_changes(spark, sample, store_dir):
    data_dir = sample("sf0.01")
    with connect(data_dir) as db:
        materialize_table(
            db, "raw_sales", f"FROM raw_sales UNION ALL FROM {stage('ingest_sales')}"
        )
        materialize_table(
            db,
            "stock_snapshots",
            f"FROM stock_snapshots UNION ALL FROM {stage('sync_stock')}",
        )
        plan_before = {
            row["sku"]: row for row in fetch_rows(db, f"FROM {stage('purchase_plan')}")
        }
        for name in ("merge_voucher_revisions", "repair_sales_history"):
            correction_sql = f"SELECT account, voucher_id, sale_date, sku, quantity FROM {stage(name)}"
            materialize_table(
                db,
                "raw_sales",
                f"(FROM raw_sales LIMIT 0) UNION ALL BY NAME {correction_sql}",
            )
        plan_after = fetch_rows(db, f"FROM {stage('purchase_plan')}")

    expected = []
    for old, new in ((plan_before[row["sku"]], row) for row in plan_after):
        pairs = [
            (old[name], new[name]) for name in ("units_90d", "units_to_order", "status")
        ]
        if any(before != pytest.approx(after, abs=1e-7) for before, after in pairs):
            units_delta = (new["units_to_order"] or 0) - (old["units_to_order"] or 0)
            expected.append(
                (
                    new["sku"],
                    new["supplier"],
                    *sum(pairs, ()),
                    units_delta * new["net_cost"],
                )
            )
    assert expected
    assert_same_rows(
        collect_sorted_rows(restate_sales_and_plan(spark, data_dir, store_dir)),
        expected,
    )
    assert ingest_sales(spark, data_dir, store_dir).isEmpty()


@pytest.mark.parametrize("past", [[], [day(-2), day(-1), day(-1)]])
def test_restatement_resolves_current_snapshot_once(spark, tables, past):
    data_dir = tables(
        products=[product("A")],
        raw_sales=[sale("A", day(-3), 9)] * 2,
        stock_snapshots=[
            stock("A", 2**n, snapshot_date)
            for n, snapshot_date in enumerate([*past, day(1)])
        ]
        + [stock("A", 100, snapshot_date=None)],
    )
    changes = restate_sales_and_plan(spark, data_dir)
    assert collect_sorted_rows(changes, "units_90d_before", "units_90d_after") == [
        (18, 9)
    ]
    current_stock = spark.table("clean_stock")
    assert collect_sorted_rows(current_stock, "available") == (
        [(2,), (4,)] if past else []
    )
    assert (
        "subquery" not in current_stock._jdf.queryExecution().optimizedPlan().toString()
    )


def test_purchasing_day_recovers_and_is_idempotent(
    spark, sample, store_dir, stop_before_writing
):
    data_dir = sample("sf0.01")
    with connect(data_dir) as db:
        book = OrderBook(
            {name: fetch_rows(db, f"FROM {name}") for name in ORDER_BOOK_TABLES}
        )
        initial_states = {
            order_id: header["state"] for order_id, header in book.headers.items()
        }
        book.detect_on(day())
        book.headers |= {
            row["order_id"]: row
            for row in fetch_rows(db, build_check_sql("create_orders"))
        }
        book.lines += fetch_rows(db, build_check_sql("create_order_lines"))
    book.apply_commands()

    def sum_units(order_id, column):
        values = [row.get(column) for row in book.lines if row["order_id"] == order_id]
        return (
            sum(filter(None, values))
            if any(value is not None for value in values)
            else None
        )

    expected = [
        (
            oid,
            header["supplier"],
            header["eta"],
            oid not in initial_states,
            initial_states.get(oid),
            header["state"],
        )
        + (
            sum_units(oid, "ordered"),
            sum_units(oid, "received"),
            sum_units(oid, "credited") or 0,
        )
        for oid, header in book.headers.items()
    ]
    stop_before_writing("order_replays")
    with pytest.raises(OSError):
        purchasing_day(spark, data_dir, store_dir)
    for _ in range(2):
        assert_same_rows(
            collect_sorted_rows(purchasing_day(spark, data_dir, store_dir)), expected
        )


def test_erp_stream_matches_daily_ingestion_and_receipt_detection(spark, sample):
    data_dir = sample("sf0.01")
    metrics = [Counter() for _ in range(4)]
    loads = [
        ("raw_sales", "ingest_sales", "quantity"),
        ("raw_returns", "ingest_returns", "quantity"),
        ("stock_snapshots", "sync_stock", "available"),
    ]
    with connect(data_dir) as db:
        book = OrderBook(
            {name: fetch_rows(db, f"FROM {name}") for name in ORDER_BOOK_TABLES}
        )
        book.detect_on(day())
        db.execute("CREATE TABLE landed AS FROM erp_responses")
        for run_date in map(day, range(1, 8)):
            materialize_table(
                db, "erp_responses", f"FROM landed WHERE run_at::DATE <= '{run_date}'"
            )
            for totals, (table, name, column) in zip(metrics, loads):
                date_filter = (
                    f"snapshot_date = '{run_date}'" if name == "sync_stock" else "true"
                )
                materialize_table(
                    db, "loaded", f"FROM ({build_check_sql(name)}) WHERE {date_filter}"
                )
                materialize_table(db, table, f"FROM {table} UNION ALL FROM loaded")
                for row in fetch_rows(db, "FROM loaded"):
                    totals[run_date, key(row["sku"])] += row[column]
                    book.tables.get(table, []).append(row)
            metrics[3].update(
                {
                    (run_date, sku): units
                    for sku, units in book.detect_on(run_date).items()
                }
            )
    expected = [
        (*date_sku, *(totals[date_sku] for totals in metrics))
        for date_sku in set().union(*metrics)
    ]
    assert all(metrics)
    assert_same_rows(
        collect_sorted_rows(stream_erp_to_orders(spark, data_dir)), expected
    )


def test_erp_stream_resumes_without_lookahead(
    spark, tables, store_dir, stop_before_writing
):
    def build_return_responses(
        voucher_id: int, return_date: date, load_date: date
    ) -> list[dict]:
        note = listing(voucher_id, "NCA", FechaEmision=str(return_date))
        run = {"run_at": at(load_date)}
        return [voucher_page(note, **run), voucher_detail(voucher_id, ("A", 2), **run)]

    data_dir = tables(
        stock_snapshots=[stock("A", 1), stock("B", 50, warehouse_id=12)],
        purchase_orders=[order("a"), order("b")],
        po_lines=[line("a", "A", 10), line("b", "B", 10)],
        erp_responses=[
            *build_return_responses(1, day(), day(1)),
            stock_page(11, ("A", 7, 0, 7)),
        ],
    )
    append_source_file(
        data_dir, "erp_responses", [stock_page(12, ("B", 50, 0, 50))], days_old=30
    )
    next_day_pages = [
        stock_page(11, ("A", 13, 0, 13), ("B", 50, 0, 50), run_at=at(day(2)))
    ]
    append_source_file(
        data_dir,
        "erp_responses",
        next_day_pages + build_return_responses(2, day(), day(2)),
    )
    stop_before_writing("po_lines")
    with pytest.raises((OSError, StreamingQueryException)):
        stream_erp_to_orders(spark, data_dir, store_dir, pace=Pace(files_per_batch=1))

    expected = [(day(1), "A", 0, 2, 7, 4), (day(1), "B", 0, 0, 50, 0)]
    expected += [(day(2), "A", 0, 2, 13, 6), (day(2), "B", 0, 0, 50, 0)]
    for _ in range(2):
        assert (
            collect_sorted_rows(stream_erp_to_orders(spark, data_dir, store_dir))
            == expected
        )
        append_source_file(data_dir, "erp_responses", next_day_pages)
    states = collect_sorted_rows(
        Store(spark, data_dir, store_dir).read("purchase_orders"), "order_id", "state"
    )
    assert states == [("a", RECEIVED), ("b", IN_TRANSIT)]

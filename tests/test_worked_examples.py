"""Boundary tests for reports, using small synthetic inputs and hand-calculated results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from sparestock.config import RECEIVED
from sparestock.plans import (
    catalog,
    demand,
    orders,
    products,
    quality,
    receipts,
    sales,
    suppliers,
)
from sparestock.plans import stock as stock_jobs
from sparestock.plans.refetch import QUARANTINE, refetch_queue
from sparestock.sources.store import Store
from sparestock.streaming.stock import stream_last_known_stock, stream_stock_alerts
from tests.by_hand import key
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql_statement
from tests.tables import (
    at,
    order_command,
    bundle_component,
    credit_note,
    day,
    invoice,
    append_source_file,
    ledger_entry,
    line,
    listing,
    order,
    product,
    erp_response,
    sale,
    stock,
    stock_page,
    terms,
    voucher_detail,
    voucher_page,
)


@pytest.fixture
def expect(spark, tables):
    """Run a job on the given tables and compare all columns of its result."""
    return lambda job, expected, **inputs: assert_same_rows(
        collect_sorted_rows(job(spark, tables(**inputs))), expected
    )


def make_unit_demand_tables(*skus):
    """Build sales and products with a projected demand of one unit a day and no supplier terms."""
    sale_rows = [sale(sku, day(-40), 90) for sku in skus]
    return {
        "raw_sales": sale_rows,
        "products": [product(sku, cost=12.1) for sku in skus],
    }


def test_stockout_starts_below_zero_and_ignores_overdue_orders(expect):
    etas = {"late": day(14), "overdue": day(-1), "undated": None, "in time": day(10)}
    lines = [line(order_id, "A", 170 if order_id == "late" else 1) for order_id in etas]
    inputs = {
        **make_unit_demand_tables("A", "B"),
        "stock_snapshots": [stock("A", 9.5), stock("B", 180)],
        "purchase_orders": [order(order_id, eta=eta) for order_id, eta in etas.items()],
        "po_lines": lines,
    }
    expect(stock_jobs.projected_stockouts, [("A", day(11), 3, 3, day(14))], **inputs)
    reasons = {"late": "too_late", "overdue": "overdue", "undated": "undated"}
    expected_lines = [
        (
            row["line_id"],
            order_id,
            "Acme",
            "A",
            row["ordered"],
            etas[order_id],
            day(11),
            3,
            reason,
        )
        for row, (order_id, reason) in zip(lines, reasons.items())
    ]
    expect(stock_jobs.lines_to_expedite, expected_lines, **inputs)


def test_intermittent_demand_smooths_sizes_and_intervals_separately(expect):
    sale_rows = [sale("a", day(-12), 10), sale("A", day(-10), 20), sale("A", day(), 1)]
    ignored_rows = [
        sale("A", day(1), 9),
        sale("A", day(-5), 9, is_quote=True),
        sale("B", day(), 1),
    ]
    expected = [("A", 3, 10.0, 2.8, 10 / 2.8)]
    expect(
        demand.intermittent_demand_forecast,
        expected,
        raw_sales=sale_rows + ignored_rows,
    )


def test_abc_class_boundaries_are_80_and_95_percent(expect):
    months = [date(2025 + (month < 7), month, 1) for month in range(1, 13)]
    sale_rows = [
        sale("P", sale_date, 1 + 2 * (sale_date.month % 2)) for sale_date in months
    ]
    sale_rows += [sale("Q", sale_date, 1) for sale_date in months[:6]] + [
        sale("R", months[0], 1)
    ]
    product_rows = [
        product("P", price=10),
        product("Q", price=7.5),
        product("R", price=15),
    ]
    expected = [("P", 240, 0.8, "A", 0.5, "X"), ("Q", 45, 0.95, "B", 1, "Y")]
    expected += [("R", 15, 1, "C", math.sqrt(11), "Z")]
    expect(demand.abc_xyz_classes, expected, raw_sales=sale_rows, products=product_rows)


def test_stock_valuation_uses_latest_lots(expect):
    day_offsets = {"old": -30, "new": -10, "future": 1}
    expect(
        stock_jobs.stock_valuation,
        [("A", 8, 8, 6 * 3 + 2 * 1, 15), ("B", 5, 2, 0, 30), ("C", 1, 0, 0, None)],
        stock_snapshots=[stock("A", 8), stock("B", 5), stock("C", 1), stock("D", 0)],
        purchase_orders=[
            order(order_id, order_date=day(offset))
            for order_id, offset in day_offsets.items()
        ],
        po_lines=[
            *(
                line(order_id, "A", 9, 6, net_cost=cost)
                for order_id, cost in zip(day_offsets, (1, 3, 99))
            ),
            line("old", "B", 9, 2),
        ],
    )


def test_cost_of_sales_uses_latest_order_cost_as_of_sale_date(expect):
    expect(
        sales.cost_of_sales,
        [("A", date(2026, 7, 1), 7, 1, 2 * 5 + 4 * 5)],
        raw_sales=[sale("A", day(-6), 1), sale("A", day(-5), 2), sale("a", day(), 4)],
        purchase_orders=[
            order("x", order_date=day(-5)),
            order("y", order_date=day(-1)),
        ],
        po_lines=[
            line(order_id, "A", 1, net_cost=cost)
            for order_id, cost in zip("xxy", (9, 5, 0))
        ],
    )


def test_audits_report_each_rule_violation(expect):
    order_tables = {
        "purchase_orders": [
            order("a"),
            order("a", RECEIVED, total_units=10),
            order("b", "?"),
        ],
        "po_lines": [line("a", "A", 10, 9), line("c", "A", 1)],
    }
    expect(
        quality.master_data_audit,
        [
            ("repeated_sku", "A", 2),
            ("repeated_supplier", "1", 2),
            ("repeated_order", "a", 2),
            ("unknown_supplier", "7", 1),
            ("unknown_component", "X", 1),
            ("unknown_stock_sku", "Y", 1),
            ("order_without_lines", "b", 1),
            ("lines_without_order", "c", 1),
        ],
        products=[product("A"), product(" a", supplier_id="7.0")],
        supplier_terms=[terms("1", 1, 1), terms("1.0", 2, 2)],
        bundles=[bundle_component("KIT", "x")],
        stock_snapshots=[stock("y", 1), stock("A", 1)],
        **order_tables,
    )
    violations = [("a", "closed_but_short", RECEIVED, 10, 10, 9)]
    violations += [("b", "unknown_state", "?", None, None, None)]
    expect(quality.order_book_audit, violations, **order_tables)


def test_purchase_budget_deducts_on_order_units(expect):
    inputs = {
        **make_unit_demand_tables("A", "B"),
        "supplier_terms": [terms("1", 10, 5)],
        "stock_snapshots": [stock("A", 10), stock("B", 11)],
        "purchase_orders": [order("open"), order("closed", RECEIVED)],
        "po_lines": [
            line("open", "a", 9),
            line("open", "B", 1, 3),
            line("closed", "B", 50),
        ],
    }
    expect(orders.on_order_units, [("A", 9), ("B", -2)], **inputs)
    expect(catalog.supplier_purchase_budget, [("Acme", 2, 1, 1, 9, 4, 40)], **inputs)


def test_counts_products_stock_rows_and_invoices(expect):
    sku_suppliers = [("A", "x"), ("a", " "), ("B", "b "), ("C", "b")]
    product_rows = [product(sku, supplier=name) for sku, name in sku_suppliers] + [
        product("D", kind="Combo")
    ]
    expect(
        catalog.supplier_sku_counts,
        [("SIN PROVEEDOR", 1, 1), ("b", 2, 2)],
        products=product_rows,
    )
    stock_rows = [stock("A", 1), stock("A", 1, warehouse_id=14)]
    stock_rows += [stock(sku, None, warehouse_id=12) for sku in ("A", None)]
    expected_counts = [
        (day(), "ONLINE", 2, 1),
        (day(), "ADUANA", 1, 2),
        (day(), "CENTRO", 1, 3),
    ]
    expect(stock_jobs.warehouse_sku_counts, expected_counts, stock_snapshots=stock_rows)
    exports = [
        invoice("1"),
        invoice("2", " ACME"),
        invoice("3"),
        invoice("4", doc_type="NCA"),
    ]
    invoice_tables = {"invoice_exports": exports, "invoice_ledger": [ledger_entry("3")]}
    expect(receipts.delivering_suppliers, [("ACME", 2)], **invoice_tables)


def test_overstock_starts_above_180_days_of_demand(expect):
    inputs = make_unit_demand_tables("A", "B")
    inputs["products"].append(product("C", cost=1.21))
    expected = [
        ("B", "Acme", 182, 2, 20, "slow", 40),
        ("C", "Acme", 3, 3, 3, "dead", None),
    ]
    stock_rows = [stock("A", 180), stock("B", 182), stock("C", 3)]
    expect(stock_jobs.overstock_value, expected, stock_snapshots=stock_rows, **inputs)


def test_turnover_and_unexplained_movements_between_snapshots(expect):
    inputs = {
        "products": [product("A", cost=1.21, category="Pumps")],
        "stock_snapshots": [
            stock("A", 12, day(-4)),
            stock("A", 5),
            stock("A", 3, warehouse_id=12),
        ],
        "raw_sales": [
            sale("A", day(-5), 50),
            sale("A", day(-4), 7),
            sale("A", day(), 3),
        ],
        "raw_returns": [credit_note("A", day(-1), 1)],
    }
    expect(stock_jobs.inventory_turnover, [("Pumps", 1, 10, 10, 73)], **inputs)
    expect(stock_jobs.stock_movement_balance, [(day(), "A", -4, 7, 1, 2)], **inputs)


def test_rolling_windows_end_on_current_row_date(expect):
    sale_rows = [
        sale("A", day(-days_ago), units)
        for days_ago, units in [(90, 1), (30, 2), (6, 4), (0, 8)]
    ]
    totals = [(1, 1, 1), (2, 2, 3), (4, 6, 7), (12, 12, 14)]
    expected = [
        ("A", row["sale_date"], row["quantity"], *sums)
        for row, sums in zip(sale_rows, totals)
    ]
    expect(demand.rolling_demand, expected, raw_sales=sale_rows)


def test_safety_stock_includes_zero_demand_days(expect):
    safety_stock = 1.645 * math.sqrt(364) * 2
    expect(
        demand.safety_stock_levels,
        [("A", 4, 62, 1, math.sqrt(364), safety_stock, safety_stock, True)],
        raw_sales=[
            sale("A", day(-365), 365),
            sale("A", day(-366), 9),
            sale("A", day(), 9),
        ],
        products=[product("A")],
        supplier_terms=[terms("1", 4, 62)],
    )


def test_spike_requires_twenty_sales_days_and_more_than_ten_deviations(expect):
    sale_rows = [
        sale(sku, day(-days_ago), 2) for sku in "AB" for days_ago in range(2, 20)
    ]
    sale_rows += [sale("A", day(-1), 12), sale("A", day(), 12.5), sale("B", day(), 99)]
    expect(demand.demand_spikes, [("A", day(), 12.5, 2, 0)], raw_sales=sale_rows)


def test_backtest_uses_only_data_before_each_cutoff(expect):
    units_by_date = {date(2025, 6, 9): 270, date(2026, 5, 20): 90, date(2026, 6, 1): 40}
    sale_rows = [
        sale("A", sale_date, units) for sale_date, units in units_by_date.items()
    ]
    expected = [(date(2026, 6, 1), "A", 30, 45, 40, "seasonal")]
    expect(demand.projection_backtest, expected, raw_sales=sale_rows)


def test_return_rates_cover_exactly_one_year(expect):
    expect(
        sales.return_rates,
        [("A", 4, 6, -2, 1.5), ("B", 0, 1, -1, None)],
        raw_sales=[sale("A", day(-364), 4), sale("A", day(-365), 9)],
        raw_returns=[credit_note("a", day(), 6), credit_note("B", day(), 1)],
    )


def test_bottleneck_component_limits_buildable_bundles(expect):
    components = [
        ("KIT", "A", 1),
        ("KIT", "a", 1),
        ("KIT", "B", 0.5),
        ("SET", "C", 1),
        ("SET", "A", 0),
    ]
    expect(
        products.buildable_bundles,
        [("KIT", 2, 3, "A"), ("SET", 1, 0, "C")],
        bundles=[bundle_component(*component) for component in components],
        stock_snapshots=[stock("A", 7), stock("B", 1.5), stock("C", -4)],
    )


def test_suppliers_are_scored_on_due_orders_and_recorded_deliveries(expect):
    order_rows = [
        order("a", eta=day(-3)),
        order("b", RECEIVED, eta=day(-20)),
        order("c", eta=day()),
    ]
    lines = [line("a", "A", 10, 4, net_cost=2), line("b", "A", 10, 15)]
    lines += [line("c", "A", 5, net_cost=1)]
    order_tables = {"purchase_orders": order_rows, "po_lines": lines}
    expect(
        suppliers.supplier_scorecard, [("ACME", 3, 2, 1, 3, 0.7, 17)], **order_tables
    )
    notes = [("b", -20), ("a, b", 0), ("ab, c", -31)]
    ledger = [
        ledger_entry("1", orders_note=note, processed_on=day(offset))
        for note, offset in notes
    ]
    expected_lead_times = [("ACME", 2, 20, 28, 18.5, 0.5)]
    expect(
        suppliers.observed_lead_times,
        expected_lead_times,
        invoice_ledger=ledger,
        **order_tables,
    )


def test_batch_counts_reconcile_input_and_output_rows(expect):
    responses = [
        voucher_page(listing(1), listing(1), listing(2), listing(3, "NCA")),
        voucher_detail(1, ("A", 1), ("A", 2), ("B", 0)),
        voucher_detail(3, ("A", -1), ("A", 1)),
        stock_page(11, ("A", 1, 0, 1), ("B", 0, 0, 0)),
        stock_page(19, ("A", 1, 0, 1)),
        erp_response("voucher_page", "{"),
    ]
    steps = {
        "responses": (6, 5),
        "listings": (4, 3),
        "sale_vouchers": (2, 1),
        "sale_items": (3, 1),
    }
    steps |= {"return_vouchers": (1, 1), "return_items": (2, 2), "stock_items": (3, 1)}
    expected = [
        (step, n_in, n_out, n_in - n_out)
        for step, (n_in, n_out) in (steps | {"invoices": (2, 1)}).items()
    ]
    exports = [invoice("1")] * 2
    expect(
        quality.batch_counts, expected, erp_responses=responses, invoice_exports=exports
    )


def test_alert_fires_at_reorder_point_and_resets_after_recovery(expect):
    stock_rows = [
        stock("A", units, day(offset)) for offset, units in enumerate([46, 45, 3, 50])
    ]
    expected = [("A", day(1), 46, 45, 45), ("A", day(4), 50, 0, 45)]
    stock_rows += [stock("B", 1, day(4))]
    expect(
        stream_stock_alerts,
        expected,
        raw_sales=[sale("A", day(), 1)],
        stock_snapshots=stock_rows,
    )


def test_last_known_stock_is_not_overwritten_by_all_zero_items(expect):
    pages = [
        stock_page(
            11, ("a", 5, 1, 4), ("A", 6, 0, 6), ("B", 0, 0, 0), run_at=at(day(2))
        ),
        stock_page(11, ("A", 9, 0, 9), ("B", 2, 0, 2)),
    ]
    expected = [
        ("shop", 11, "A", 5, 1, 4, at(day(2))),
        ("shop", 11, "B", 2, 0, 2, at(day(1))),
    ]
    expect(stream_last_known_stock, expected, erp_responses=pages)


def test_receiving_variances_compare_counts_to_sheets_for_selected_orders(
    spark, tables, store_dir
):
    received_counts = [
        ("a", "a", 3),
        ("a", "A", 3),
        ("a", "B", 1),
        ("a", "X", 0),
        ("b", "A", 9),
    ]
    outstanding_lines = [line("a", sku, 10, 4) for sku in "ABC"]
    data_dir = tables(
        purchase_orders=[order("a"), order("b")],
        po_lines=[*outstanding_lines, line("a", "D", 1, 2), line("b", "A", 1)],
        order_commands=[order_command("receive", *count) for count in received_counts]
        * 2,
    )
    variances_df = orders.receiving_variances(spark, data_dir, store_dir, ["a"])
    assert collect_sorted_rows(variances_df, "sku", "variance", "finding") == [
        ("A", 0, "match"),
        ("B", -5, "short"),
        ("C", -6, "uncounted"),
        ("D", 0, "match"),
        ("X", 0, "unordered"),
    ]
    sheets = collect_sorted_rows(
        Store(spark, data_dir, store_dir).read("receiving_sheets")
    )
    assert len(sheets) == 4 and sheets == collect_sorted_rows(
        orders.pending_lines(spark, data_dir, None, "a")
    )


def test_vouchers_remain_in_refetch_queue_until_loadable(spark, tables, store_dir):
    malformed_response = erp_response("voucher_detail", "<html>", request_id="2")
    details = [
        voucher_detail(3),
        voucher_detail(4, ("", 1)),
        voucher_detail(5, ("A", 1)),
    ]
    page = voucher_page(*map(listing, range(1, 6)))
    data_dir = tables(
        erp_responses=[page, malformed_response, *details, voucher_detail(6, ("A", 1))]
    )
    reasons = {
        1: "no_detail",
        2: "unreadable",
        3: "no_items",
        4: "no_valid_line",
        6: "unlisted",
    }
    for _ in range(2):
        queue_df = refetch_queue(spark, data_dir, store_dir)
        assert dict(collect_sorted_rows(queue_df, "voucher_id", "reason")) == reasons

    retry_responses = [
        voucher_page(listing(5), listing(6)),
        *(voucher_detail(n, ("A", 1)) for n in (1, 3)),
    ]
    append_source_file(
        data_dir, "erp_responses", [*retry_responses, malformed_response]
    )
    queue_df = refetch_queue(spark, data_dir, store_dir)
    assert collect_sorted_rows(queue_df, "voucher_id", "attempts") == [(2, 1), (4, 1)]
    quarantine_df = Store(spark, data_dir, store_dir).read(QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "voucher_id", "body") == [
        (2, "<html>"),
        (4, details[1]["body"]),
    ]


def test_transfers_allocate_largest_surplus_to_largest_shortfall(expect):
    stock_by_account = {"w": 6, "x": 3.9, "y": -0.2, "z": 3}
    expect(
        stock_jobs.account_transfers,
        [("A", "w", "z", 6, 6, 7), ("A", "x", "z", 1, 3, 7), ("A", "x", "y", 1, 3, 1)],
        products=[product("A")],
        supplier_terms=[terms("1", 6, 4)],
        raw_sales=[
            sale("A", day(-90), 90, account="z"),
            sale("A", day(), 90, account="w"),
        ],
        stock_snapshots=[
            stock("A", units, account=account)
            for account, units in stock_by_account.items()
        ],
    )


def reference_inventory_replay(daily_sales, lead_days, safety_days):
    def round_half_up(value):
        return math.floor(round(value, 6) + 0.5)

    on_hand = None
    arrivals = {}
    lost_sales = []
    stock_levels = []
    for today in range(-365, 0):
        rate = sum(daily_sales[past_day] for past_day in range(today - 90, today)) / 90
        target = max(0, rate * (lead_days + safety_days + 30))
        on_hand = (
            round_half_up(target) if on_hand is None else on_hand
        ) + arrivals.get(today, 0)
        position = on_hand + sum(
            units for arrival_day, units in arrivals.items() if arrival_day > today
        )
        if (
            round(position, 6) <= round(rate * (lead_days + safety_days), 6)
            and round_half_up(target - position) > 0
        ):
            arrivals[today + lead_days] = round_half_up(target - position)
        lost_sales.append(max(daily_sales[today] - on_hand, 0))
        stock_levels.append(on_hand := max(on_hand - daily_sales[today], 0))
    stockout_days = sum(round(lost_units, 6) > 0 for lost_units in lost_sales)
    total_demand = sum(daily_sales[today] for today in range(-365, 0))
    return (
        total_demand,
        sum(lost_sales),
        stockout_days,
        len(arrivals),
        sum(stock_levels) / 365,
    )


@pytest.mark.parametrize("size", ["sf0.001", "messy"])
def test_reorder_policy_simulation_matches_python_reference(spark, sample, messy, size):
    data_dir = messy if size == "messy" else sample(size)
    sales_by_sku = defaultdict(Counter)
    for row in run_sql_statement(data_dir, "firm_sales").to_pylist():
        sales_by_sku[row["sku"]][(row["sale_date"] - day()).days] += row["quantity"]
    planned_products = collect_sorted_rows(
        run_sql_statement(data_dir, "planned_products"),
        "sku",
        "lead_days",
        "safety_days",
    )
    expected = []
    for sku, lead_days, safety_days in planned_products:
        policy_days = max(30 if lead_days is None else lead_days, 1), (
            15 if safety_days is None else safety_days
        )
        expected.append(
            (sku, *reference_inventory_replay(sales_by_sku[key(sku)], *policy_days))
        )
    actual = collect_sorted_rows(demand.reorder_policy_replay(spark, data_dir))
    assert actual
    assert_same_rows(actual, [row for row in expected if row[1]])

"""Tests for the two data marts and the catalog, using manually calculated expected values."""

import json
from datetime import date
from pathlib import Path

import pytest

from sparestock.plans import catalog, demand, planning
from sparestock.plans.stock import projected_stockouts
from sparestock.sources.store import Store
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    get_single_row,
    collect_sorted_rows,
    run_sql_statement,
)
from tests.tables import at, bundle_component, day, product, sale, stock, terms


@pytest.fixture
def one_product(tables):
    """SKU A, sold directly and in a two-unit bundle, with 100 units across two warehouses."""
    history = {(2025, 7): 15, (2025, 8): 135, (2026, 5): 60, (2026, 7): 30}
    sales = [
        sale("a ", date(year, month, 10), units)
        for (year, month), units in history.items()
    ]
    return tables(
        raw_sales=[*sales, sale("KIT", date(2026, 7, 1), 45)],
        bundles=[bundle_component("kit", "A", 2)],
        products=[product("A", cost=999), product("A", cost=121)],
        supplier_terms=[terms("1", 30, 20)],
        stock_snapshots=[
            stock("A", 60),
            stock("a", 40, warehouse_id=13),
            stock("A", 7, day(-1)),
        ],
    )


def test_purchase_plan_for_single_product(spark, one_product):
    row = get_single_row(
        planning.purchase_plan(spark, one_product, run_at=at(day(), 11))
    )
    # Monthly mean is 60; the 50-day horizon ends in September: (30/60 + 135/60 + 1) / 3 = 1.25.
    expected = {
        "units_90d_direct": 90,
        "units_90d_bundles": 90,
        "daily_demand": 2,
        "seasonal_coef": 1.25,
        "projected_daily_demand": 2.5,
        "units_to_order": 25,
        "days_of_cover": 40,
        "status": "REORDEN",
        "priority": 2,
        "net_cost": 100,
        "peak_units": 135,
        "peak_month": 8,
        "warehouse_detail": "CENTRO:60 | NORTE:40",
        "computed_at": at(day(), 11),
    }
    assert {name: row[name] for name in expected} == expected


def test_stock_traffic_light_for_single_product(spark, one_product):
    traffic_light = planning.stock_traffic_light(spark, one_product)
    columns = [
        "daily_demand",
        "days_of_cover",
        "reorder_point",
        "suggested_units",
        "light",
    ]
    assert collect_sorted_rows(traffic_light, *columns) == [(0.66, 152, 33, 0, "VERDE")]


def test_status_priority_and_units_at_boundary_values(spark, tables):
    # Each case is ((daily demand, stock, lead days, safety days), (status, priority, units to order)).
    cases = [
        ((2, 20, 10, 5), ("CRITICO", 1, 10)),
        ((2, 30, 10, 5), ("REORDEN", 2, 0)),
        ((2, 31, 10, 5), ("OK", 3, 0)),
        ((2, 21, 10, None), ("OK", 3, None)),
        ((0, 0, 10, 5), ("AGOTADO SIN VENTAS", 4, 0)),
        ((0, 8, 10, 5), ("SIN MOVIMIENTO", 5, 0)),
        ((0, -3, 10, 5), ("REVISAR", 7, 3)),
        ((2, 0, None, None), ("FALTAN DATOS", 3, 0)),
        ((0, -3, None, None), ("FALTAN DATOS", 6, 0)),
    ]
    inputs_by_sku = {str(n): inputs for n, (inputs, _) in enumerate(cases)}
    data_dir = tables(
        products=[product(sku, supplier_id=sku) for sku in inputs_by_sku],
        raw_sales=[
            sale(sku, day(-60), inputs[0] * 90) for sku, inputs in inputs_by_sku.items()
        ],
        stock_snapshots=[
            stock(sku, inputs[1]) for sku, inputs in inputs_by_sku.items()
        ],
        supplier_terms=[
            terms(sku, *inputs[2:]) for sku, inputs in inputs_by_sku.items()
        ],
    )
    plan = planning.purchase_plan(spark, data_dir)
    actual = collect_sorted_rows(plan, "sku", "status", "priority", "units_to_order")
    assert actual == [(str(n), *expected) for n, (_, expected) in enumerate(cases)]


def test_marts_handle_quotes_and_decimal_supplier_ids_differently(spark, tables):
    data_dir = tables(
        products=[product("A", supplier_id="12.0")],
        supplier_terms=[terms("12", 7, 3)],
        raw_sales=[sale("A", day(-60), 90, is_quote=True)],
        stock_snapshots=[stock("A", 5)],
    )
    plan = planning.purchase_plan(spark, data_dir)
    assert collect_sorted_rows(plan, "daily_demand", "lead_days", "status") == [
        (1, 7, "CRITICO")
    ]
    traffic_light = planning.stock_traffic_light(spark, data_dir)
    assert collect_sorted_rows(
        traffic_light, "days_of_cover", "lead_days", "light"
    ) == [(999, 30, "SIN_MOVIMIENTO")]


def test_full_build_matches_reference_sql_for_each_model(spark, messy, store_dir):
    first_build = collect_sorted_rows(planning.build_models(spark, messy, store_dir))
    assert (
        collect_sorted_rows(planning.build_models(spark, messy, store_dir))
        == first_build
    )
    for name, _, materialization, _ in first_build:
        assert_same_rows(
            collect_sorted_rows(spark.table(name)),
            collect_sorted_rows(run_sql_statement(messy, name)),
        )
        assert Store(spark, messy, store_dir).has(name) == (materialization == "table")


def test_failed_build_leaves_marts_unchanged(
    spark, one_product, store_dir, stop_before_writing
):
    planning.build_models(spark, one_product, store_dir)
    stop_before_writing("stock_traffic_light")
    with pytest.raises(OSError):
        planning.build_models(spark, one_product, store_dir, as_of=day(-1))
    assert (
        get_single_row(Store(spark, one_product, store_dir).read("purchase_plan"))[
            "stock"
        ]
        == 100
    )
    assert get_single_row(spark.table("purchase_plan"))["stock"] == 100


def test_json_export_matches_sorted_purchase_plan(
    spark, messy, as_on_a_cluster, tmp_path
):
    export_dir = tmp_path / "export"
    exported = catalog.export_catalog_json(spark, messy, output_dir=str(export_dir))
    part_files = sorted(Path(export_dir).glob("part-*"))
    json_lines = [
        text
        for path in part_files
        for text in path.read_text("utf-8").split("\n")
        if text
    ]
    assert collect_sorted_rows(exported, "position", "document") == list(
        enumerate(json_lines, 1)
    )

    def get_sort_key(row):
        units = row["units_to_order"]
        return (
            row["supplier"],
            row["priority"],
            units is None,
            -(units or 0),
            row["sku"],
        )

    plan = sorted(
        run_sql_statement(messy, "purchase_plan").to_pylist(), key=get_sort_key
    )
    for document, row in zip(map(json.loads, json_lines), plan, strict=True):
        assert document == pytest.approx(
            {**row, "computed_at": "2026-07-15T08:00:00.000Z"}
        )


def test_catalog_is_filtered_by_supplier(spark, tables):
    suppliers = {"A": "Acme", "B": "ACME", "C": " Acme ", "D": None}
    data_dir = tables(
        products=[product(sku, supplier=name) for sku, name in suppliers.items()]
    )
    for job in (catalog.catalog_with_on_order, catalog.export_catalog_json):
        catalog_df = job(spark, data_dir, supplier="Acme")
        assert collect_sorted_rows(catalog_df, "position", "sku") == [
            (1, "A"),
            (2, "C"),
        ]


def test_reports_reuse_stored_plan_only_for_matching_date(spark, messy, store_dir):
    planning.purchase_plan(spark, messy, store_dir)
    for job in (catalog.supplier_purchase_budget, projected_stockouts):
        report = job(spark, messy, store_dir)
        assert "raw_sales" not in str(report.inputFiles())
        assert_same_table(report, run_sql_statement(messy, job.__name__))
        assert "raw_sales" in str(job(spark, messy, store_dir, day(1)).inputFiles())


def test_backfill_matches_point_in_time_plans(spark, tables):
    plan_dates = [date(2026, 6, 30), date(2026, 7, 5), date(2026, 7, 15)]
    sale_dates_by_sku = {
        "OLDEST": [date(2024, 7, 10), date(2026, 5, 1)],
        "LAST YEAR": [
            date(2024, 7, 20),
            date(2025, 7, 1),
            date(2026, 5, 1),
            date(2026, 7, 10),
        ],
        "NEW": [date(2026, 7, 2), date(2026, 7, 6)],
    }
    sales = [
        sale(sku, dt, dt.day + 3)
        for sku, dates in sale_dates_by_sku.items()
        for dt in dates
    ]
    shared_tables = {
        "products": [product(sku) for sku in sale_dates_by_sku],
        "supplier_terms": [terms("1", 20, 10)],
        "stock_snapshots": [stock("NEW", 2, plan_date) for plan_date in plan_dates],
    }
    history = demand.plan_history_backfill(
        spark, tables(raw_sales=sales, **shared_tables)
    )
    columns = ["sku", "stock", "projected_daily_demand", "units_to_order", "status"]
    for plan_date in plan_dates:
        data_dir = tables(
            raw_sales=[row for row in sales if row["sale_date"] <= plan_date],
            **shared_tables
        )
        assert_same_rows(
            collect_sorted_rows(
                history.filter(history.plan_date == plan_date), *columns
            ),
            collect_sorted_rows(
                planning.purchase_plan(spark, data_dir, as_of=plan_date), *columns
            ),
        )


def test_backfill_overwrites_only_requested_dates(spark, one_product, store_dir):
    full_history = collect_sorted_rows(
        demand.plan_history_backfill(spark, one_product, store_dir)
    )
    partial_backfill = demand.plan_history_backfill(
        spark, one_product, store_dir, first_date=day()
    )
    assert collect_sorted_rows(partial_backfill) == full_history[1:]
    assert (
        collect_sorted_rows(Store(spark, one_product, store_dir).read("plan_history"))
        == full_history
    )

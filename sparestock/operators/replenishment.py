"""Replenishment calculations: the seasonal purchase plan and the non-seasonal traffic light."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, isnull, lit, when

from sparestock.config import (
    DEFAULT_LEAD_DAYS,
    DEFAULT_SAFETY_DAYS,
    UNLIMITED_COVER_DAYS,
    REVIEW_DAYS,
)
from sparestock.functions.numbers import (
    cents,
    clip_at_zero,
    null_to_zero,
    settled,
    whole,
)
from sparestock.operators.keys import get_latest_records
from sparestock.operators.master import current_products
from sparestock.operators.skew import skew_aware_join, with_row_number

# Plan statuses keyed by priority, most urgent first.
STATUSES = {
    1: "CRITICO",
    2: "REORDEN",
    3: "OK",
    4: "AGOTADO SIN VENTAS",
    5: "SIN MOVIMIENTO",
    6: "FALTAN DATOS",
    7: "REVISAR",
}
CRITICAL, REORDER, COVERED, SOLD_OUT, IDLE, MISSING_TERMS, REVIEW = STATUSES

BASE_COLUMNS = """
    supplier sku product_name category stock daily_demand units_90d_direct units_90d_bundles
    units_90d last_sale lead_days safety_days warehouse_detail cost""".split()
PLAN_COLUMNS = """
    supplier sku product_name category stock daily_demand projected_daily_demand units_90d
    units_90d_direct units_90d_bundles seasonal_coef lead_days safety_days days_of_cover
    units_to_order warehouse_detail net_cost peak_units peak_month sales_rank status priority
    computed_at""".split()
TRAFFIC_LIGHT_COLUMNS = """
    sku stock daily_demand total_units sale_days days_of_cover lead_days safety_days reorder_point
    suggested_units light supplier_id planning_status supplier_name last_sync last_sale
    computed_at""".split()


def planning_base(
    products: DataFrame, demand: DataFrame, stock: DataFrame
) -> DataFrame:
    """Join products to ``recent_demand`` and ``build_stock_breakdown``; missing metrics are 0."""
    metric_cols = [
        "stock",
        "daily_demand",
        "units_90d_direct",
        "units_90d_bundles",
        "units_90d",
    ]
    joined = products.join(demand, "sku_key", "left").join(stock, "sku_key", "left")
    return joined.fillna(0.0, metric_cols)


def calculate_replenishment(base: DataFrame) -> DataFrame:
    """Add projected demand, cover, units to order, status and priority to a seasonal base."""
    demand_col = "projected_daily_demand"
    coef = "ifnull(coef, 1)"
    shortfall = clip_at_zero(whole(f"{demand_col} * (lead_days + safety_days) - stock"))
    metrics = {
        "seasonal_coef": cents(coef),
        "days_of_cover": when(
            settled(demand_col) != 0, whole(f"try_divide(stock, {demand_col})")
        ),
        "units_to_order": when(isnull("lead_days"), 0).otherwise(shortfall),
        "peak_units": null_to_zero("peak_units"),
        "urgency": _base_priority(demand_col),
    }
    return (
        base.withColumn(demand_col, expr(f"daily_demand * {coef}"))
        .withColumns(metrics)
        .withColumns({"status": _stock_status(), "priority": _purchase_priority()})
        .drop("urgency")
    )


def _is_depleted_within(days_expr: str, demand_col: str) -> Column:
    """Check whether stock runs out within ``days_expr`` days at the given daily demand."""
    return settled("stock") <= settled(f"{demand_col} * ({days_expr})")


def _base_priority(demand_col: str) -> Column:
    """Return the priority based on stock and demand alone."""
    stock = settled("stock")
    has_demand = settled(demand_col) > 0
    no_demand = settled(demand_col) == 0
    return (
        when(has_demand & _is_depleted_within("lead_days", demand_col), CRITICAL)
        .when(
            has_demand & _is_depleted_within("lead_days + safety_days", demand_col),
            REORDER,
        )
        .when(has_demand, COVERED)
        .when(no_demand & (stock == 0), SOLD_OUT)
        .when(no_demand & (stock > 0), IDLE)
        .otherwise(REVIEW)
    )


def _stock_status() -> Column:
    """Return the status label. A missing lead time takes precedence so that it gets filled in."""
    status_code = when(isnull("lead_days"), MISSING_TERMS).otherwise(col("urgency"))
    return element_at(lit([*STATUSES.values()]), status_code)


def _purchase_priority() -> Column:
    """Return the purchase priority. A missing lead time only overrides ``REVIEW``."""
    urgency = col("urgency")
    return when(isnull("lead_days") & (urgency == REVIEW), MISSING_TERMS).otherwise(
        urgency
    )


def with_supplier_sales_rank(plan: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add ``sales_rank``, ranking each supplier's products by 90-day units sold."""
    order_by = [settled("units_90d").desc(), "sku"]
    return with_row_number(plan, "sales_rank", order_by, ["supplier"], max_rows)


def purchase_plan(
    plan: DataFrame, run_at: datetime, max_rows: int | None = None
) -> DataFrame:
    """Rank and timestamp the output of ``calculate_replenishment`` for publication."""
    selected = plan.select([name for name in plan.columns if name in PLAN_COLUMNS])
    ranked = with_supplier_sales_rank(selected, max_rows)
    return ranked.withColumn("computed_at", lit(run_at)).select(PLAN_COLUMNS)


def with_reorder_points(
    demand: DataFrame, products: DataFrame, supplier_terms: DataFrame
) -> DataFrame:
    """Add the supplier, its terms and the ``reorder_point`` to SKUs with a ``daily_demand``.

    Supplier ids must match exactly in this join. Missing terms fall back to the defaults.
    """
    product_attrs = current_products(products).select(
        "sku_key", "supplier_id", "planning_status"
    )
    latest_terms = get_latest_records(supplier_terms, "supplier_id").drop("row_id")
    return (
        demand.join(
            skew_aware_join(product_attrs, latest_terms, "supplier_id"),
            "sku_key",
            "left",
        )
        .fillna({"lead_days": DEFAULT_LEAD_DAYS, "safety_days": DEFAULT_SAFETY_DAYS})
        .withColumn("reorder_point", whole("daily_demand * (lead_days + safety_days)"))
    )


def stock_traffic_light(
    stock_totals: DataFrame,
    sales_totals: DataFrame,
    products: DataFrame,
    supplier_terms: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Compute a status and order quantity per ``stock_by_sku`` row from ``sales_by_sku`` demand."""
    stock_with_demand = (
        stock_totals.withColumnRenamed("available", "stock")
        .join(sales_totals, "sku_key", "left")
        .fillna(0, ["daily_demand", "total_units", "sale_days"])
    )
    demand_col = "daily_demand"
    no_demand = expr("daily_demand = 0")
    cover = when(no_demand, UNLIMITED_COVER_DAYS).otherwise(
        whole(f"try_divide(stock, {demand_col})")
    )
    shortfall = whole(
        f"{demand_col} * (lead_days + safety_days + {REVIEW_DAYS}) - stock"
    )
    light = (
        when(no_demand, "SIN_MOVIMIENTO")
        .when(_is_depleted_within("lead_days", demand_col), "ROJO")
        .when(_is_depleted_within("lead_days + safety_days", demand_col), "AMARILLO")
        .otherwise("VERDE")
    )
    derived_cols = {
        "sku": col("sku_key"),
        "days_of_cover": cover,
        "suggested_units": clip_at_zero(shortfall),
        "light": light,
        "computed_at": lit(run_at),
    }
    with_terms = with_reorder_points(stock_with_demand, products, supplier_terms)
    return with_terms.withColumns(derived_cols).select(TRAFFIC_LIGHT_COLUMNS)

"""Backtest the reorder policy against last year's sales.

Each day's stock depends on the previous day, so each product's days are aggregated sequentially
over an array in one row. The row size is bounded by the number of days, regardless of sales volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, lit

from sparestock.config import (
    DEFAULT_LEAD_DAYS,
    DEFAULT_SAFETY_DAYS,
    DEMAND_DAYS,
    REVIEW_DAYS,
)
from sparestock.functions.dates import in_period
from sparestock.functions.numbers import round_to_micros_sql, round_to_integer_sql
from sparestock.operators.staging import aggregate_daily_units
from sparestock.parallel import spread

REPLAYED_DAYS = 365
HISTORY_DAYS = DEMAND_DAYS + REPLAYED_DAYS


def simulate_reorder_policy(
    products: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Simulate lost sales, orders and mean stock per product sold in the year before ``as_of``.

    Due orders arrive at the start of each day. If the inventory position (stock plus open orders)
    is at or below the reorder point, an order raises it to the target. Both levels are based on
    trailing 90-day demand. Stock starts at the target, and unmet demand is lost.
    """
    policy_params = products.selectExpr(
        "sku_key",
        "sku",
        f"greatest(ifnull(lead_days, {DEFAULT_LEAD_DAYS}), 1) as lead",
        f"ifnull(safety_days, {DEFAULT_SAFETY_DAYS}) as safety",
    )
    trailing_demand = (
        f"aggregate(slice(demand, 1, {DEMAND_DAYS}), 0d, (sum, units) -> sum + units)"
    )
    initial_state = f"""named_struct(
        'recent', {trailing_demand}, 'stock', {round_to_integer_sql(_target_stock_sql(trailing_demand))}, 'on_order', 0d,
        'due', cast(array() as array<struct<day: bigint, units: double>>),
        'lost', 0d, 'short_days', 0, 'orders', 0, 'stock_days', 0d)"""
    days = f"sequence({DEMAND_DAYS}, {HISTORY_DAYS - 1})"
    final_state = expr(
        f"aggregate({days}, {initial_state}, (was, day) -> {_daily_transition_sql()})"
    )
    simulated = (
        _build_demand_series(sales, as_of)
        .join(policy_params, "sku_key")
        .withColumn("year", final_state)
    )
    return simulated.selectExpr(
        "sku",
        "demand_units",
        "year.lost as lost_units",
        "year.short_days",
        "year.orders as orders_placed",
        f"year.stock_days / {REPLAYED_DAYS} as mean_stock",
    )


def _build_demand_series(sales: DataFrame, as_of: date) -> DataFrame:
    """Build each SKU's zero-filled daily ``demand`` array and its total for the simulated year."""
    start_date = as_of - timedelta(days=HISTORY_DAYS)
    daily = aggregate_daily_units(
        sales.filter(in_period("sale_date", start_date, as_of))
    )
    daily = daily.withColumn("day", datediff("sale_date", lit(start_date)))
    series = (
        spread(daily, "sku_key")
        .groupBy("sku_key")
        .agg(
            expr("sort_array(collect_list(struct(day, units))) as sold"),
            expr(f"sum(if(day >= {DEMAND_DAYS}, units, null)) as demand_units"),
        )
    )
    gap_days = "sale.day - ifnull(get(sold, n - 1).day, -1) - 1"
    zero_filled = f"""flatten(transform(sold, (sale, n) -> array_repeat(0d, {gap_days}) || array(sale.units)))
        || array_repeat(0d, {HISTORY_DAYS - 1} - element_at(sold, -1).day)"""
    return series.dropna().selectExpr(
        "sku_key", "demand_units", f"{zero_filled} as demand"
    )


def _target_stock_sql(trailing_demand: str) -> str:
    return f"greatest({trailing_demand} / {DEMAND_DAYS} * (lead + safety + {REVIEW_DAYS}), 0d)"


def _daily_transition_sql() -> str:
    """Build the SQL that derives the state after ``day`` from the previous day's state, ``was``."""
    inventory_position = "(was.stock + was.on_order)"
    reorder_point = f"was.recent / {DEMAND_DAYS} * (lead + safety)"
    shortfall = round_to_integer_sql(
        f"{_target_stock_sql('was.recent')} - {inventory_position}"
    )
    bindings = {
        "arrived": "if(get(was.due, 0).day = day, was.due[0].units, 0d)",
        "ordered": f"if({round_to_micros_sql(inventory_position)} <= {round_to_micros_sql(reorder_point)}, {shortfall}, 0d)",
        "left_over": "was.stock + arrived - demand[day]",
    }
    state = f"""named_struct(
        'recent', was.recent + demand[day] - demand[day - {DEMAND_DAYS}],
        'stock', greatest(left_over, 0d),
        'on_order', was.on_order - arrived + greatest(ordered, 0d),
        'due', filter(
            was.due || array(named_struct('day', day + lead, 'units', ordered)),
            order -> order.day > day and order.units > 0),
        'lost', was.lost + greatest(-left_over, 0d),
        'short_days', was.short_days + int({round_to_micros_sql("left_over")} < 0),
        'orders', was.orders + int(ordered > 0),
        'stock_days', was.stock_days + greatest(left_over, 0d))"""
    # SQL has no local variables, so bind each intermediate value as a lambda argument.
    for name, value in reversed(bindings.items()):
        state = f"transform(array({value}), {name} -> {state})[0]"
    return state

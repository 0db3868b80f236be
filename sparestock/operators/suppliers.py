"""Supplier delivery performance metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    split,
    try_divide,
    when,
)

from sparestock.functions.numbers import total
from sparestock.functions.text import key_or_empty
from sparestock.operators.invoices import NOTE_SEPARATOR
from sparestock.operators.orders import OrderBook, is_open, get_latest_order_headers


def build_supplier_scorecard(order_book: OrderBook, as_of: date) -> DataFrame:
    """Summarize each supplier's overdue orders, fill rate on orders past their ETA, and open value."""
    order_totals = (
        order_book.lines.fillna(0, ["ordered", "received"])
        .groupBy("order_id")
        .agg(
            expr("sum(ordered) as ordered"),
            expr("sum(least(received, ordered)) as delivered"),
            expr("sum(greatest(ordered - received, 0) * net_cost) as outstanding"),
        )
    )
    days_late = datediff(lit(as_of), "eta")
    is_past_eta = days_late > 0
    is_overdue = is_past_eta & is_open()
    orders = get_latest_order_headers(order_book.orders).join(
        order_totals, "order_id", "left"
    )
    return orders.groupBy(key_or_empty("supplier").alias("supplier")).agg(
        count("*").alias("total_orders"),
        count_if(is_open()).alias("open_orders"),
        count_if(is_overdue).alias("overdue_orders"),
        F.max(when(is_overdue, days_late)).alias("max_days_overdue"),
        try_divide(
            total("delivered", is_past_eta), total("ordered", is_past_eta)
        ).alias("fill_rate"),
        total("outstanding", is_open()).alias("open_value"),
    )


def calculate_observed_lead_times(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each supplier's actual lead time (order to first invoice) with the promised one.

    The exact percentiles keep one counter per distinct lead time, so their memory use does not
    depend on a supplier's order count.
    """
    order_refs = ledger.select(
        explode(split("orders_note", NOTE_SEPARATOR)).alias("order_id"), "processed_on"
    )
    deliveries = order_refs.groupBy("order_id").agg(
        F.min("processed_on").alias("delivered_on")
    )
    delivered_orders = get_latest_order_headers(orders).join(deliveries, "order_id")
    valid_orders = delivered_orders.filter(
        "eta is not null and order_date <= delivered_on"
    )
    return valid_orders.groupBy(key_or_empty("supplier").alias("supplier")).agg(
        count("*").alias("deliveries"),
        expr("percentile(datediff(delivered_on, order_date), 0.5) as median_days"),
        expr("percentile(datediff(delivered_on, order_date), 0.9) as p90_days"),
        expr("avg(datediff(eta, order_date)) as promised_days"),
        expr("avg(int(delivered_on <= eta)) as on_time_share"),
    )

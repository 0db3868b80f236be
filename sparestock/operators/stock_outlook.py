"""Stock valuation, stockout projections and overstock detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from sparestock.functions.numbers import MICROS_PER_UNIT, null_to_zero, settled, total
from sparestock.operators.keys import stack
from sparestock.operators.orders import OrderBook, get_dated_lines, get_queue_max_rows
from sparestock.operators.skew import skew_aware_join, with_running_totals
from sparestock.operators.staging import firm_sales
from sparestock.operators.stock import stock_by_sku

OUTLOOK_DAYS = 180


def project_stockouts(
    plan: DataFrame,
    open_lines: DataFrame,
    as_of: date,
    horizon_days: int = OUTLOOK_DAYS,
) -> DataFrame:
    """Project the stockout date and shortfall of each product with demand.

    Expected deliveries count as supply unless they are overdue. The balance falls linearly between
    deliveries, so each interval is solved in closed form instead of generating a row per day.
    """
    pending_lines = open_lines.filter(
        (col("eta") >= as_of) & expr("ordered > received")
    )
    deliveries = (
        pending_lines.groupBy("sku_key", datediff("eta", lit(as_of)).alias("day"))
        .agg(expr("sum(ordered - received) as units"))
        .groupBy("sku_key")
        .agg(
            expr("sum(if(day = 0, units, 0)) as due_today"),
            expr("collect_list(if(day > 0, struct(day, units), null)) as due_later"),
        )
    )
    delivery_window = Window.partitionBy("sku_key").orderBy("day")
    intervals = (
        plan.filter(settled("projected_daily_demand") > 0)
        .join(deliveries, "sku_key", "left")
        .selectExpr(
            "sku_key",
            "sku",
            "stock + ifnull(due_today, 0) as stock",
            "projected_daily_demand as rate",
            "inline(array_append(ifnull(due_later, array()), struct(0 as day, 0L as units)))",
        )
        .withColumn("supply", col("stock") + F.sum("units").over(delivery_window))
        .withColumn("next_day", lead("day").over(delivery_window))
    )
    # A shortage starts when the rounded balance is negative, so add half of the last decimal place.
    days_of_cover = (col("supply") + 0.5 / MICROS_PER_UNIT) / col("rate")
    first_short_day = ceil(
        least(greatest(days_of_cover, col("day")), lit(horizon_days + 1))
    ).cast("int")
    shortages = intervals.withColumns(
        {
            "first_short": first_short_day,
            "last_short": least(col("next_day") - 1, lit(horizon_days)),
        }
    ).filter("first_short <= last_short")
    return shortages.groupBy("sku_key", "sku").agg(
        date_add(lit(as_of), F.min("first_short")).alias("stockout_date"),
        expr("int(sum(last_short - first_short + 1)) as short_days"),
        ceil(settled("max(rate * last_short - supply)")).alias("worst_shortfall"),
        date_add(lit(as_of), F.min("next_day")).alias("next_delivery"),
    )


def find_lines_to_expedite(
    stockouts: DataFrame, open_lines: DataFrame, as_of: date
) -> DataFrame:
    """Return late or undated open lines for the SKUs in ``project_stockouts``, with the reason."""
    reason = (
        when(isnull("eta"), "undated")
        .when(col("eta") < as_of, "overdue")
        .when(col("eta") > col("stockout_date"), "too_late")
    )
    outstanding = skew_aware_join(
        open_lines.filter("ordered > received"), stockouts, "sku_key", "inner"
    )
    return outstanding.filter(reason.isNotNull()).select(
        "line_id",
        "order_id",
        "supplier",
        "sku",
        expr("ordered - received as outstanding"),
        "eta",
        "stockout_date",
        "worst_shortfall",
        reason.alias("reason"),
    )


def calculate_overstock_value(
    plan: DataFrame, sales: DataFrame, as_of: date, horizon_days: int = OUTLOOK_DAYS
) -> DataFrame:
    """Return stock exceeding ``horizon_days`` of projected demand, its cost and days since last sale."""
    past_sales = firm_sales(sales).filter(col("sale_date") <= as_of)
    last_sold = past_sales.groupBy("sku_key").agg(F.max("sale_date").alias("last_sold"))
    excess_sql = f"stock - {horizon_days} * greatest(projected_daily_demand, 0)"
    return (
        plan.filter(settled(excess_sql) > 0)
        .join(last_sold, "sku_key", "left")
        .select(
            "sku",
            "supplier",
            "stock",
            expr(f"{excess_sql} as excess_units"),
            expr(f"({excess_sql}) * net_cost as excess_value"),
            when(settled("projected_daily_demand") > 0, "slow")
            .otherwise("dead")
            .alias("kind"),
            datediff(lit(as_of), "last_sold").alias("idle_days"),
        )
    )


def calculate_stock_valuation(
    snapshot: DataFrame, order_book: OrderBook, as_of: date
) -> DataFrame:
    """Calculate the FIFO cost and age of stock on hand by allocating it to the newest received lots."""
    on_hand = stock_by_sku(snapshot).filter("on_hand > 0").select("sku_key", "on_hand")
    received_lines = get_dated_lines(order_book).filter(
        (col("received") > 0) & (col("order_date") <= as_of)
    )
    lots = skew_aware_join(
        received_lines.select(
            "sku_key", "order_date", "line_id", "received", "net_cost"
        ),
        on_hand,
        "sku_key",
        "inner",
    )
    newest_first = [desc("order_date"), desc("line_id")]
    cumulative_lots = with_running_totals(
        lots,
        {"piled": col("received")},
        newest_first,
        ["sku_key"],
        get_queue_max_rows(order_book),
    )
    allocations = cumulative_lots.withColumn(
        "placed", expr("least(received, on_hand - (piled - received))")
    )
    units = col("placed")
    age_days = datediff(lit(as_of), "order_date")
    return (
        stack([on_hand, allocations.filter("placed > 0")])
        .groupBy("sku_key")
        .agg(
            F.max("on_hand").alias("on_hand"),
            total(units).alias("traced_units"),
            total(units * null_to_zero("net_cost")).alias("stock_value"),
            try_divide(F.sum(units * age_days), F.sum(units)).alias("mean_age_days"),
        )
    )

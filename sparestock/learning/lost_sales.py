"""Estimation of sales lost to stockouts."""

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    ifnull,
    isnull,
    try_divide,
    weekday,
)

from sparestock.config import DEMAND_DAYS
from sparestock.functions.dates import in_period
from sparestock.functions.numbers import clip_at_zero, settled, total
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.staging import firm_sales
from sparestock.sources.tables import create_small_df

# Weight of a day with unknown stock in the sales rate estimate, relative to an in-stock day.
UNKNOWN_DAY_WEIGHT = 0.25


def stockout_corrected_demand(
    products: DataFrame,
    sales: DataFrame,
    snapshots: DataFrame,
    dates: Sequence[date],
    as_of: date,
    days: int = DEMAND_DAYS,
) -> DataFrame:
    """Estimate stockout-corrected daily demand per planned product for the ``days`` before ``as_of``.

    Demand is censored on days that start out of stock, so ``in_stock_rate`` is estimated from days
    that start in stock. Days without a snapshot are included at a lower weight, so that a product
    that is out of stock in every snapshot still gets an estimate. Days are weighted by weekday
    sales activity, so a closed Sunday adds no lost sales. ``lost_units`` is the expected sales at
    that rate on stockout days minus the actual sales, clipped at zero.
    """
    start = as_of - timedelta(days=days)
    period_sales = firm_sales(sales.filter(in_period("sale_date", start, as_of)))
    observed_dates = [day for day in dates if start <= day < as_of]
    activity = _compute_weekday_weights(
        period_sales, [start + timedelta(days=n) for n in range(days)]
    )
    observed_activity = sum(activity[day] for day in observed_dates)
    calendar = create_small_df(
        sales.sparkSession,
        [(day, activity[day]) for day in observed_dates],
        "day date, activity double",
    )

    stock_levels = with_sku_key(
        snapshots.filter(in_period("snapshot_date", start, as_of))
    )
    events = [
        period_sales.selectExpr("sku_key", "sale_date as day", "quantity"),
        stock_levels.selectExpr(
            "sku_key", "snapshot_date as day", "available as stock"
        ),
    ]
    in_stock = settled("stock") > 0
    stock_unknown = isnull("activity")
    totals = (
        stack(events)
        .groupBy("sku_key", "day")
        .agg(total("quantity").alias("units"), total("stock").alias("stock"))
        .join(broadcast(calendar), "day", "left")
        .groupBy("sku_key")
        .agg(
            F.sum("units").alias("units_sold"),
            total("units", in_stock).alias("units_in_stock"),
            total("units", stock_unknown).alias("units_unknown"),
            count_if(in_stock).alias("days_in_stock"),
            total("activity", in_stock).alias("activity_in_stock"),
        )
    )

    weighted_units = expr(f"units_in_stock + {UNKNOWN_DAY_WEIGHT} * units_unknown")
    weighted_days = settled(
        f"activity_in_stock + {UNKNOWN_DAY_WEIGHT * (days - observed_activity)}"
    )
    rate = ifnull(try_divide(weighted_units, weighted_days), col("units_sold") / days)
    stockout_demand = f"in_stock_rate * ({observed_activity} - activity_in_stock)"
    lost_units = settled(
        f"{stockout_demand} - (units_sold - units_in_stock - units_unknown)"
    )
    return (
        products.join(totals, "sku_key", "left")
        .fillna(0, totals.columns)
        .withColumn("in_stock_rate", rate)
        .withColumn("lost_units", clip_at_zero(lost_units))
        .selectExpr(
            "sku",
            f"{len(observed_dates)} as observed_days",
            f"int({len(observed_dates)} - days_in_stock) as stockout_days",
            "units_sold",
            "in_stock_rate",
            "lost_units",
            f"units_sold / {days} as daily_demand",
            f"(units_sold + lost_units) / {days} as corrected_daily_demand",
        )
    )


def _compute_weekday_weights(sales: DataFrame, period: list[date]) -> dict[date, float]:
    """Weight each date by its weekday's average sales line count relative to the daily average.

    A date's own line count would understate demand when many products are out of stock.
    """
    line_counts = Counter(dict(sales.groupBy(weekday("sale_date")).count().collect()))
    day_counts = Counter(day.weekday() for day in period)
    mean_lines = max(line_counts.total(), 1) / len(period)
    return {
        day: line_counts[day.weekday()] / day_counts[day.weekday()] / mean_lines
        for day in period
    }

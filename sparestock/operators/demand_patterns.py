"""Demand volume, variability and intermittency per SKU."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    ifnull,
    isnotnull,
    lead,
    lit,
    median,
    month,
    row_number,
    unix_date,
    when,
)

from sparestock.functions.dates import in_period, month_start
from sparestock.functions.numbers import zero_padded_stddev, settled
from sparestock.operators.master import current_products
from sparestock.operators.skew import with_running_totals
from sparestock.operators.staging import aggregate_daily_units, firm_sales
from sparestock.sources.scratch import materialize

ROLLING_DAYS = (7, 30, 90)

# Class upper bounds: revenue share of higher-ranked SKUs (ABC) and coefficient of variation (XYZ).
A_SHARE, B_SHARE = 0.8, 0.95
X_VARIATION, Y_VARIATION = 0.5, 1.0

# The standard normal quantile of a 95% service level.
SERVICE_FACTOR = 1.645


def rolling_demand(sales: DataFrame) -> DataFrame:
    """Return trailing 7, 30 and 90-day unit totals per SKU and sale date, including that date."""
    daily_units = aggregate_daily_units(sales).withColumn(
        "day_number", unix_date("sale_date")
    )
    sku_window = Window.partitionBy("sku_key").orderBy("day_number")
    rolling_sums = {
        f"units_{days}d": F.sum("units").over(sku_window.rangeBetween(1 - days, 0))
        for days in ROLLING_DAYS
    }
    return daily_units.withColumns(rolling_sums).drop("day_number")


def abc_xyz_classes(sales: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Classify SKUs by revenue (ABC) and variability (XYZ) over the last twelve full months."""
    period_sales = sales.filter(
        in_period("sale_date", month_start(as_of, -12), month_start(as_of))
    )
    demand_stats = (
        firm_sales(period_sales)
        .groupBy("sku_key", month("sale_date"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("sku_key")
        .agg(
            F.sum("units").alias("units"),
            zero_padded_stddev("units", 12).alias("deviation"),
        )
    )
    sku_metrics = materialize(
        demand_stats.join(
            current_products(products).filter("price > 0"), "sku_key"
        ).selectExpr(
            "sku_key",
            "units * price as revenue",
            "deviation / (units / 12) as variation",
        )
    )
    sku_count, total_revenue = sku_metrics.agg(count("*"), F.sum("revenue")).first()
    sort_order = [settled("revenue").desc(), "sku_key"]
    ranked = with_running_totals(
        sku_metrics, {"so_far": col("revenue")}, sort_order, max_rows=sku_count
    )
    preceding_share = settled("(so_far - revenue) / all_revenue")
    variation = settled("variation")
    return ranked.withColumn("all_revenue", lit(total_revenue).cast("double")).select(
        "sku_key",
        "revenue",
        expr("so_far / all_revenue as cumulative_share"),
        _assign_class(
            "ABC", preceding_share < A_SHARE, preceding_share < B_SHARE
        ).alias("abc"),
        "variation",
        _assign_class("XYZ", variation <= X_VARIATION, variation <= Y_VARIATION).alias(
            "xyz"
        ),
    )


def _assign_class(
    labels: str, in_first_class: Column, in_second_class: Column
) -> Column:
    return (
        when(in_first_class, labels[0])
        .when(in_second_class, labels[1])
        .otherwise(labels[2])
    )


def calculate_safety_stock(
    sales: DataFrame, products: DataFrame, as_of: date, lookback_days: int = 365
) -> DataFrame:
    """Calculate each product's safety stock from its daily demand variability and lead time."""
    period_sales = sales.filter(
        in_period("sale_date", as_of - timedelta(days=lookback_days), as_of)
    )
    demand_stats = (
        aggregate_daily_units(period_sales)
        .groupBy("sku_key")
        .agg(
            (F.sum("units") / lookback_days).alias("mean_units"),
            zero_padded_stddev("units", lookback_days).alias("deviation"),
        )
    )
    safety_units = f"{SERVICE_FACTOR} * deviation * sqrt(lead_days)"
    needed_days = f"{safety_units} / mean_units"
    return (
        products.filter("lead_days > 0")
        .join(demand_stats, "sku_key")
        .select(
            "sku",
            "lead_days",
            "safety_days",
            "mean_units",
            "deviation",
            expr(safety_units).alias("safety_units"),
            expr(needed_days).alias("needed_days"),
            ifnull(col("safety_days") < settled(needed_days), lit(True)).alias(
                "too_low"
            ),
        )
    )


def detect_demand_spikes(
    sales: DataFrame, min_days: int = 20, mad_multiplier: float = 10
) -> DataFrame:
    """Return the days on which a SKU's sales far exceeded its daily median.

    Distance is measured in median absolute deviations (MAD), which are robust to the spike itself.
    """
    sku_window = Window.partitionBy("sku_key")
    daily_units = aggregate_daily_units(sales).withColumn(
        "sale_days", count("*").over(sku_window)
    )
    daily_stats = (
        daily_units.filter(col("sale_days") >= min_days)
        .withColumn("median_units", median("units").over(sku_window))
        .withColumn(
            "deviation", median(expr("abs(units - median_units)")).over(sku_window)
        )
    )
    threshold = col("median_units") + mad_multiplier * greatest("deviation", lit(1))
    return daily_stats.filter(col("units") > threshold).drop("sale_days")


def forecast_intermittent_demand(
    sales: DataFrame, as_of: date, alpha: float = 0.1
) -> DataFrame:
    """Forecast with Croston's method: smoothed demand size divided by smoothed demand interval.

    Exponential smoothing is a weighted sum, in which a value followed by n others has weight
    alpha * (1 - alpha) ** n and the initial value takes the remaining weight. It can therefore be
    computed as an aggregation instead of a loop over each SKU's days.
    """
    recency_window = Window.partitionBy("sku_key").orderBy(desc("sale_date"))
    daily_units = aggregate_daily_units(
        sales.filter(col("sale_date") <= as_of)
    ).withColumns(
        {
            "decay": F.pow(1 - alpha, row_number().over(recency_window) - 1),
            "gap": datediff("sale_date", lead("sale_date").over(recency_window)),
            "has_earlier_gap": lead("sale_date", 2).over(recency_window).isNotNull(),
        }
    )
    size_weight = col("decay") * when(isnotnull("gap"), alpha).otherwise(1)
    interval_weight = col("decay") * when(col("has_earlier_gap"), alpha).otherwise(1)
    smoothed = daily_units.groupBy("sku_key").agg(
        count("*").alias("sale_days"),
        F.sum(size_weight * col("units")).alias("smoothed_size"),
        F.sum(interval_weight * col("gap")).alias("smoothed_gap"),
    )
    forecast = expr("smoothed_size / smoothed_gap")
    return smoothed.filter("sale_days >= 2").withColumn("daily_forecast", forecast)

"""Demand rates from the sales history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from sparestock.config import DEMAND_DAYS
from sparestock.functions.numbers import cents, null_to_zero
from sparestock.operators.keys import with_sku_key
from sparestock.operators.skew import skew_aware_join
from sparestock.operators.staging import FIRM_SALE


def demand_start(as_of: date) -> date:
    """Return the first day of the lookback window for recent demand."""
    return as_of - timedelta(days=DEMAND_DAYS)


def sales_totals(sales: DataFrame, cutoffs: Sequence[date] = ()) -> DataFrame:
    """Pre-aggregate sales by SKU and month, splitting months at each cutoff date.

    A model whose lookback starts at a cutoff gives the same result on these rows as on the sales
    lines, so one scan can serve all models. Days with a firm sale are counted with an integer
    bitmask, which unlike a distinct count does not shuffle one row per day.
    """
    sale_date = col("sale_date")
    dated_sales = with_sku_key(sales.filter(sale_date.isNotNull()))
    by_period = dated_sales.withColumn(
        "firm_day", when(F.expr(FIRM_SALE), sale_date)
    ).groupBy(
        "sku_key",
        trunc(sale_date, "month"),
        *(sale_date >= cutoff for cutoff in cutoffs),
    )
    aggregations = {
        "sale_date": "max(sale_date)",
        "quantity": "sum(quantity)",
        "firm_units": "sum(if(firm_day is null, null, quantity))",
        "firm_days": "bit_count(bit_or(shiftleft(1L, day(firm_day))))",
        "first_firm_day": "min(firm_day)",
        "last_firm_day": "max(firm_day)",
    }
    totals = by_period.agg(
        *(F.expr(f"{expr} as {name}") for name, expr in aggregations.items())
    )
    return totals.select("sku_key", *aggregations)


def sales_by_sku(totals: DataFrame) -> DataFrame:
    """Aggregate firm ``sales_totals`` per SKU, with the daily rate from first to last sale."""
    by_sku = totals.filter("firm_days > 0").groupBy("sku_key")
    lifetime_totals = by_sku.agg(
        F.sum("firm_days").alias("sale_days"),
        F.sum("firm_units").alias("total_units"),
        F.min("first_firm_day").alias("first_sale"),
        F.max("last_firm_day").alias("last_sale"),
    )
    daily_rate = "total_units / (datediff(last_sale, first_sale) + 1)"
    return lifetime_totals.withColumn("daily_demand", cents(daily_rate))


def direct_demand(sales: DataFrame, as_of: date) -> DataFrame:
    """Sum units per SKU since 90 days before ``as_of``, including quotes and negative lines."""
    recent_sales = with_sku_key(sales.filter(col("sale_date") >= demand_start(as_of)))
    direct_totals = recent_sales.groupBy("sku_key").agg(
        F.sum("quantity").alias("units_90d_direct"),
        F.max("sale_date").alias("last_sale"),
    )
    # Always true. Keeps the column in every consumer's plan, so they share one scan and shuffle.
    return direct_totals.filter("last_sale is not null")


def bundle_demand(
    direct_totals: DataFrame, bundles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the component units sold through the bundles in ``direct_demand``, one level deep.

    Sales are pre-aggregated per bundle, so each component row joins to one row, not to every sale.
    """
    bundle_sales = skew_aware_join(
        with_sku_key(bundles, "bundle_sku"), direct_totals, "sku_key", "inner"
    )
    components = with_sku_key(bundle_sales.drop("sku_key"), "component_sku")
    return components.groupBy("sku_key", *by).agg(
        F.expr("sum(units_90d_direct * units_per_bundle) as units_90d_bundles")
    )


def recent_demand(direct_totals: DataFrame, bundled_totals: DataFrame) -> DataFrame:
    """Return direct plus bundled units and their daily rate for every SKU with direct sales."""
    return with_daily_demand(
        direct_totals.join(bundled_totals, "sku_key", "left")
    ).select(
        "sku_key",
        "units_90d_direct",
        "units_90d_bundles",
        "units_90d",
        "daily_demand",
        "last_sale",
    )


def with_daily_demand(df: DataFrame) -> DataFrame:
    """Add direct plus bundled units and their daily rate. Both are null if direct units are."""
    bundled_units = null_to_zero("units_90d_bundles")
    total_units = col("units_90d_direct") + bundled_units
    return df.withColumns(
        {
            "units_90d_bundles": bundled_units,
            "units_90d": total_units,
            "daily_demand": total_units / DEMAND_DAYS,
        }
    )

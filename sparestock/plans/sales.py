"""Jobs for exact sales reports and approximate ones with stated error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import sales_reports, sketches
from sparestock.operators.keys import drop_sku_key
from sparestock.plans.orders import read_order_book
from sparestock.sources.store import Store


def sales_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by month, product category and channel, with subtotals and a grand total."""
    store = Store(spark, data_dir, store_dir)
    return sales_reports.build_sales_rollup(
        store.read("raw_sales"), store.read("products")
    )


def cost_of_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Calculate monthly cost of sales per SKU, using the purchase cost as of each sale date."""
    store = Store(spark, data_dir, store_dir)
    costs = sales_reports.calculate_cost_of_sales(
        store.read("raw_sales"), read_order_book(store)
    )
    return drop_sku_key(costs)


def return_rates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Calculate net demand and return rate per SKU over the last year."""
    store = Store(spark, data_dir, store_dir)
    rates = sales_reports.calculate_return_rates(
        store.read("raw_sales"), store.read("raw_returns"), as_of
    )
    return drop_sku_key(rates)


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct voucher and SKU counts per category, monthly and overall, to within 5%."""
    store = Store(spark, data_dir, store_dir)
    return sketches.approx_distinct_activity(
        store.read("raw_sales"), store.read("products")
    )


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate daily demand quantiles per product category to help size safety stock."""
    store = Store(spark, data_dir, store_dir)
    return sketches.approx_demand_quantiles(
        store.read("raw_sales"), store.read("products")
    )


def approx_top_sellers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each month's top SKUs by sales line count, accurate to 0.1% of the monthly total."""
    sales = Store(spark, data_dir, store_dir).read("raw_sales")
    return drop_sku_key(sketches.approx_top_sellers(sales))

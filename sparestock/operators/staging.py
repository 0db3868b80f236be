"""Cleaned staging views of the loaded fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.operators.keys import with_sku_key

# Filter predicates for each view.
CLEAN_SALE = "sale_date is not null and sku is not null and quantity > 0"
CLEAN_RETURN = "return_date is not null and sku is not null and quantity > 0"
CLEAN_STOCK = "sku is not null and available > 0"
FIRM_SALE = f"{CLEAN_SALE} and is_quote = false"


def clean_sales(sales: DataFrame) -> DataFrame:
    """Return sales lines with a date, a SKU and a positive quantity."""
    return sales.filter(CLEAN_SALE)


def clean_returns(returns: DataFrame) -> DataFrame:
    """Return credit-note lines with a date, a SKU and a positive quantity."""
    return returns.filter(CLEAN_RETURN)


def clean_stock(snapshot: DataFrame) -> DataFrame:
    """Return the rows of a single snapshot that have a SKU and positive available stock."""
    return snapshot.filter(CLEAN_STOCK).drop("snapshot_date")


def firm_sales(sales: DataFrame) -> DataFrame:
    """Return clean sales lines where ``is_quote`` is explicitly false, with ``sku_key`` added."""
    return with_sku_key(sales.filter(FIRM_SALE))


def aggregate_daily_units(sales: DataFrame) -> DataFrame:
    """Sum firm sales into ``units`` per SKU and day.

    Each SKU has at most one row per calendar day regardless of sales volume, so downstream windows
    and medians only operate on small groups.
    """
    return (
        firm_sales(sales)
        .groupBy("sku_key", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )

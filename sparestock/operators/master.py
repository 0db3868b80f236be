"""The manually maintained product master and supplier terms, deduplicated by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ifnull, lit, struct

from sparestock.config import NO_SUPPLIER, VAT_FACTOR
from sparestock.functions.numbers import cents, null_to_zero
from sparestock.functions.text import id_stem, empty_to_null, null_to_empty, stripped
from sparestock.operators.keys import get_latest_records, with_sku_key
from sparestock.operators.skew import (
    skew_aware_join,
    salted_join,
    estimate_hot_key_salts,
)


def current_products(products: DataFrame) -> DataFrame:
    """Return the latest master record for each SKU, regardless of kind or state."""
    return get_latest_records(with_sku_key(products), "sku_key")


def supplier_name() -> Column:
    """Return the trimmed supplier name for planning and ordering, or ``NO_SUPPLIER`` if missing."""
    return ifnull(empty_to_null(stripped("supplier")), lit(NO_SUPPLIER))


def planned_products(products: DataFrame) -> DataFrame:
    """Return the active, simple products used in purchase planning, with their cost net of VAT."""
    active_products = current_products(products).filter(
        "state = 'Activo' and kind = 'Producto'"
    )
    return active_products.select(
        "sku_key",
        supplier_name().alias("supplier"),
        "sku",
        "product_name",
        "category",
        "supplier_id",
        null_to_zero("cost").alias("cost"),
        cents(f"ifnull(cost, 0) / {VAT_FACTOR}").alias("net_cost"),
    )


def with_delivery_terms(products: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Add ``lead_days`` and ``safety_days``, treating supplier IDs '12.0' and '12' as equal."""
    join_key = id_stem("supplier_id")
    latest_terms = get_latest_records(
        supplier_terms.withColumn("stem", join_key), "stem"
    )
    delivery_terms = latest_terms.select("stem", "lead_days", "safety_days")
    return skew_aware_join(
        products.withColumn("stem", join_key), delivery_terms, "stem"
    ).drop("stem")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join ``category`` from the product master on ``sku_key``, defaulting to an empty string."""
    categories = current_products(products).select("sku_key", "category")
    return skew_aware_join(df, categories, "sku_key").withColumn(
        "category", null_to_empty("category")
    )


def with_category_salted(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``with_category`` for individual sales lines, salting hot SKUs to reduce skew."""
    salts = estimate_hot_key_salts(sales_lines, "sku_key")
    categories = current_products(products).select("sku_key", "category")
    joined = salted_join(
        sales_lines, categories, "sku_key", salts, struct("voucher_id", "sale_date")
    )
    return joined.withColumn("category", null_to_empty("category"))

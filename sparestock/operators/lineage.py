"""SKU supersession chains and the demand that successors inherit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sparestock.functions.numbers import total
from sparestock.functions.text import empty_to_null, text_key
from sparestock.operators.doubling import traverse_ancestors
from sparestock.operators.keys import stack
from sparestock.operators.master import current_products
from sparestock.operators.skew import skew_aware_join
from sparestock.sources.scratch import materialize

MONTH_KEY = ["sku_key", "sale_year", "sale_month"]


def build_sku_lineage(products: DataFrame) -> DataFrame:
    """Return each SKU's root SKU and depth. Both are null if its chain leads into a cycle."""
    final_links = _build_ancestor_links(products)[-1]
    return (
        current_products(products)
        .join(final_links, "sku_key", "left")
        .selectExpr(
            "sku_key",
            "case when ended is null then sku_key when ended then ancestor end as root_sku",
            "case when ended is null then 0 when ended then depth end as depth",
            "ended is false as looped",
        )
    )


def calculate_inherited_demand(
    products: DataFrame, monthly_units: DataFrame
) -> DataFrame:
    """Combine each successor's ``monthly_sales`` with those of all its ancestors.

    Enumerating every (SKU, ancestor) pair would be quadratic in the chain length. Instead each SKU
    starts with its parent's units, and each iteration adds the units that its farthest known
    ancestor has inherited so far.
    """
    iterations = _build_ancestor_links(products)
    successors = iterations[-1].filter("ended")
    max_depth = successors.agg(F.max("depth")).first()[0] or 1
    parents = iterations[0].join(successors, "sku_key", "left_semi")
    chain_skus = parents.selectExpr(
        "explode(array(sku_key, ancestor)) as sku_key"
    ).distinct()
    own_units = materialize(
        monthly_units.join(materialize(chain_skus), "sku_key", "left_semi")
    )

    inherited_units = _propagate_ancestor_units(parents, own_units)
    for links in iterations[: (max_depth - 1).bit_length()]:
        combined = stack(
            [inherited_units, _propagate_ancestor_units(links, inherited_units)]
        )
        inherited_units = materialize(
            combined.groupBy(MONTH_KEY).agg(F.sum("units").alias("units"))
        )

    own_units = own_units.join(successors, "sku_key", "left_semi").withColumnRenamed(
        "units", "own_units"
    )
    monthly_totals = (
        stack([own_units, inherited_units])
        .groupBy(MONTH_KEY)
        .agg(
            total("own_units").alias("own_units"),
            total("units").alias("inherited_units"),
        )
    )
    return monthly_totals.withColumn("total_units", expr("own_units + inherited_units"))


def _build_ancestor_links(products: DataFrame) -> list[DataFrame]:
    """Link SKUs with a parent to their ancestors 1, 2, 4, ... levels up, stopping at the root."""
    latest_products = current_products(products)
    parent_refs = latest_products.select(
        "sku_key", empty_to_null(text_key("ancestor_sku")).alias("ancestor")
    )
    parents = skew_aware_join(
        parent_refs,
        latest_products.selectExpr("sku_key as ancestor"),
        "ancestor",
        "left_semi",
    )
    return traverse_ancestors(parents, "sku_key")


def _propagate_ancestor_units(links: DataFrame, monthly_units: DataFrame) -> DataFrame:
    """Attribute each ancestor's monthly units to the SKUs that link to it."""
    ancestor_units = monthly_units.withColumnRenamed("sku_key", "ancestor")
    return links.join(ancestor_units, "ancestor").select(*MONTH_KEY, "units")

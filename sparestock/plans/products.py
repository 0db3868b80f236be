"""Jobs for product relationships: bundles, superseded SKUs and mistyped SKUs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import baskets, bundles, lineage, sku_matching
from sparestock.operators.keys import drop_sku_key
from sparestock.plans.models import Models
from sparestock.sources.store import Store

log = logging.getLogger(__name__)


def buildable_bundles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each bundle's buildable quantity from current stock and its limiting component."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return bundles.buildable_bundles(models.store.read("bundles"), models.snapshot)


def bundle_explosion(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Expand each bundle into its leaf components, at any nesting depth.

    A bundle that is part of a cycle, or contains one that is, cannot be expanded. Such bundles are
    excluded and written to the ``looped_bundles`` table.
    """
    store = Store(spark, data_dir, store_dir)
    components, cyclic_bundles = bundles.bundle_explosion(store.read("bundles"))
    with store.change("bundle_explosion") as change:
        cyclic_count = change.replace("looped_bundles", cyclic_bundles).count()
        change.report["looped_bundles"] = cyclic_count
    if cyclic_count:
        log.warning(
            "%d bundles run into a loop; see looped_bundles in %s",
            cyclic_count,
            store.root,
        )
    return components


def bundle_candidates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    min_baskets: int = 5,
) -> DataFrame:
    """Find SKU pairs that are frequently bought together, as candidates for new bundles."""
    store = Store(spark, data_dir, store_dir)
    return baskets.bundle_candidates(
        store.read("raw_sales"), store.read("bundles"), min_baskets
    )


def sku_lineage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trace each product's supersession chain back to the original SKU."""
    return drop_sku_key(
        lineage.build_sku_lineage(Store(spark, data_dir, store_dir).read("products"))
    )


def inherited_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return monthly sales of replacement products, including those of the SKUs they supersede."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return drop_sku_key(
        lineage.calculate_inherited_demand(models.products, models.monthly_sales)
    )


def orphan_sku_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each unknown SKU in the sales history to the most likely SKU in the product master."""
    store = Store(spark, data_dir, store_dir)
    matches = sku_matching.match_orphan_skus(
        store.read("raw_sales"), store.read("products")
    )
    return drop_sku_key(matches)

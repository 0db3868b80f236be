"""Bill of materials (BOM) explosion and buildable quantities for bundles."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from sparestock.functions.numbers import settled
from sparestock.functions.text import key_or_empty
from sparestock.operators.doubling import traverse_links
from sparestock.operators.keys import stack
from sparestock.operators.skew import skew_aware_join
from sparestock.operators.stock import stock_by_sku


class BundleExplosion(NamedTuple):
    """The leaf ``parts`` of acyclic bundles, and the ``looped`` bundles excluded due to a cycle."""

    parts: DataFrame
    looped: DataFrame


def bundle_components(bundles: DataFrame) -> DataFrame:
    """Sum ``units`` per bundle and direct component, using the normalised key of each."""
    valid_rows = bundles.dropna(subset=["bundle_sku", "component_sku"])
    return valid_rows.groupBy(
        key_or_empty("bundle_sku").alias("bundle_sku"),
        key_or_empty("component_sku").alias("sku_key"),
    ).agg(F.sum("units_per_bundle").alias("units"))


def buildable_bundles(bundles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the buildable quantity and limiting component of each bundle, considered alone."""
    components = bundle_components(bundles.filter("units_per_bundle > 0"))
    stock = stock_by_sku(snapshot).select("sku_key", "available")
    buildable = floor(settled("greatest(available, 0) / units"))
    limiting_component = F.min(
        struct(buildable.alias("buildable"), col("sku_key").alias("limiting_sku"))
    )
    bundle_limits = (
        skew_aware_join(components, stock, "sku_key")
        .groupBy("bundle_sku")
        .agg(count("*").alias("components"), limiting_component.alias("scarcest"))
    )
    return bundle_limits.select("bundle_sku", "components", "scarcest.*")


def bundle_explosion(bundles: DataFrame) -> BundleExplosion:
    """Flatten nested bundles, summing ``units`` over all paths and taking the maximum ``depth``.

    Paths between the same two SKUs are merged after every iteration, so the potentially
    exponential number of paths does not affect the cost.
    """
    components = bundle_components(bundles.filter("units_per_bundle > 0"))
    bundle_keys = components.selectExpr(
        "bundle_sku as sku_key", "true as is_bundle"
    ).distinct()
    links = skew_aware_join(components, bundle_keys, "sku_key").selectExpr(
        "bundle_sku",
        "sku_key as part_sku",
        "is_bundle is null as ended",
        "units",
        "1 as depth",
    )
    expanded = traverse_links(links, _expand_nested_bundles, "bundle_sku")[-1]
    cyclic = expanded.filter("not ended").select("bundle_sku").distinct()
    return BundleExplosion(
        skew_aware_join(expanded, cyclic, "bundle_sku", "left_anti").drop("ended"),
        cyclic,
    )


def _expand_nested_bundles(links: DataFrame) -> DataFrame:
    """Replace each nested bundle with its current expansion."""
    contents = links.selectExpr(
        "bundle_sku as part_sku", "struct(part_sku, ended, units, depth) as content"
    )
    expanded = (
        links.filter("not ended")
        .join(contents, "part_sku")
        .selectExpr(
            "bundle_sku",
            "content.part_sku",
            "content.ended",
            "units * content.units as units",
            "depth + content.depth as depth",
        )
    )
    paths = stack([links.filter("ended"), expanded]).groupBy(
        "bundle_sku", "part_sku", "ended"
    )
    return paths.agg(F.sum("units").alias("units"), F.max("depth").alias("depth"))

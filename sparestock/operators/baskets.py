"""Market basket analysis: SKUs that are frequently bought together.

SKUs too rare to reach the minimum support are pruned from their baskets first.

Counts are exact, but only baskets of bounded size are collected and expanded into pairs directly.
Larger ones go through a prefix filter, as in set similarity joins, which excludes each SKU from its
few largest baskets: two SKUs that share enough baskets still co-occur in another one. Only the
candidate pairs that can still reach the minimum support are verified against the excluded baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from sparestock.functions.numbers import total
from sparestock.operators.bundles import bundle_components
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.skew import (
    compute_hot_key_salts,
    skew_aware_join,
    salted_join,
)
from sparestock.parallel import spread, calculate_task_count
from sparestock.sources.scratch import materialize

BASKET_KEYS = ["voucher_id", "account"]
PAIR_KEYS = ["sku_a", "sku_b"]

# Baskets with more lines than this count as large and are processed in blocks of about this size.
BLOCK_SKUS = 512

# Baskets are repartitioned so that each task counts about this many pairs, which fit in memory.
PAIRS_PER_TASK = 500_000


def bundle_candidates(
    sales: DataFrame,
    bundles: DataFrame,
    min_baskets: int = 5,
    block_skus: int = BLOCK_SKUS,
) -> DataFrame:
    """Return SKU pairs in at least ``min_baskets`` baskets, with lift and ``already_bundled``."""
    valid_sales = sales.filter(
        "voucher_id is not null and is_quote = false and quantity > 0"
    )
    lines = with_sku_key(valid_sales).select(*BASKET_KEYS, "sku_key")
    large_baskets = materialize(
        lines.groupBy(BASKET_KEYS).count().filter(col("count") > block_skus)
    )
    lines = _nullify_rare_skus(lines, min_baskets)
    small_basket_groups = lines.join(large_baskets, BASKET_KEYS, "left_anti").groupBy(
        BASKET_KEYS
    )
    skus = sort_array(collect_set("sku_key")).alias("skus")
    small_baskets = materialize(small_basket_groups.agg(skus))
    items = small_baskets.selectExpr("explode(skus) as sku_key")
    cooccurrences = _generate_cooccurrences(small_baskets)
    large_basket_count = large_baskets.count()
    if large_basket_count:
        large_basket_items = materialize(
            lines.dropna().join(large_baskets, BASKET_KEYS).distinct()
        )
        items = stack([items, large_basket_items])
        pairs = _count_with_large_baskets(
            cooccurrences, large_basket_items, min_baskets, block_skus
        )
    else:
        pairs = cooccurrences.groupBy(PAIR_KEYS).agg(count("*").alias("together"))
    pairs = materialize(pairs.filter(col("together") >= min_baskets))

    pairs_with_counts = _join_sku_values(
        pairs, items.groupBy("sku_key").count(), "baskets"
    )
    basket_count = small_baskets.count() + large_basket_count
    return pairs_with_counts.join(
        _find_bundled_pairs(pairs, bundles), PAIR_KEYS, "left"
    ).selectExpr(
        *PAIR_KEYS,
        "together",
        f"double(together) * {basket_count} / (double(baskets_a) * baskets_b) as lift",
        "bundled is not null as already_bundled",
    )


def _nullify_rare_skus(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Null out the key of SKUs with too few lines. Their baskets still count toward the total."""
    sku_counts = materialize(lines.groupBy("sku_key").count())
    frequent_skus = sku_counts.filter(col("count") >= min_baskets)
    joined = salted_join(
        lines,
        frequent_skus,
        "sku_key",
        compute_hot_key_salts(sku_counts),
        col("voucher_id"),
    )
    return joined.selectExpr(
        *BASKET_KEYS, "if(count is null, null, sku_key) as sku_key"
    )


def _generate_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Return one row per SKU pair in each small basket."""
    (pair_count,) = baskets.select(
        total(expr("size(skus) * (size(skus) - 1) div 2"))
    ).first()
    repartitioned = baskets.filter("size(skus) > 1").repartition(
        calculate_task_count(pair_count, PAIRS_PER_TASK), *BASKET_KEYS
    )
    exploded = repartitioned.selectExpr("skus", "posexplode(skus) as (place, sku_b)")
    return exploded.selectExpr("explode(slice(skus, 1, place)) as sku_a", "sku_b")


def _join_sku_values(pairs: DataFrame, sku_values: DataFrame, prefix: str) -> DataFrame:
    """Join a per-SKU value to both sides of each pair, as ``<prefix>_a`` and ``<prefix>_b``."""
    for side in "ab":
        pairs = skew_aware_join(
            pairs, sku_values.toDF(f"sku_{side}", f"{prefix}_{side}"), f"sku_{side}"
        )
    return pairs


def _count_with_large_baskets(
    cooccurrences: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    block_skus: int,
) -> DataFrame:
    """Count co-occurrences across small and large baskets for every candidate pair.

    Each SKU is excluded from its ``min_baskets - 1`` largest large baskets. A qualifying pair has
    that many shared baskets ranked above its smallest one, so neither SKU is excluded from that one.
    """
    size_window = Window.partitionBy("sku_key").orderBy(desc("count"), *BASKET_KEYS)
    ranked = large_basket_items.withColumn("place", row_number().over(size_window))
    excluded_items = materialize(ranked.filter(col("place") < min_baskets))
    prefix_items = large_basket_items.join(
        excluded_items, [*BASKET_KEYS, "sku_key"], "left_anti"
    ).drop("count")
    combined = stack(
        [cooccurrences, _generate_blocked_cooccurrences(prefix_items, block_skus)]
    )

    excluded_baskets = excluded_items.groupBy("sku_key").agg(
        collect_list(struct(*BASKET_KEYS))
    )
    pairs = _join_sku_values(
        combined.groupBy(PAIR_KEYS).agg(count("*").alias("met")),
        excluded_baskets,
        "skipped",
    )
    unchecked_baskets = expr("ifnull(skipped_a, array()) || ifnull(skipped_b, array())")
    candidates = pairs.filter(col("met") + size(unchecked_baskets) >= min_baskets)
    probes = candidates.select(
        *PAIR_KEYS, "met", inline_outer(array_distinct(unchecked_baskets))
    )
    for side in "ab":
        members = large_basket_items.selectExpr(
            *BASKET_KEYS, f"sku_key as sku_{side}", f"true as has_{side}"
        )
        probes = probes.join(members, [*BASKET_KEYS, f"sku_{side}"], "left")
    return probes.groupBy(PAIR_KEYS).agg(
        expr("max(met) + count_if(has_a and has_b) as together")
    )


def _generate_blocked_cooccurrences(items: DataFrame, block_skus: int) -> DataFrame:
    """Return one row per basket and pair of SKUs retained by the prefix filter.

    Each basket's SKUs are hashed into blocks, and each pair of blocks forms its own group. This
    keeps group size independent of basket size and distributes one basket across many tasks.
    """
    num_blocks = expr(f"int(ceil(count / {block_skus}))")
    blocked_items = (
        skew_aware_join(items, items.groupBy(BASKET_KEYS).count(), BASKET_KEYS)
        .withColumn("block", pmod(F.hash("sku_key"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    group_keys = [*BASKET_KEYS, "low", "high"]
    block_pairs = (
        spread(blocked_items, *group_keys)
        .groupBy(group_keys)
        .agg(
            expr("collect_list(if(block = low, sku_key, null)) as near"),
            expr("collect_list(if(block = low, null, sku_key)) as far"),
        )
    )
    exploded = block_pairs.selectExpr("*", "posexplode(near) as (place, one)")
    pairs = exploded.selectExpr(
        "one", "explode(if(low = high, slice(near, 1, place), far)) as another"
    )
    return pairs.selectExpr(
        "least(one, another) as sku_a", "greatest(one, another) as sku_b"
    )


def _find_bundled_pairs(pairs: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return the pairs that share a bundle, joining first on the SKU that is in fewer bundles."""
    components = materialize(bundle_components(bundles).drop("units"))
    pairs_with_counts = _join_sku_values(
        pairs, components.groupBy("sku_key").count(), "bundles"
    )
    ordered_pairs = pairs_with_counts.filter(
        "bundles_a > 0 and bundles_b > 0"
    ).selectExpr(
        *PAIR_KEYS,
        "if(bundles_a <= bundles_b, sku_a, sku_b) as rarer",
        "if(bundles_a <= bundles_b, sku_b, sku_a) as sku_key",
    )
    candidates = ordered_pairs.join(
        components.withColumnRenamed("sku_key", "rarer"), "rarer"
    )
    matched = candidates.join(components, ["bundle_sku", "sku_key"], "left_semi")
    return matched.selectExpr(*PAIR_KEYS, "true as bundled").distinct()

"""Tests for product, sales and stock reports on edge cases not covered by the sample data."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from sparestock.operators import baskets
from sparestock.operators.stock_history import get_stock_as_of
from sparestock.plans import products
from sparestock.plans.quality import snapshot_health
from sparestock.plans.sales import sales_rollup
from sparestock.plans.stock import stock_history_intervals, stockout_spells
from sparestock.sources.store import Store
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import bundle_component, day, product, sale, stock


@pytest.mark.parametrize("block_skus", [3, 12])
def test_pair_counts_are_exact_for_any_basket_size(spark, tables, block_skus):
    rng = Random(5)
    all_skus = [f"{n:02d}" for n in range(40)]
    basket_skus = [
        sorted(rng.sample(all_skus, size))
        for size in [40, 30, *[15] * 9, *[2, 3, 8] * 25]
    ]
    lines = [
        sale(sku, day(), 1, voucher_id=n)
        for n, skus in enumerate(basket_skus)
        for sku in skus
    ]
    store = Store(spark, tables(raw_sales=lines + lines[::7]))
    candidates = baskets.bundle_candidates(
        store.read("raw_sales"), store.read("bundles"), 5, block_skus
    )

    sku_counts = Counter(sku for skus in basket_skus for sku in skus)
    pair_counts = Counter(
        pair for skus in basket_skus for pair in combinations(skus, 2)
    )
    expected = [
        (a, b, count, count * len(basket_skus) / sku_counts[a] / sku_counts[b], False)
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    assert 0 < len(expected) < len(pair_counts)
    assert_same_rows(collect_sorted_rows(candidates), expected)


def test_large_basket_is_counted_without_generating_all_pairs(spark, tables):
    large_basket = [sale(f"S{n}", day(), 1, voucher_id=0) for n in range(50_000)]
    small_baskets = [
        sale(sku, day(), 1, voucher_id=n) for n in range(1, 5) for sku in ("S1", "S2")
    ]
    candidates = products.bundle_candidates(
        spark, tables(raw_sales=large_basket + small_baskets)
    )
    assert collect_sorted_rows(candidates, "sku_a", "sku_b", "together") == [
        ("S1", "S2", 5)
    ]


def test_bundle_explosion_sums_all_paths_and_reports_cycles(spark, tables, store_dir):
    # Each bundle contains both SKUs of the next level, giving about a million paths to each leaf.
    dag_edges = [
        bundle_component(f"{a}{n}", f"{b}{n + 1}")
        for n in range(21)
        for a in "LR"
        for b in "LR"
    ]
    cycle_edges = [
        bundle_component("X", "Y"),
        bundle_component("Y", "X"),
        bundle_component("Z", "X"),
        bundle_component("Z", "L21"),
    ]
    data_dir = tables(bundles=dag_edges + cycle_edges)
    components = products.bundle_explosion(spark, data_dir, store_dir).filter(
        "bundle_sku in ('L0', 'Z')"
    )
    assert collect_sorted_rows(components) == [
        ("L0", "L21", 2**20, 21),
        ("L0", "R21", 2**20, 21),
    ]
    cyclic_bundles = Store(spark, data_dir, store_dir).read("looped_bundles")
    assert collect_sorted_rows(cyclic_bundles) == [("X",), ("Y",), ("Z",)]


def test_sku_lineage_resolves_long_chain_to_root(spark, tables):
    chain = [product(str(n), ancestor_sku=str(n - 1)) for n in range(300)]
    cycle = [product("X", ancestor_sku="x"), product("Y", ancestor_sku="X")]
    sales = [sale(row["sku"], day(), 1) for row in chain]
    data_dir = tables(products=chain + cycle, raw_sales=sales)
    expected = [(str(n), "0", n, False) for n in range(300)] + [
        (c, None, None, True) for c in "XY"
    ]
    assert_same_rows(
        collect_sorted_rows(products.sku_lineage(spark, data_dir)), expected
    )
    inherited = collect_sorted_rows(
        products.inherited_demand(spark, data_dir), "sku", "inherited_units"
    )
    assert_same_rows(inherited, [(str(n), n) for n in range(1, 300)])


def test_orphan_skus_match_at_edit_distance_one(spark, tables):
    data_dir = tables(
        products=[product(sku) for sku in ("AAB", "ABC", "ABD")],
        raw_sales=[sale(sku, day(), 1) for sku in ("ab", "AAAB", "BAC", "ABC", " ")],
    )
    matches = products.orphan_sku_matches(spark, data_dir)
    expected = [("AAAB", 1, "AAB"), ("AB", 3, "AAB"), ("BAC", 0, None)]
    assert (
        collect_sorted_rows(matches, "sku", "candidates", "suggested_sku") == expected
    )


def test_distinct_voucher_count_is_exact_for_boundary_ids(spark, tables):
    ids = [-(2**63), -513, -512, -1, 0, 1, 63, 64, 511, 512, 2**40, 2**63 - 1]
    lines = [
        sale("A", day(), 1, voucher_id=n, account=a)
        for n in [*ids, None]
        for a in "aab"
    ]
    rollup = sales_rollup(spark, tables(raw_sales=lines))
    assert collect_sorted_rows(rollup, "level", "lines", "vouchers") == [
        (level, 39, 24) for level in range(4)
    ]


def test_snapshots_can_be_reconstructed_from_intervals(spark, messy):
    intervals = stock_history_intervals(spark, messy)
    snapshots = Store(spark, messy).read("stock_snapshots").filter("sku is not null")
    for (snapshot_date,) in collect_sorted_rows(
        snapshots.select("snapshot_date").distinct()
    ):
        restored = get_stock_as_of(intervals, snapshot_date)
        original = snapshots.filter(snapshots.snapshot_date == snapshot_date)
        assert collect_sorted_rows(restored) == collect_sorted_rows(
            original, *restored.columns
        )


def test_finds_stockout_periods_in_long_history(spark, tables):
    stockout_days = [*range(60, 70), 128, *range(195, 200)]
    snapshots = [stock("A", 0 if n in stockout_days else 1, day(n)) for n in range(200)]
    periods = stockout_spells(spark, tables(stock_snapshots=snapshots))
    expected = [(day(60), 10, False), (day(128), 1, False), (day(195), 5, True)]
    assert (
        collect_sorted_rows(periods, "first_date", "snapshots", "ongoing") == expected
    )


def test_snapshot_health_distinguishes_missing_unchanged_and_shrunk(spark, tables):
    skus_by_day = {-4: "AB", -3: "AB", -1: "A", 0: "AC"}
    snapshots = [
        stock(sku, 1, day(offset))
        for offset, skus in skus_by_day.items()
        for sku in skus
    ]
    health = snapshot_health(spark, tables(stock_snapshots=snapshots))
    findings = [
        finding
        for _, finding in collect_sorted_rows(health, "snapshot_date", "finding")
    ]
    assert findings == ["ok", "unchanged", "missing", "shrunk", "recovered"]


def test_snapshot_health_reports_shrunk_until_recovery_and_flags_missing_today(
    spark, tables
):
    row_counts = {-5: 10, -4: 2, -3: 2, -2: 10, -1: 9}
    snapshots = [
        stock(str(n), 1, day(offset))
        for offset, count in row_counts.items()
        for n in range(count)
    ]
    health = snapshot_health(spark, tables(stock_snapshots=snapshots))
    findings = [
        finding
        for _, finding in collect_sorted_rows(health, "snapshot_date", "finding")
    ]
    assert findings == ["ok", "shrunk", "shrunk", "recovered", "ok", "missing"]

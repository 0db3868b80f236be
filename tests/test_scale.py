"""Scalability tests for skew handling, join strategies, predicate pushdown and column pruning."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from sparestock.operators import vouchers
from sparestock.operators.master import with_category_salted
from sparestock.operators.skew import (
    SLICE_ROWS_SETTING,
    skew_aware_join,
    with_running_totals,
)
from sparestock.operators.staging import firm_sales
from sparestock.plans import planning
from sparestock.plans.models import LAYERS, Models
from sparestock.sources.store import Store
from sparestock.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.tables import day, product, sale


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("by", [[], ["sku"]])
@pytest.mark.parametrize("slice_rows", ["25", "1000"])
def test_running_totals_are_independent_of_slice_size(spark, setting, by, slice_rows):
    setting(SLICE_ROWS_SETTING, slice_rows)
    rng = Random(1)
    rows = [
        (n, rng.choice([*"HHHHHHAB", None, str(n)]), rng.randint(-2, 9))
        for n in range(400)
    ]
    expected, running_totals = [], Counter()
    for number, sku, units in reversed(rows):
        running_totals[sku if by else None] += units
        expected.append((number, running_totals[sku if by else None]))

    df = create_small_df(spark, rows, "number int, sku string, units int")
    totals = with_running_totals(df, {"total": col("units")}, [desc("number")], by)
    assert collect_sorted_rows(totals, "number", "total") == sorted(expected)


def test_running_totals_distribute_hot_key_across_partitions(spark, setting):
    setting(SLICE_ROWS_SETTING, "500")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(10_000).withColumn("sku", lit("HOT"))
    totals = with_running_totals(df, {"total": col("id")}, ["id"], ["sku"])
    partition_sizes = Counter(
        row.task for row in totals.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 6_000


def test_skew_aware_join_lets_aqe_split_hot_key(
    spark, setting, as_on_a_cluster, plan_of
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 20_000, 1, 8).withColumn(
        "sku", expr("if(id % 9 = 0, id % 100, 0)")
    )
    joined = skew_aware_join(df, df.groupBy("sku").count(), "sku")
    assert len(joined.collect()) == 20_000
    assert "skew=true" in plan_of(joined)


def test_salted_join_splits_hot_key_without_broadcast_or_aqe(
    spark, tables, setting, as_on_a_cluster
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "24")
    sales = [sale("HOT" if n % 3 == 0 else str(n), day(), 1) for n in range(3000)]
    store = Store(
        spark, tables(raw_sales=sales, products=[product("hot", category="Pumps")])
    )
    lines = with_category_salted(
        firm_sales(store.read("raw_sales")), store.read("products")
    )
    rows = lines.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows if row.category == "Pumps")
    assert (
        len(rows) == 3000
        and partition_sizes.total() == 1000
        and max(partition_sizes.values()) < 500
    )


def test_models_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, messy, as_on_a_cluster, plan_of
):
    models = Models.open(spark, messy)
    for name in (name for names in LAYERS.values() for name in names):
        plan = plan_of(
            models.plan if name == "purchase_plan" else models.published(name)
        )
        assert not [
            node for node in ("Python", "Cartesian", "Broadcast") if node in plan
        ], name


def test_monthly_sales_pushes_down_date_filter_and_prunes_columns(
    spark, messy, plan_of
):
    plan = plan_of(planning.monthly_sales(spark, messy))
    assert "GreaterThanOrEqual(sale_date,2024-07-15)" in plan
    assert "ReadSchema: struct<sale_date:date,sku:string,quantity:double>" in plan
    assert plan.count("Exchange") == 1


def test_prune_history_filters_by_min_voucher_id_per_account(spark, messy, plan_of):
    batch = create_small_df(
        spark, [("north", 58), ("south", 20)], "account string, voucher_id bigint"
    )
    pruned_df = vouchers.prune_history(Models.open(spark, messy).sales, batch)
    assert collect_sorted_rows(
        pruned_df.groupBy("account").min("voucher_id")
    ) == collect_sorted_rows(batch)
    assert "GreaterThanOrEqual(voucher_id,20)" in plan_of(pruned_df)

"""Approximate aggregations using mergeable sketches, which shuffle only a few KB per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from sparestock.operators.master import with_category_salted, with_category
from sparestock.operators.sales_reports import month_label
from sparestock.operators.staging import aggregate_daily_units, firm_sales

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of top-k counters. A SKU's count is overestimated by at most 0.03% of the month's lines.
TRACKED_SKUS = 10_000


def approx_distinct_activity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct vouchers and SKUs per category and month, and per category overall.

    The overall counts come from merging the monthly sketches, which avoids a second scan.
    """
    voucher_hash = when(isnotnull("voucher_id"), xxhash64("account", "voucher_id"))
    lines = with_category_salted(firm_sales(sales), products)
    sketches = lines.groupBy(
        "category", trunc("sale_date", "month").alias("month")
    ).agg(
        count("*").alias("lines"),
        hll_sketch_agg(voucher_hash, DISTINCT_SKETCH_BITS).alias("vouchers"),
        hll_sketch_agg(xxhash64("sku_key"), DISTINCT_SKETCH_BITS).alias("skus"),
    )
    merged = sketches.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    ).agg(
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("vouchers")).alias("vouchers"),
        hll_sketch_estimate(hll_union_agg("skus")).alias("skus"),
    )
    return merged.withColumn("month", month_label("month"))


def approx_demand_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of daily SKU units, per category."""
    quantiles = percentile_approx("units", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_category(aggregate_daily_units(sales), products)
        .groupBy("category")
        .agg(count("*").alias("sku_days"), quantiles.alias("q"))
        .selectExpr("category", "sku_days", "q[0] as p50", "q[1] as p90", "q[2] as p99")
    )


def approx_top_sellers(sales: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the SKUs whose estimated share of a month's sales lines is at least ``min_share``.

    With the default, every SKU on at least 0.2% of the lines is reported and none below 0.1%.
    """
    top_k = min(int(2 / min_share), TRACKED_SKUS)
    monthly_top = (
        firm_sales(sales)
        .groupBy(trunc("sale_date", "month").alias("month"))
        .agg(
            count("*").alias("month_lines"),
            expr(f"approx_top_k(sku_key, {top_k}, {TRACKED_SKUS}) as top"),
        )
    )
    top_sellers = monthly_top.selectExpr(
        "month", "inline(top) as (sku_key, lines)", "month_lines"
    )
    return top_sellers.filter(col("lines") >= min_share * col("month_lines"))

"""Exact reports on sales, cost of sales and returns."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    grouping_id,
    ifnull,
    isnull,
    last,
    left,
    length,
    lit,
    max_by,
    trunc,
    try_divide,
)

from sparestock.config import ALL
from sparestock.functions.numbers import total
from sparestock.functions.text import null_to_empty
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.master import with_category_salted
from sparestock.operators.orders import OrderBook, get_dated_lines
from sparestock.operators.staging import (
    clean_returns,
    aggregate_daily_units,
    firm_sales,
)

# Number of 64-bit words per bitmap block, with one bit per voucher id.
BLOCK_WORDS = 8


def month_label(month_start_col: str) -> Column:
    """Format a month as yyyy-MM, or 'TODOS' for a row that totals all months."""
    date_str = col(month_start_col).cast("string")
    return ifnull(left(date_str, length(date_str) - len("-01")), lit(ALL))


def build_sales_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up lines, units and distinct vouchers by month, category and channel.

    Distinct vouchers are counted exactly, using bitmaps over blocks of consecutive ids. Each block
    is a separate group, so even the grand total is distributed across tasks. Ids are sequential,
    so there are far fewer blocks to shuffle than vouchers.
    """
    dimensions = ["month", "category", "origin"]
    block_key = ["account", "block"]
    lines = with_category_salted(firm_sales(sales), products).withColumns(
        {
            "month": trunc("sale_date", "month"),
            "origin": null_to_empty("origin"),
            "word": expr(f"pmod(shiftright(voucher_id, 6), {BLOCK_WORDS})"),
            "bit": expr("shiftleft(1L, int(voucher_id & 63))"),
        }
    )
    bit_count_sql = " + ".join(
        f"bit_count(bit_or(if(word = {n}, bit, 0)))" for n in range(BLOCK_WORDS)
    )
    grouping_sets = [
        [*dimensions[:level], *block_key] for level in range(len(dimensions) + 1)
    ]
    block_totals = (
        lines.withColumn("block", expr("shiftright(voucher_id, 6) - word"))
        .groupingSets(grouping_sets, *dimensions, *block_key)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            expr(bit_count_sql).alias("vouchers"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "units", "vouchers")]
    rollup = block_totals.groupBy("level", *dimensions).agg(*sum_exprs)
    return rollup.withColumn("month", month_label("month")).fillna(ALL, dimensions)


def calculate_cost_of_sales(sales: DataFrame, order_book: OrderBook) -> DataFrame:
    """Value each SKU's monthly units at the latest purchase cost as of the sale date.

    Sales and costs are each aggregated per SKU and day, then unioned, and the cost is
    forward-filled. This avoids a range join of each sale to all earlier purchases.
    """
    purchases = get_dated_lines(order_book).filter("net_cost > 0")
    costs = purchases.groupBy("sku_key", col("order_date").alias("day")).agg(
        max_by("net_cost", "line_id").alias("new_cost")
    )
    timeline = stack(
        [costs, aggregate_daily_units(sales).withColumnRenamed("sale_date", "day")]
    )
    sku_window = Window.partitionBy("sku_key").orderBy("day")
    costed = timeline.withColumn(
        "unit_cost", last("new_cost", ignorenulls=True).over(sku_window)
    )
    by_month = costed.filter("units is not null").groupBy(
        "sku_key", trunc("day", "month").alias("month")
    )
    return by_month.agg(
        F.sum("units").alias("units"),
        total("units", isnull("unit_cost")).alias("uncosted_units"),
        total(expr("units * unit_cost")).alias("cost_value"),
    )


def calculate_return_rates(
    sales: DataFrame, returns: DataFrame, as_of: date, days: int = 365
) -> DataFrame:
    """Compute units sold, units returned and return rate per SKU over ``days`` up to ``as_of``."""
    sold = firm_sales(sales).selectExpr(
        "sku_key", "sale_date as day", "quantity as sold"
    )
    returned = with_sku_key(clean_returns(returns)).selectExpr(
        "sku_key", "return_date as day", "quantity as returned"
    )
    return (
        stack([sold, returned])
        .filter(col("day").between(as_of - timedelta(days=days - 1), as_of))
        .groupBy("sku_key")
        .agg(total("sold").alias("sold"), total("returned").alias("returned"))
        .withColumn("net_units", expr("sold - returned"))
        .withColumn("return_rate", try_divide("returned", "sold"))
    )

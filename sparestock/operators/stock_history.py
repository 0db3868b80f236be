"""Per-SKU stock history derived from the daily snapshots.

``dates`` is the sorted list returned by ``list_snapshot_dates``. Windows are partitioned by SKU or
stock location, so partition size is bounded by the number of snapshot dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    get,
    isnull,
    lit,
    max_by,
    try_divide,
    when,
)

from sparestock.functions.numbers import settled, total
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.staging import clean_returns, clean_sales, firm_sales
from sparestock.operators.stock import aggregate_daily_stock, build_snapshot_calendar
from sparestock.operators.stock_feed import QUANTITY_COLUMNS, STOCK_KEY


def find_stockout_periods(
    snapshots: DataFrame, sales: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return each SKU's runs of consecutive out-of-stock snapshots and the demand during each.

    In-stock snapshots are aggregated into a bitmap, and stockout periods are the gaps between its
    set bits. This avoids generating rows for the dates on which a SKU is missing.
    """
    calendar = build_snapshot_calendar(snapshots.sparkSession, dates)
    in_stock_bit = when(settled("stock") > 0, expr("shiftleft(1L, step % 64)"))
    daily_stock = (
        aggregate_daily_stock(snapshots)
        .join(calendar, "snapshot_date")
        .withColumn("bit", in_stock_bit)
    )
    bitmap_words = [
        expr(f"bit_or(if(step div 64 = {n}, bit, 0))")
        for n in range(len(dates) // 64 + 1)
    ]
    has_stock = "getbit(words[int(step div 64)], step % 64) = 1"
    in_stock_steps = (
        daily_stock.groupBy("sku_key")
        .agg(array(*bitmap_words).alias("words"))
        .withColumn(
            "steps", expr(f"filter(sequence(0, {len(dates)}), step -> {has_stock})")
        )
    )
    gaps = in_stock_steps.selectExpr(
        "sku_key",
        f"""inline(zip_with(array_prepend(steps, -1), array_append(steps, {len(dates)}),
                (before, after) -> struct(before + 1 as first_step, after - 1 as last_step)))""",
    ).filter("first_step <= last_step")
    dates_array = lit([*dates]).cast("array<date>")
    stockouts = gaps.select(
        "sku_key",
        get(dates_array, "first_step").alias("first_date"),
        get(dates_array, "last_step").alias("last_date"),
        expr("bigint(last_step - first_step + 1) as snapshots"),
        expr(f"last_step = {len(dates) - 1} as ongoing"),
    )
    daily_demand = (
        with_sku_key(_filter_date_range(clean_sales(sales), "sale_date", dates))
        .groupBy(col("sku_key").alias("asked_sku"), "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    during_stockout = expr(
        "asked_sku = sku_key and sale_date between first_date and last_date"
    )
    with_demand = stockouts.join(daily_demand, during_stockout, "left")
    return with_demand.groupBy(stockouts.columns).agg(
        total("units").alias("units_asked")
    )


def reconcile_stock_movements(
    snapshots: DataFrame, sales: DataFrame, returns: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the changes in stock on hand that sales and returns do not explain.

    Rows from all three tables are assigned to periods, with each snapshot closing its own period
    and opening the next. A union and one aggregation then reconcile them without joining the tables.
    """
    calendar = build_snapshot_calendar(snapshots.sparkSession, dates)
    stock_changes = (
        with_sku_key(snapshots)
        .join(calendar, "snapshot_date")
        .selectExpr(
            "sku_key",
            "stack(2, snapshot_date, on_hand, next_date, -on_hand) as (period, stock_change)",
        )
    )
    periods = calendar.filter("next_date is not null").selectExpr(
        "next_date as period", "explode(sequence(snapshot_date, next_date - 1)) as day"
    )
    sold = firm_sales(sales).selectExpr(
        "sku_key", "sale_date as day", "quantity as sold"
    )
    returned = with_sku_key(clean_returns(returns)).selectExpr(
        "sku_key", "return_date as day", "quantity as returned"
    )
    movements = _filter_date_range(stack([sold, returned]), "day", dates).join(
        broadcast(periods), "day"
    )
    balances = (
        stack([stock_changes, movements])
        .filter(col("period") > min(dates, default=None))
        .groupBy(col("period").alias("snapshot_date"), "sku_key")
        .agg(
            *(total(name).alias(name) for name in ("stock_change", "sold", "returned"))
        )
        .withColumn("unexplained", expr("stock_change + sold - returned"))
    )
    return balances.filter(settled("unexplained") != 0)


def stock_history_intervals(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Collapse consecutive unchanged snapshots of each stock key into SCD Type 2 intervals.

    Uses gaps and islands: among a key's rows with equal quantities, the calendar step minus the
    rank stays constant until a snapshot is skipped.
    """
    calendar = build_snapshot_calendar(snapshots.sparkSession, dates)
    run_window = Window.partitionBy(
        "sku", "account", "warehouse_id", *QUANTITY_COLUMNS
    ).orderBy("step")
    intervals = (
        snapshots.filter("sku is not null")
        .join(calendar, "snapshot_date")
        .withColumn("run", col("step") - dense_rank().over(run_window))
        .groupBy(*STOCK_KEY, *QUANTITY_COLUMNS, "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "step").alias("valid_to"),
            count("*").alias("snapshots"),
        )
    )
    return intervals.select(
        *STOCK_KEY, "valid_from", "valid_to", "snapshots", *QUANTITY_COLUMNS
    )


def get_stock_as_of(intervals: DataFrame, as_of: date) -> DataFrame:
    """Return the last stock reported on or before ``as_of``, given ``stock_history_intervals``."""
    still_valid = isnull("valid_to") | (col("valid_to") > as_of)
    return intervals.filter((col("valid_from") <= as_of) & still_valid).select(
        *STOCK_KEY, *QUANTITY_COLUMNS
    )


def calculate_inventory_turnover(
    products: DataFrame, snapshots: DataFrame, sales: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Calculate mean stock and total sales over the snapshot period per planned product category.

    Both are valued at net cost. ``turns_per_year`` is the annualized ratio of sales to mean stock.
    """
    on_hand = with_sku_key(snapshots.filter("on_hand > 0")).select("sku_key", "on_hand")
    sold = firm_sales(_filter_date_range(sales, "sale_date", dates)).select(
        "sku_key", "quantity"
    )
    by_sku = stack([on_hand, sold]).groupBy("sku_key")
    sku_totals = by_sku.agg(
        F.sum("on_hand").alias("held"), F.sum("quantity").alias("sold")
    )
    period_days = (dates[-1] - dates[0]).days + 1 if dates else 1
    by_category = (
        products.join(sku_totals, "sku_key", "left")
        .fillna("", "category")
        .groupBy("category")
    )
    category_values = by_category.agg(
        count("*").alias("skus"),
        (total(expr("held * net_cost")) / max(len(dates), 1)).alias("mean_stock_value"),
        total(expr("sold * net_cost")).alias("sold_value"),
    )
    annual_turnover = try_divide(
        col("sold_value") * (365 / period_days), "mean_stock_value"
    )
    return category_values.withColumn("turns_per_year", annual_turnover)


def detect_reorder_alerts(
    stock_levels: DataFrame, watchlist: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Find snapshots where a watched SKU drops from above its ``reorder_point`` to or below it.

    ``stock_levels`` holds snapshot rows with a ``sku_key``. Each row is emitted twice, as current
    stock for its own date and as previous stock for the next, so a SKU that is missing from a
    snapshot is still checked.
    """
    calendar = build_snapshot_calendar(stock_levels.sparkSession, dates)
    entries = stock_levels.join(calendar, "snapshot_date").selectExpr(
        "sku_key",
        """stack(2, snapshot_date, 0d, available, next_date, available, 0d)
            as (snapshot_date, stock_before, stock)""",
    )
    transitions = (
        entries.filter(col("snapshot_date") > min(dates, default=None))
        .groupBy("sku_key", "snapshot_date")
        .agg(F.sum("stock_before").alias("stock_before"), F.sum("stock").alias("stock"))
    )
    reorder_point = col("reorder_point")
    return transitions.join(
        watchlist.select("sku_key", "reorder_point"), "sku_key"
    ).filter(
        (settled("stock") <= reorder_point) & (settled("stock_before") > reorder_point)
    )


def _filter_date_range(
    df: DataFrame, date_column: str, dates: Sequence[date]
) -> DataFrame:
    return df.filter(
        col(date_column).between(min(dates, default=None), max(dates, default=None))
    )
